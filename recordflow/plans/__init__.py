"""Batch jobs: ingestion, the daily quality-gated load, and record table exports."""

"""Structured Streaming jobs that process topic messages and fetched pages."""

"""Data quality reports for record tables."""

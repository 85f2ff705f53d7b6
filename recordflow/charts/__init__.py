"""Reports on fetched chart pages: ingest failures and ranking changes."""

"""Change tracking across daily snapshots of the record table."""

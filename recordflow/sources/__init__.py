"""Data sources and sinks: tables, topics, document indexes and metric stores."""

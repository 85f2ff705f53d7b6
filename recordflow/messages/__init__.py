"""Topic reports and repair of messages rejected by the stream."""

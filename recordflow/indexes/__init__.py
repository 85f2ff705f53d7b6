"""Document index maintenance and search."""

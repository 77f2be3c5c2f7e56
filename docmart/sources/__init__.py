"""Document sources and table storage."""

"""Reports that are updated incrementally from streaming file sources."""

"""Zone layers and point-in-polygon lookups."""

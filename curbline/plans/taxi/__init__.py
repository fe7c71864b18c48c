"""Yellow and green taxi trip analysis by pickup and drop-off zone."""

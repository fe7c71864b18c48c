"""Reports on parking tickets and the street centerlines they are matched to."""

"""I/O for Parquet tables, CSV, text and GeoJSON files, and incrementally updated batch tables."""

"""End-to-end jobs that read raw input files.

Each module's ``run`` is its CLI entry point. Each of the five report modules also provides the same report
over the Parquet tables in a data directory.
"""

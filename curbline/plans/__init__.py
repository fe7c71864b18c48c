"""Reports grouped by subject area.

A report is a function that takes a Spark session and a data directory (see :mod:`curbline.sources.tables`) and returns
a DataFrame. Each subject area's ``sql`` module defines equivalent DuckDB queries, which the tests use as a reference.
"""

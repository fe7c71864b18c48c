"""Column expression builders that take column names.

All use Spark built-in functions and return null for invalid values instead of raising. Most are written as SQL strings,
which need one JVM call where the equivalent ``Column`` operators would need hundreds.
"""

"""Tokenization and grouping key normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbline.functions.names import quoted

# Whitespace as defined by Python's str.split(). Java's \s matches only six of these 29 characters.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"


def words(col_name: str) -> Column:
    """Tokenize text on whitespace, preserving case and punctuation."""
    return expr(f"regexp_extract_all({quoted(col_name)}, r'[^{WHITE_SPACE}]++', 0)")


def extract_terms(col_name: str) -> Column:
    """Extract lowercase alphanumeric tokens, for when case and punctuation are noise. Null yields an empty array."""
    return expr(
        rf"regexp_extract_all(lower(coalesce({quoted(col_name)}, '')), r'[\p{{L}}\p{{M}}\p{{N}}]++', 0)"
    )


def normalize_group_key(col_name: str) -> Column:
    """Lowercase text without trimming it, treating null as an empty string."""
    return expr(f"coalesce(lower({quoted(col_name)}), '')")

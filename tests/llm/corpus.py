"""Small test corpora. All text is synthetic."""

import random
import re
import string
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ba", "ne", "ti", "or", "mu", "ské", "lo", "wün", "ra", "fi", "ço", "da"]

# Column and lambda variable names that the operators use internally.
CLASHING_COLUMNS = (
    "node size digest set doc unit copies place rows report found spans span plain shard slot position origin number "
    "block bytes stretch counted toxic score prompt ids record group label weight"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for _ in range(words)
    ).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return ``(doc_id, text, source)`` rows with nulls, blanks, duplicates, unusual whitespace and very long text."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c ", None),
        (4, "One", "b"),
        (
            5,
            "ÉCOLE\u00a0Straße \u2003wide\x1fjoined \x00nul \x01one 😀 \ufeffmark",
            "é",
        ),
        (6, prose(6, 80), "b"),
        (6, prose(6, 80), "b"),
        (6, prose(7, 60), "b"),
        (None, prose(8, 50), None),
        (None, None, None),
        (-7, "x" * 300_000, "a"),
        (2**62, prose(9, 350_000), "c"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, "xx", (*rest, "web")[0], len(text or ""))
        for doc_id, text, *rest in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_df(spark, schema, full_rows).repartition(num_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in (*CLASHING_COLUMNS, "with space")}
    )

"""Output writers. Each fails if the output folder exists rather than overwriting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string

ACCEPTED_PARTITION = "part=accepted"
QUARANTINE_PARTITION = "part=quarantine"


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV part files that preserve the row order of ``df`` when read in filename order.

    Strings are quoted only when necessary, embedded quotes are doubled, and leading and trailing whitespace is kept.
    """
    df.write.csv(
        path,
        mode="errorifexists",
        header=header,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_lines(
    df: DataFrame, path: str, template: str, cols: Sequence[Column | str]
) -> None:
    """Write one text line per row, formatting ``cols`` with the printf-style ``template``."""
    df.select(format_string(template, *cols)).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame, valid_condition: str, path: str, evidence: Sequence[str] = ()
) -> DataFrame:
    """Split rows on the SQL predicate ``valid_condition`` and write valid and invalid rows separately, in one pass.

    They go to the ``ACCEPTED_PARTITION`` and ``QUARANTINE_PARTITION`` subfolders of ``path``. Raw values in the
    ``evidence`` columns are kept for quarantined rows only. Returns all written rows, without those columns.
    """
    labeled_df = df.selectExpr(
        "*", f"if({valid_condition}, 'accepted', 'quarantine') AS part"
    ).withColumns(
        {name: expr(f"if(part = 'quarantine', {name}, NULL)") for name in evidence}
    )
    labeled_df.write.parquet(path, mode="errorifexists", partitionBy="part")
    return (
        df.sparkSession.read.schema(labeled_df.schema)
        .parquet(path)
        .drop("part", *evidence)
    )

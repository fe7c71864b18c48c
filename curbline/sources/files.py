"""Readers for CSV and text files."""

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from curbline.functions.csv import fields, split_raw_fields
from curbline.functions.names import quoted
from curbline.operators.records import (
    extract_fields_by_position,
    assemble_multiline_records,
)
from curbline.sources.folders import read_first_lines
from curbline.workspace import prepare_lookup_table, store

_FILE_NAME = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    escape: str = '"',
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, each with a header row.

    Columns in ``schema`` are matched case-insensitively against each file's header, so files may have extra columns
    or a different column order. Values that cannot be parsed as the declared type become null. Without a schema,
    all files must have the same columns, and types are inferred in an extra pass.
    """
    options = {"header": True, "escape": escape}
    if schema is None:
        return spark.read.csv(path, inferSchema=True, enforceSchema=False, **options)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dfs = [
        spark.read.csv(
            files, _build_file_schema(header, schema, files[0]), **options
        ).select(*map(quoted, schema.names))
        for header, files in _group_files_by_header(spark, path)
    ]
    return reduce(DataFrame.union, dfs) if dfs else spark.createDataFrame([], schema)


def read_csv_positional(
    spark: SparkSession, path: str, columns: Mapping[int, str], multiline: bool = False
) -> DataFrame:
    """Read the fields at the 0-based positions in ``columns`` as strings, skipping each file's header.

    Extra fields are ignored and empty fields become empty strings. Only fields missing from a short record are null.

    With ``multiline``, quoted fields may span lines and their line endings are preserved. Spark's multiline reader
    uses a single task per file, so the files are instead read as lines in parallel and reassembled into records.
    """
    if multiline:
        records = assemble_multiline_records(
            read_numbered_lines(spark, path, keep_ends=True), as_read=True
        )
        return extract_fields_by_position(records, "record", columns).select(
            *map(quoted, columns.values())
        )

    names = _infer_default_header(spark, path, at_least=max(columns) + 1)
    schema = ", ".join(f"{quoted(name)} string" for name in [*names, "_record"])
    records = spark.read.option("columnPruning", False).csv(
        path,
        schema,
        header=True,
        escape='"',
        multiLine=multiline,
        columnNameOfCorruptRecord="_record",
    )
    # Spark reads both empty and missing fields as null, but keeps the raw record if its field count is unexpected.
    num_fields = when(isnull("_record"), len(names)).otherwise(
        size(split_raw_fields("_record"))
    )
    values = (
        coalesce(quoted(names[pos]), when(num_fields > pos, "")).alias(name)
        for pos, name in columns.items()
    )
    return records.select(*values)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per line, in the column ``value``."""
    return spark.read.text(path)


def read_numbered_lines(
    spark: SparkSession, path: str, keep_ends: bool = False
) -> DataFrame:
    """Read text files as ``file_name``, 0-based ``line_no`` and ``line_text``, keeping line endings if ``keep_ends``.

    Large files are still split across tasks: each split's offset is computed from the line counts of preceding splits.
    """
    text = spark.read.text(path, lineSep="\n") if keep_ends else read_lines(spark, path)
    with_endings_sql = r"explode(if(contains(value, '\r'), split(value || '\n', '(?<=\r)(?!\n)'), array(value || '\n')))"
    metadata_cols = f"{_FILE_NAME} AS file_name", "_metadata.file_block_start AS split"
    lines = text.selectExpr(
        *metadata_cols, f"{with_endings_sql if keep_ends else 'value'} AS line_text"
    )
    # Materialize first, because a second scan may use different splits if executors are added or removed.
    lines = store(lines.withColumn("serial", monotonically_increasing_id()))
    window_sql = "PARTITION BY file_name ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(expr("min(serial) AS first_serial"), expr("count(*) AS lines"))
        .selectExpr(
            "file_name",
            "split",
            f"coalesce(sum(lines) OVER ({window_sql}), 0) - first_serial AS offset",
        )
    )
    with_offsets = lines.join(prepare_lookup_table(offsets), ["file_name", "split"])
    return with_offsets.selectExpr(
        "file_name", "serial + offset AS line_no", "line_text"
    )


def _infer_default_header(spark: SparkSession, path: str, at_least: int) -> list[str]:
    """Return the first file's header, replacing missing or duplicate names with positional placeholders."""
    header = [
        name
        for row in read_lines(spark, path).select(fields("value")).take(1)
        for name in row[0]
    ]
    header += [""] * (at_least - len(header))
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"_field_{pos}"
        for pos, name in enumerate(header)
    ]


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[list[str], list[str]]]:
    """Group file paths by header. The result is no larger than the file listing Spark already holds on the driver."""
    files_by_header = defaultdict(list)
    for file_path, header in read_first_lines(read_lines(spark, path)).items():
        files_by_header[header].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path))
    return sorted(
        zip(
            (next(csv.reader([header])) for header in files_by_header),
            files_by_header.values(),
        )
    )


def _build_file_schema(
    header: list[str], target_schema: StructType, file_path: str
) -> StructType:
    file_fields = [
        StructField(f"_unused_{pos}", StringType()) for pos in range(len(header))
    ]
    names = [name.lower() for name in header]
    for field in target_schema:
        if field.name.lower() not in names:
            raise ValueError(f"{file_path} has no column {field.name!r}.")
        file_fields[names.index(field.name.lower())] = field
    return StructType(file_fields)

"""Test helpers for comparing Spark results with DuckDB and building small datasets."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.sources.tables import SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that reading it does not require a Python worker."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write a mapping of file names to contents into a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from the part files in a Spark output directory, in file name order."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def append_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are set to null."""
    schema = _ddl_to_arrow_schema(SCHEMAS[table_name])
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by value for a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = to_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    if not _tables_exactly_equal(actual, expected):
        assert_rows_equal(actual, to_sorted_rows(expected))
    return actual.num_rows


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[str, int]]:
    """Execute a DataFrame and return the schema and number of records written for each shuffle."""

    def iter_shuffle_metrics(node):
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_metrics(node.plan())
        for child_index in range(node.children().size()):
            yield from iter_shuffle_metrics(node.children().apply(child_index))

    df.collect()
    return list(
        iter_shuffle_metrics(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _tables_exactly_equal(a: pa.Table, b: pa.Table) -> bool:
    """Check for exact equality as a fast path, ignoring row order. Always return False for nested schemas."""
    if any(pa.types.is_nested(field.type) for field in a.schema):
        return False
    sort_keys = [(name, "ascending") for name in a.column_names]
    return a.sort_by(sort_keys).columns == b.sort_by(sort_keys).columns


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _format_type(field.type)) for field in table.schema]


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{_format_type(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return True, [_sort_key(item) for item in value]
    return value is not None, value


def _values_match(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-7)
    return a == b

"""Load raw CSV files, one row per line, into the landing table that the ingest reports read."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from curbline.sources.files import read_numbered_lines
from curbline.sources.folders import exists
from curbline.sources.tables import read_table, table_path
from curbline.workspace import prepare_lookup_table

FEEDS = ("violations", "centerlines", "complaints", "yellow", "green")


def run(spark: SparkSession, files: str, data_dir: str, feed: str) -> None:
    """Append the lines of ``files`` to the ``csv_lines`` table in ``data_dir``, skipping files already loaded."""
    lines = read_numbered_lines(spark, files).select(
        "file_name", lit(feed).alias("feed"), "line_no", "line_text"
    )
    target_path = table_path(data_dir, "csv_lines")
    if exists(spark, target_path):
        loaded_files = (
            read_table(spark, data_dir, "csv_lines").select("file_name").distinct()
        )
        lines = lines.join(prepare_lookup_table(loaded_files), "file_name", "left_anti")
    lines.write.parquet(target_path, mode="append")

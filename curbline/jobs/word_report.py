"""Word frequencies for a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from curbline.plans.words import counts
from curbline.sources.files import read_lines
from curbline.sources.folders import require_paths_absent
from curbline.sources.sinks import write_lines
from curbline.sources.tables import read_table


def run(spark: SparkSession, text: str, output: str) -> None:
    """Read UTF-8 text files and write their word frequencies to the new directory ``output``."""
    require_paths_absent(spark, output)
    write_report(counts.word_count(read_lines(spark, text)), output)


def write_report(report: DataFrame, output: str) -> None:
    """Write one ``('word', n)`` line per word. Fails if ``output`` exists.

    Quotes and backslashes within a word are escaped, so each line parses as a Python tuple.
    """
    write_lines(
        report, output, "('%s', %d)", [regexp_replace("word", r"['\\]", r"\\$0"), "n"]
    )


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count occurrences of each word in the books, preserving case and punctuation.

    Equivalent to :func:`run` for a directory of tables. Also writes the report if ``output`` is provided.
    """
    require_paths_absent(spark, output)
    report = counts.word_count(
        read_table(spark, data_dir, "book_lines", spread=True), "line_text"
    )
    if output:
        write_report(report, output)
    return report

"""Streaming complaint report. For ``output`` and ``every``, see :func:`~curbline.streaming.runner.run_stream`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from curbline.operators.aggregates import compute_concentration_from_counts
from curbline.operators.screening import Screen
from curbline.plans.complaints.companies import CONCENTRATION_COLUMNS, PRODUCT_YEAR
from curbline.plans.complaints.records import standardize, with_dates
from curbline.sources.batch_table import BatchTable, add_up, keep_latest
from curbline.sources.tables import stream_table
from curbline.streaming.runner import run_stream
from curbline.workspace import new_scratch_path

_COUNTS_SCHEMA = "product string, year int, company string, n bigint"
_REPORT_SCHEMA = "product string, year int, complaints bigint, companies bigint, top_share_pct int, as_of bigint"


def stream_complaint_concentration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Incrementally update and return the complaint count, company count and top company share per product and year.

    Per-company counts are stored alongside the report, and each batch uses them to recompute the affected groups.
    Each batch logs how many rows it skipped for invalid dates. Set ``free_form_dates`` to accept free-form dates.
    """
    output = output or new_scratch_path(spark, "complaint-stream")
    counts = BatchTable(
        spark, f"{output}/counts", _COUNTS_SCHEMA, [*PRODUCT_YEAR, "company"], add_up
    )
    report = BatchTable(
        spark, f"{output}/report", _REPORT_SCHEMA, PRODUCT_YEAR, keep_latest("as_of")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        standardized_df = standardize(with_dates(batch_df, free_form_dates), "received")
        validation = Screen(standardized_df, {"invalid date": isnull("year")})
        if counts.apply(
            batch_id,
            validation.accepted.selectExpr(*PRODUCT_YEAR, "company", "1L AS n"),
        ):
            validation.report()
        affected_df = counts.read().join(
            counts.changes(batch_id).select(*PRODUCT_YEAR).distinct(),
            PRODUCT_YEAR,
            "semi",
        )
        updates_df = compute_concentration_from_counts(
            affected_df, PRODUCT_YEAR, "n"
        ).toDF(*CONCENTRATION_COLUMNS)
        report.apply(batch_id, updates_df.selectExpr("*", f"{batch_id}L AS as_of"))

    stream_df = stream_table(spark, data_dir, "complaints").select(
        "date_received", "product", "company"
    )
    run_stream(stream_df, output, process_batch, every)
    return report.read().drop("as_of")

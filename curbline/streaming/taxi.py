"""Streaming taxi trip reports. For ``output`` and ``every``, see :func:`~curbline.streaming.runner.run_stream`."""

from pyspark.sql import DataFrame, SparkSession

from curbline.plans.taxi.flows import count_flows, rank_destinations
from curbline.plans.taxi.trips import (
    COORDINATE_COLUMNS,
    PICKUP_END,
    filter_valid_pickup_times,
)
from curbline.plans.zones.layers import locate, read_zone_index
from curbline.sources.batch_table import BatchTable, add_up, keep_latest
from curbline.sources.tables import read_table, stream_table
from curbline.streaming.runner import run_stream
from curbline.workspace import new_scratch_path

_HOURLY_SCHEMA = "zone_id bigint, pickup_date date, pickup_hour int, pickups bigint"
_FLOWS_SCHEMA = "borough string, neighborhood string, trips bigint"
_RANKING_SCHEMA = (
    "borough string, place int, neighborhood string, trips bigint, as_of bigint"
)


def stream_zone_hourly_pickups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return green taxi pickup counts per zone and hour.

    Trips are counted by event time: a late trip updates its original hour, and a far-future one closes no windows.
    """
    output = output or new_scratch_path(spark, "pickup-stream")
    table = BatchTable(
        spark,
        f"{output}/counts",
        _HOURLY_SCHEMA,
        ["zone_id", "pickup_date", "pickup_hour"],
        add_up,
    )
    zone_index = read_zone_index(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pickups_df = locate(
            filter_valid_pickup_times(batch_df), zone_index, PICKUP_END
        ).selectExpr(
            "pickup_zone AS zone_id",
            "date(pickup_time) AS pickup_date",
            "hour(pickup_time) AS pickup_hour",
            "1L AS pickups",
        )
        table.apply(batch_id, pickups_df)

    stream_df = stream_table(spark, data_dir, "green_trips").select(
        "pickup_datetime", "pickup_lon", "pickup_lat"
    )
    run_stream(stream_df, output, process_batch, every)
    return table.read()


def stream_top_destinations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return the three most frequent drop-off neighborhoods per pickup borough.

    Counts for all flows are stored alongside the ranking, since any flow may later enter the top three.
    """
    output = output or new_scratch_path(spark, "destination-stream")
    counts = BatchTable(
        spark, f"{output}/counts", _FLOWS_SCHEMA, ["borough", "neighborhood"], add_up
    )
    ranking = BatchTable(
        spark,
        f"{output}/ranking",
        _RANKING_SCHEMA,
        ["borough", "place"],
        keep_latest("as_of"),
    )
    zones_df = read_table(spark, data_dir, "zones")
    zone_index = read_zone_index(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.apply(batch_id, count_flows(batch_df, zones_df, index=zone_index))
        ranking.apply(
            batch_id,
            rank_destinations(counts.read()).selectExpr("*", f"{batch_id}L AS as_of"),
        )

    run_stream(
        stream_table(spark, data_dir, "yellow_trips").select(*COORDINATE_COLUMNS),
        output,
        process_batch,
        every,
    )
    return ranking.read().drop("as_of")

"""Graph analysis of the zone-to-zone trip network."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.aggregates import count_by, sum_by
from curbline.operators.communities import detect_modularity_communities
from curbline.operators.pagerank import pagerank
from curbline.plans.taxi.trips import BOTH_ENDS, read_trips
from curbline.plans.zones.layers import locate, read_zone_index
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's outgoing trip count and trip-weighted PageRank score across both fleets."""
    edges = checkpoint(_build_zone_links(spark, data_dir))
    return (
        pagerank(
            read_table(spark, data_dir, "zones").selectExpr("zone_id AS node"), edges
        )
        .join(
            sum_by(edges, ["a"], ["weight"]).toDF("node", "trips_out"), "node", "left"
        )
        .selectExpr("node AS zone_id", "coalesce(trips_out, 0) AS trips_out", "score")
    )


def zone_travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas as trip graph communities, with modularity at least that of the borough partition."""
    borough_seeds = read_table(spark, data_dir, "zones").selectExpr(
        "zone_id AS node", "borough AS seed"
    )
    return detect_modularity_communities(
        _build_zone_links(spark, data_dir), borough_seeds
    ).toDF("zone_id", "trips", "community")


def _build_zone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = locate(
        read_trips(spark, data_dir), read_zone_index(spark, data_dir), BOTH_ENDS
    )
    return count_by(trips, ["pickup_zone", "dropoff_zone"]).toDF("a", "b", "weight")

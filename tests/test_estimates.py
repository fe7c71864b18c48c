"""Test that sketch and sampling estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from curbline.functions.sketches import distinct_sketch, estimate_union_cardinality
from curbline.operators.frequent import find_frequent_values
from curbline.plans.taxi.flows import (
    approx_trip_distance_quantiles,
    sampled_flow_counts,
)
from curbline.plans.taxi.sql import BOROUGH_NEIGHBORHOOD_FLOWS, TRIPS_CTES
from curbline.plans.words.counts import approx_frequent_words
from tests.support import (
    create_df,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
    read_table_rows,
)


@pytest.fixture(params=["large", "odd"])
def data_dir(request, odd):
    """Return the directory of the edge-case dataset, or of one large enough for estimates to be inexact."""
    return odd if request.param == "odd" else get_sample_data_dir("sf0.1")


def test_distinct_sketch_is_accurate_and_ignores_order_and_duplicates(spark):
    df = spark.range(300_000)
    variants = (df.coalesce(1), df.union(df).repartition(7), df.orderBy(desc("id")))
    estimates = set()
    for num_groups, variant_df in zip((1, 5, 1000), variants):
        sketches_df = variant_df.groupBy(col("id") % num_groups).agg(
            distinct_sketch("id").alias("sketch")
        )
        estimates.add(
            sketches_df.select(estimate_union_cardinality("sketch")).first()[0]
        )
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(300_000, rel=0.03)


def test_frequent_words_have_full_recall_and_bounded_count_error(spark, data_dir):
    exact_counts = Counter(
        word
        for line in read_table_rows(data_dir, "book_lines")
        for word in line["line_text"].split()
    )
    total = exact_counts.total()
    result = to_sorted_rows(approx_frequent_words(spark, data_dir))
    assert {word for word, n in exact_counts.items() if n >= 0.001 * total} <= {
        word for word, _, _ in result
    }
    for word, estimated_count, reported_total in result:
        assert reported_total == total
        assert exact_counts[word] >= 0.0005 * total
        assert 0 <= exact_counts[word] - estimated_count <= 0.0001 * total


def test_frequent_value_is_not_evicted_by_many_rare_values(either_spark):
    rows = [
        (["early"] * 30 + [None],),
        (None,),
        *(([f"rare {n}", f"rarer {n}"],) for n in range(60)),
    ]
    df = create_df(either_spark, "items array<string>", rows).coalesce(1)
    [(value, estimated_count, total)] = to_sorted_rows(
        find_frequent_values(df, col("items"), support=0.2, error=0.1)
    )
    assert (value, total) == ("early", 150)
    assert 15 <= estimated_count <= 30


def test_distance_quantiles_are_within_rank_error_bound(spark, data_dir):
    distances = defaultdict(list)
    for *group, feet in to_sorted_rows(
        run_sql(
            f"WITH {TRIPS_CTES} SELECT fleet, borough, feet FROM zoned_trips", data_dir
        )
    ):
        distances[tuple(group)].append(feet)
    result = to_sorted_rows(approx_trip_distance_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in distances.items()
    }
    for fleet, borough, n, *quantiles in result:
        for p, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = min(math.ceil((p + 0.005) * n), n)
            assert (
                distances[fleet, borough][min_rank - 1] - 0.01
                <= value
                <= distances[fleet, borough][max_rank - 1] + 0.01
            )


def test_sampled_flow_counts_are_accurate_and_deterministic(
    spark, cramped_spark, supplied
):
    exact_counts = {
        row[:2]: row[2]
        for row in to_sorted_rows(run_sql(BOROUGH_NEIGHBORHOOD_FLOWS, supplied))
    }
    sample = to_sorted_rows(sampled_flow_counts(spark, supplied))
    assert all(
        0 < n <= exact_counts[borough, neighborhood] and estimate == 10 * n
        for borough, neighborhood, n, estimate in sample
    )
    estimates = Counter({row[:2]: row[3] for row in sample})
    estimates["all"], exact_counts["all"] = estimates.total(), sum(
        exact_counts.values()
    )
    assert all(
        abs(estimates[key] - n) <= 15 * math.sqrt(n) + 50
        for key, n in exact_counts.items()
    )
    assert to_sorted_rows(sampled_flow_counts(cramped_spark, supplied)) == sample

"""Tests for the machine learning models, including evaluation on held-out data."""

import shutil
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from curbline.operators.classifier import classify_texts
from curbline.operators.clustering import k_means
from curbline.operators.forecast import forecast_week
from curbline.operators.regression import fit_predict_with_effects
from curbline.plans.complaints.narratives import complaint_product_classifier
from curbline.plans.sql import parse_date_sql
from curbline.plans.taxi.models import (
    pickup_cluster_centers,
    trip_duration_model,
    zone_demand_forecast,
)
from curbline.plans.taxi.sql import TRIPS_CTES
from tests.support import (
    append_rows,
    assert_rows_equal,
    create_df,
    to_sorted_rows,
    run_sql,
    read_table_rows,
)


def validate_clusters_and_get_cost(result, points: np.ndarray, k: int) -> float:
    """Validate cluster IDs, sizes and convergence, and return the sum of squared distances to the nearest center."""
    rows = to_sorted_rows(result)
    centers = np.array([row[1:3] for row in rows])
    assert [row[0] for row in rows] == list(
        range(min(k, len(np.unique(points, axis=0))))
    )
    assert np.array_equal(centers, np.unique(centers, axis=0))
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert [row[3] for row in rows] == list(np.bincount(labels))
    recentered_cost = sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in range(len(rows))
    )
    assert recentered_cost >= 0.99 * squared_distances.min(axis=1).sum()
    return squared_distances.min(axis=1).sum()


def test_pickup_clusters_explain_most_of_the_variance(spark, supplied):
    points = np.array(
        to_sorted_rows(
            run_sql(
                f"WITH {TRIPS_CTES} SELECT x, y FROM pickups WHERE zone_id IS NOT NULL",
                supplied,
            )
        )
    )
    cost = validate_clusters_and_get_cost(
        pickup_cluster_centers(spark, supplied), points, 20
    )
    assert cost <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, -0.7)] * 3,
        [(0.1, -0.7)] * 7 + [(-1e6, 0.3)] * 3,
        [(n / 1000, n % 3 / 1000) for n in range(12)] + [(1e6, 1e6)],
    ],
    ids=["one point", "fewer points than centers", "all but one in a single grid cell"],
)
def test_k_means_on_degenerate_points(spark, points):
    validate_clusters_and_get_cost(
        k_means(create_df(spark, "x double, y double", [*points, (None, 1.0)]), 4),
        np.array(points),
        4,
    )


def test_trip_duration_model_beats_median_baseline(spark, supplied):
    trips_sql = f"WITH {TRIPS_CTES} SELECT fleet, trip_id, seconds FROM zoned_trips WHERE seconds BETWEEN 60 AND 10800"
    median = statistics.median(
        row[2]
        for row in to_sorted_rows(
            run_sql(f"{trips_sql} AND pickup_time < '2015-04-13'", supplied)
        )
    )
    result = to_sorted_rows(trip_duration_model(spark, supplied))
    assert [row[:3] for row in result] == to_sorted_rows(
        run_sql(f"{trips_sql} AND pickup_time >= '2015-04-13'", supplied)
    )
    assert sum(abs(row[2] - row[3]) for row in result) <= 0.4 * sum(
        abs(row[2] - median) for row in result
    )


def test_regression_recovers_linear_and_categorical_effects(spark):
    train_df = spark.range(40_000).selectExpr(
        "id % 5 AS x", "id % 2 AS kind", "3 - 2 * x + kind AS y"
    )
    test_df = create_df(
        spark, "x long, kind long", [(10, 0), (10, 1), (10, 7), (10, None)]
    )
    predictions = {
        kind: value
        for _, kind, value in to_sorted_rows(
            fit_predict_with_effects(train_df, test_df, "x", "y", ["kind"])
        )
    }
    assert predictions == pytest.approx(
        {0: -17, 1: -16, 7: -16.5, None: -16.5}, abs=0.001
    )
    assert fit_predict_with_effects(
        train_df.filter("x = 1"), test_df, "x", "y", []
    ).first().predicted == pytest.approx(1.5)
    assert (
        fit_predict_with_effects(train_df.filter("x < 0"), test_df, "x", "y", ["kind"])
        .first()
        .predicted
        is None
    )


def test_demand_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, supplied, tmp_path
):
    pickups = Counter(
        to_sorted_rows(
            run_sql(
                f"WITH {TRIPS_CTES} SELECT zone_id, time::DATE FROM pickups", supplied
            )
        )
    )
    result = to_sorted_rows(zone_demand_forecast(spark, supplied))
    forecast_dates = [date(2015, 4, day) for day in range(20, 27)]
    zone_ids = sorted(zone["zone_id"] for zone in read_table_rows(supplied, "zones"))
    assert [row[:3] for row in result] == [
        (zone, day, pickups[zone, day]) for zone in zone_ids for day in forecast_dates
    ]
    assert min(row[3] for row in result) >= 0
    model_sse = sum((actual - forecast) ** 2 for _, _, actual, forecast in result)
    baseline_sse = sum(
        (actual - pickups[zone, day - timedelta(7)]) ** 2
        for zone, day, actual, _ in result
    )
    assert (model_sse / baseline_sse) ** 0.5 <= 0.85

    shutil.copyfile(f"{supplied}/zones.parquet", tmp_path / "zones.parquet")
    for table in ("yellow_trips", "green_trips"):
        training_trips = [
            trip
            for trip in read_table_rows(supplied, table)
            if (trip["pickup_datetime"] or "") < "2015-04-20"
        ]
        append_rows(tmp_path, table, training_trips)
    assert_rows_equal(
        zone_demand_forecast(spark, str(tmp_path)),
        [(zone, day, 0, value) for zone, day, _, value in result],
    )


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark):
    daily_counts = [
        ("a", day, (day // 7 + 5) * 100_000 * (2 if day % 7 == 5 else 1))
        for day in range(-28, 0)
    ]
    forecast = to_sorted_rows(
        forecast_week(
            create_df(spark, "key string, day int, n long", daily_counts), "key"
        )
    )
    assert [value for _, _, value in forecast] == pytest.approx(
        [500_000] * 5 + [1_000_000, 500_000], rel=1e-4
    )


def test_forecast_uses_twenty_weeks_of_history_and_ignores_future_days(spark):
    def run_forecast(extra_rows):
        daily_counts = [(key, day, 100) for key in "ab" for day in range(-140, 0)]
        return to_sorted_rows(
            forecast_week(
                create_df(
                    spark, "key string, day int, n long", daily_counts + extra_rows
                ),
                "key",
            )
        )

    assert [
        value for _, _, value in run_forecast([("a", 0, 5000), ("b", 30, 5000)])
    ] == pytest.approx([100] * 14)
    first_day, second_day, *_ = run_forecast([("a", -140, 5000)])
    assert first_day[2] > 1.5 * second_day[2]


def test_product_classifier_beats_majority_class_baseline(spark, supplied):
    query_prefix = f"""
        SELECT complaint_id, lower(product)
        FROM (FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY loaded_at DESC) = 1)
        WHERE narrative != '' AND product != '' AND year({parse_date_sql("date_received")})"""
    train_label_counts = Counter(
        product
        for _, product in to_sorted_rows(run_sql(f"{query_prefix} < 2019", supplied))
    )
    result = to_sorted_rows(complaint_product_classifier(spark, supplied))
    assert [row[:2] for row in result] == to_sorted_rows(
        run_sql(f"{query_prefix} >= 2019", supplied)
    )
    assert {predicted for _, _, predicted in result} <= set(train_label_counts)
    majority_class = train_label_counts.most_common(1)[0][0]
    accuracy_gain = statistics.mean(
        (product == predicted) - (product == majority_class)
        for _, product, predicted in result
    )
    assert accuracy_gain >= 0.3


def test_classifier_handles_unseen_empty_and_null_text(either_spark):
    examples = [
        ("Late FEE!", "card"),
        ("fee fee", "card"),
        ("annual fee", "card"),
        ("house loan", "mortgage"),
    ]
    train_df = create_df(either_spark, "text string, label string", examples)
    test_df = create_df(
        either_spark,
        "id int, text string",
        list(enumerate(["my House, my loan", "fee", "zzz", "", None])),
    )
    predictions = classify_texts(train_df, test_df, "id", "text", "label").select(
        "id", "predicted"
    )
    assert_rows_equal(
        predictions, list(enumerate(["mortgage", "card", "card", "card", "card"]))
    )
    untrained_predictions = classify_texts(
        train_df.filter("label = 'none'"), test_df, "id", "text", "label"
    )
    assert [row.predicted for row in untrained_predictions.collect()] == [None] * 5


def test_salting_frequent_terms_preserves_predictions(spark, cramped_spark, supplied):
    broadcast_df, salted_df = (
        complaint_product_classifier(session, supplied)
        for session in (spark, cramped_spark)
    )
    assert to_sorted_rows(salted_df) == to_sorted_rows(broadcast_df)


def test_models_handle_edge_case_data(spark, odd):
    points = np.array(
        to_sorted_rows(
            run_sql(
                f"WITH {TRIPS_CTES} SELECT x, y FROM pickups WHERE zone_id IS NOT NULL",
                odd,
            )
        )
    )
    validate_clusters_and_get_cost(pickup_cluster_centers(spark, odd), points, 20)
    for model in (trip_duration_model, zone_demand_forecast):
        predictions = np.array([row[-1] for row in to_sorted_rows(model(spark, odd))])
        assert np.isfinite(predictions).all() and predictions.min() >= 0
    assert {
        bool(row[-1])
        for row in to_sorted_rows(complaint_product_classifier(spark, odd))
    } == {True}

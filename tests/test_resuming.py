"""Tests that incremental tables and streams match batch results when input is split, replayed or interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from curbline.operators.aggregates import add_trend_slope
from curbline.plans.complaints import sql as complaint_sql
from curbline.plans.parking import sql as parking_sql
from curbline.plans.parking.trends import (
    segment_counts_table,
    segment_trends_incremental,
)
from curbline.plans.taxi import sql as taxi_sql
from curbline.plans.words import sql as word_sql
from curbline.plans.years import COUNT_COLUMN_BY_YEAR
from curbline.sources import batch_table
from curbline.sources.batch_table import BatchTable, add_up, keep_latest
from curbline.streaming.complaints import stream_complaint_concentration
from curbline.streaming.parking import (
    filter_duplicate_candidates,
    stream_segment_violation_trends,
    stream_violations_once,
)
from curbline.streaming.taxi import stream_top_destinations, stream_zone_hourly_pickups
from curbline.streaming.words import stream_word_count
from curbline.workspace import BROADCAST_LIMIT_SETTING
from tests import odd_city
from tests.support import append_rows, assert_matches_sql, assert_rows_equal, create_df


class Stop(Exception):
    """Raised to simulate an application crash."""


def inject_crash_before_commit(monkeypatch, path_substring: str) -> None:
    """Make the next commit whose marker path contains ``path_substring`` fail after its rows are written."""
    original_create_marker = batch_table.create_marker

    def create_marker_or_crash(spark, path):
        if path_substring in path:
            monkeypatch.undo()
            raise Stop
        original_create_marker(spark, path)

    monkeypatch.setattr(batch_table, "create_marker", create_marker_or_crash)


def write_tables_except(data_dir, excluded_table: str) -> list[dict]:
    """Write every ``odd_city`` table except ``excluded_table``, and return the excluded table's rows."""
    tables = odd_city.generate_tables()
    for name in tables.keys() - {excluded_table}:
        append_rows(data_dir, name, tables[name])
    return tables[excluded_table]


def test_compaction_preserves_results_and_limits_files_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MERGE_EVERY", 2)
    table = BatchTable(spark, str(tmp_path), "key long, n long", ["key"], add_up)
    assert_rows_equal(table.read(), [])
    snapshots = []
    for batch_id in range(9):
        table.apply(batch_id, create_df(spark, "key long, n long", [(0, 2**batch_id)]))
        snapshots.append(table.read())
    assert [snapshot.first().n for snapshot in snapshots] == [
        2 ** (batch_id + 1) - 1 for batch_id in range(9)
    ]
    assert [len(snapshot.inputFiles()) for snapshot in snapshots] == [
        1,
        1,
        2,
        1,
        2,
        2,
        3,
        1,
        2,
    ]
    assert table.changes().count() == 9


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    schema = "key long, value string, version long"
    table = BatchTable(spark, str(tmp_path), schema, ["key"], keep_latest("version"))
    assert table.apply(
        "2019/03: new", create_df(spark, schema, [(1, None, 2), (1, None, 2)])
    )
    assert table.apply(
        "old", create_df(spark, schema, [(1, "stale", 1), (2, "kept", 1)])
    )
    assert not table.apply("old", create_df(spark, schema, [(3, "ignored", 1)]))
    assert table.batches() == ["2019/03: new", "old"]
    assert_rows_equal(table.read(), [(1, None, 2), (2, "kept", 1)])


def test_apply_each_skips_committed_batches_and_allows_empty_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key long, n long", ["key"], add_up)
    df = create_df(
        spark,
        "key long, n long, batch string",
        [(0, 1, "a"), (0, 2, "b"), (0, 4, "b"), (0, 8, "unlisted")],
    )
    table.apply_each(["a"], df)
    table.apply_each(["a", "empty", "b"], df)
    assert table.batches() == ["a", "empty", "b"]
    assert_rows_equal(table.changes(), [(0, 1, "a"), (0, 6, "b")])
    assert_rows_equal(table.read(), [(0, 7)])


def test_incremental_trends_handle_split_months_and_late_arriving_files(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    rows = sorted(
        write_tables_except(data_dir, "violations"), key=lambda row: row["loaded_at"]
    )
    older_rows = rows[: len(rows) // 3]
    newer_rows = rows[len(rows) // 3 :]
    for batch in (newer_rows[::2], newer_rows[1::2], older_rows, []):
        append_rows(data_dir, "violations", batch)
        history = segment_trends_incremental(spark, str(data_dir), output_dir)
        assert_matches_sql(history, parking_sql.SEGMENT_TRENDS_INCREMENTAL, data_dir)
    current_trends = add_trend_slope(
        segment_counts_table(spark, output_dir).read(), COUNT_COLUMN_BY_YEAR
    )
    assert_matches_sql(current_trends, parking_sql.SEGMENT_VIOLATION_TRENDS, data_dir)


def test_new_and_updated_years_count_duplicates_and_skip_incomplete_rows(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    segment = {
        "physicalid": 1,
        "borocode": 1,
        "st_label": "MAIN",
        "l_low_hn": "1",
        "l_high_hn": "9",
    }
    ticket = {
        "issue_date": "01/05/2015",
        "county": "NY",
        "house_number": "3",
        "street_name": "Main",
    }
    incomplete_tickets = [
        ticket | {column: blank} for column in ticket for blank in (None, "")
    ]
    append_rows(data_dir, "centerlines", [segment, segment])
    append_rows(data_dir, "county_aliases", [{"spelling": "ny", "borocode": 1}])

    def ingest_and_get_history(batches_by_year):
        rows = [
            row | {"loaded_at": datetime(year, 6, 1)}
            for year, batch in batches_by_year.items()
            for row in batch
        ]
        append_rows(data_dir, "violations", rows)
        return segment_trends_incremental(spark, str(data_dir), output_dir).select(
            "batch_year", "count_2015"
        )

    assert_rows_equal(
        ingest_and_get_history(
            {2015: [ticket, ticket, *incomplete_tickets], 2016: incomplete_tickets}
        ),
        [(2015, 2)],
    )
    assert_rows_equal(
        ingest_and_get_history({2017: [ticket | {"issue_date": "unknown"}]}),
        [(2015, 2), (2017, 2)],
    )
    assert_rows_equal(
        ingest_and_get_history({215: [ticket], 2015: [ticket]}),
        [(215, 1), (2015, 4), (2017, 4)],
    )


def test_duplicate_lookup_scans_only_matching_key_ranges_and_lists_commits_once(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    list_names_spy = Mock(wraps=batch_table.list_names)
    session.conf.set(BROADCAST_LIMIT_SETTING, 0)
    monkeypatch.setattr(batch_table, "list_names", list_names_spy)
    table = BatchTable(
        session, str(tmp_path), "summons_number long", order=["summons_number"]
    )
    for batch in range(12):
        table.apply(
            batch,
            session.range(batch * 1000, batch * 1000 + 1000).toDF("summons_number"),
        )

    batch = create_df(
        session,
        "summons_number long",
        [(number,) for number in (5, *range(11_990, 13_000))],
    )
    candidates = filter_duplicate_candidates(table.read(), batch)
    assert sorted(row.summons_number for row in candidates.collect()) == [
        5,
        *range(11_990, 12_000),
    ]
    scan = candidates._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000
    assert list_names_spy.call_count == 1


STREAMING_CASES = [
    (stream_word_count, "book_lines", "counts", word_sql.WORD_COUNT),
    (
        stream_segment_violation_trends,
        "violations",
        "counts",
        parking_sql.SEGMENT_VIOLATION_TRENDS,
    ),
    (stream_violations_once, "violations", "records", parking_sql.DISTINCT_VIOLATIONS),
    (stream_zone_hourly_pickups, "green_trips", "counts", taxi_sql.ZONE_HOURLY_PICKUPS),
    (stream_top_destinations, "yellow_trips", "ranking", taxi_sql.RANKED_DESTINATIONS),
    (
        stream_complaint_concentration,
        "complaints",
        "report",
        complaint_sql.COMPLAINT_CONCENTRATION,
    ),
]


@pytest.mark.parametrize(
    "stream, table, last_table, sql",
    STREAMING_CASES,
    ids=[case[0].__name__ for case in STREAMING_CASES],
)
def test_stream_recovers_from_mid_batch_crash(
    spark, tmp_path, monkeypatch, stream, table, last_table, sql
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    rows = write_tables_except(data_dir, table)
    chunk_size = len(rows) // 3
    append_rows(data_dir, table, rows[:chunk_size])
    assert_matches_sql(stream(spark, str(data_dir), output_dir), sql, data_dir)

    append_rows(data_dir, table, rows[-chunk_size:])
    inject_crash_before_commit(monkeypatch, f"/{last_table}/commits/")
    with pytest.raises(StreamingQueryException):
        stream(spark, str(data_dir), output_dir)

    append_rows(data_dir, table, rows[chunk_size:-chunk_size])
    assert_matches_sql(stream(spark, str(data_dir), output_dir), sql, data_dir)


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    append_rows(data_dir, "book_lines", [{"line_text": "a b"}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_word_count,
            session,
            str(data_dir),
            str(output_dir),
            every="200 milliseconds",
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.05)
        for query in session.streams.active:
            try:
                query.processAllAvailable()
                append_rows(tmp_path / "staged", "book_lines", [{"line_text": "b"}])
                next((tmp_path / "staged").glob("*/part-*")).rename(
                    data_dir / "book_lines.parquet" / "later.parquet"
                )
                time.sleep(0.5)
                query.processAllAvailable()
            finally:
                query.stop()
    assert_rows_equal(future.result(), [("a", 1), ("b", 2)])

"""Tests for the cleaning, aggregation and ranking operators against hand-computed results."""

from datetime import date, datetime

from pyspark.sql.functions import col

from curbline.operators import aggregates, cleaning, ranking
from tests.support import assert_rows_equal, create_df


def test_column_names_support_spaces_dots_and_backticks(spark):
    tickets = create_df(
        spark, "a string, b string, c int", [("12-B", "NY", None)]
    ).toDF("House No.", "a`b", "x.y")
    cleaned_df = (
        tickets.transform(cleaning.drop_incomplete, ["House No."])
        .transform(cleaning.normalize_house_numbers, ["House No."])
        .transform(cleaning.fold_case, ["a`b"])
        .transform(cleaning.fill_missing, ["x.y"])
    )
    assert cleaned_df.columns == tickets.columns
    assert_rows_equal(
        aggregates.count_by(cleaned_df, cleaned_df.columns), [(12, "ny", 0, 1)]
    )
    assert cleaning.select_and_rename(
        cleaned_df, {"x.y": "z", "House No.": "number"}
    ).first().asDict() == {"z": 0, "number": 12}


def test_split_malformed_rejects_rows_when_predicate_is_null(spark):
    valid_df, rejected_df = cleaning.split_malformed(
        create_df(spark, "n int", [(1,), (1,), (-1,), (None,)]), col("n") > 0
    )
    assert_rows_equal(valid_df, [(1,), (1,)])
    assert_rows_equal(rejected_df, [(-1,), (None,)])


def test_filter_hour_accepts_strings_and_timestamps(spark):
    times = [
        f"2015-03-02 {time}"
        for time in ("09:59:59", "10:00:00", "10:59:59", "11:00:00", "22:10:00")
    ]
    string_df = create_df(
        spark, "t string", [(time,) for time in [*times, "junk 10:00:00", None]]
    )
    assert_rows_equal(
        cleaning.filter_hour(string_df, "t"), [(time,) for time in times[1:3]]
    )
    timestamp_df = create_df(
        spark, "t timestamp_ntz", [(datetime.fromisoformat(time),) for time in times]
    )
    assert_rows_equal(
        cleaning.filter_hour(timestamp_df, "t", 22), [(datetime(2015, 3, 2, 22, 10),)]
    )


def test_year_extraction_accepts_date_columns(spark):
    dates = create_df(spark, "d date", [(date(2017, 3, 5),)])
    assert cleaning.year_from_suffix(dates, "d").first().year == 2017
    assert cleaning.add_year_from_mixed_dates(dates, "d").first().year == 2017


def test_map_aliases_accepts_dict_or_dataframe(spark):
    counties = create_df(spark, "county string", [("k",), ("zz",), (None,)])
    for mapping in ({"k": 3}, create_df(spark, "alias string, value int", [("k", 3)])):
        assert_rows_equal(
            cleaning.map_aliases(counties, "county", mapping, "code", 0),
            [("k", 3), ("zz", 0), (None, 0)],
        )


def test_stack_aliases_deduplicates_unless_distinct_is_false(spark):
    names = create_df(
        spark, "id int, short string, long string", [(1, "a", "a"), (2, "b", "c")]
    )
    assert_rows_equal(
        cleaning.stack_aliases(names, ["short", "long"], "name"),
        [(1, "a"), (2, "b"), (2, "c")],
    )
    assert (
        cleaning.stack_aliases(names, ["short", "long"], "name", distinct=False).count()
        == 4
    )


def test_pivot_counts_keeps_groups_without_matching_pivot_values(spark):
    tickets = create_df(
        spark,
        "street string, year int",
        [("a", 2015), ("a", 2015), ("b", 2001), (None, None)],
    )
    counts = aggregates.pivot_counts(tickets, ["street"], "year", [2015, 2016])
    assert counts.columns == ["street", "count_2015", "count_2016"]
    assert_rows_equal(counts, [("a", 2, 0), ("b", 0, 0), (None, 0, 0)])


def test_deduplicate_keeps_same_whole_rows_regardless_of_partitioning(spark):
    df = create_df(
        spark,
        "a int, key int, b int",
        [(1, 1, 9), (2, 1, None), (None, 1, 5), (3, None, 3)],
    )
    for num_partitions in (1, 3):
        assert_rows_equal(
            aggregates.deduplicate(df.repartition(num_partitions), ["key"]),
            [(2, 1, None), (3, None, 3)],
        )


def test_collect_by_sorts_items_and_keeps_duplicates(spark):
    collected_df = aggregates.collect_by(
        create_df(spark, "key int, n int", [(1, 3), (1, 2), (1, 3)]), ["key"], ["n"]
    )
    assert [item.n for item in collected_df.first().items] == [2, 3, 3]


def test_ranking_breaks_ties_by_name_and_pads_short_groups(spark):
    counts = [("X", "d", 5), ("X", "c", 2), ("X", "b", 2), ("X", "a", 2), ("Y", "a", 1)]
    ranked_df = ranking.top_k_per_group(
        create_df(spark, "key string, name string, n long", counts),
        ["key"],
        "n",
        "name",
    )
    assert_rows_equal(
        ranking.pivot_ranked(ranked_df, ["key"], ["name", "n"]),
        [("X", "d", 5, "a", 2, "b", 2), ("Y", "a", 1, None, None, None, None)],
    )

"""Test the address range join and edit-distance-1 fuzzy join against brute-force and hand-computed results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from curbline.operators import ranges
from curbline.operators.ranges import (
    AddressIndex,
    address_range_join,
    explode_street_sides,
)
from curbline.operators.spelling import find_one_edit_pairs
from curbline.plans.parking.audit import ambiguous_addresses
from curbline.plans.parking.trends import segment_violation_trends
from tests.support import (
    append_rows,
    assert_rows_equal,
    create_df,
    to_sorted_rows,
    collect_shuffle_metrics,
)

SEGMENT_SCHEMA = "id int, street string, low int, high int, odd int, even_high int"
ODD_RANGE = ("low", "high")
EVEN_RANGE = ("odd", "even_high")


@pytest.fixture(scope="module")
def streets():
    """Generate addresses and segments with house numbers near bucket, block and 32-bit integer boundaries."""
    rng = random.Random(3)
    boundaries = [0, 128, 256, 8192, 8320, 2**20, 3 * 2**20, 2**31 - 3]

    def random_house_number():
        return (
            rng.choice(boundaries) + rng.randint(-2, 2) if rng.random() < 0.95 else None
        )

    addresses = [
        (rng.choice(["a", "b", None]), random_house_number()) for _ in range(300)
    ]
    segments = [
        (
            rng.randrange(12),
            rng.choice(["a", "b", None]),
            *(random_house_number() for _ in range(4)),
        )
        for _ in range(50)
    ]
    return addresses, segments + segments[:3]


def holds(segment, address) -> bool:
    street, number = address
    if None in address or street != segment[1]:
        return False
    low, high = segment[2:4] if number % 2 else segment[4:6]
    return None not in (low, high) and low <= number <= high


def test_range_join_matches_brute_force(either_spark, streets):
    addresses, segments = streets
    joined_df = address_range_join(
        create_df(either_spark, "street string, number int", addresses),
        create_df(either_spark, SEGMENT_SCHEMA, segments),
        ["street"],
        "number",
        ODD_RANGE,
        EVEN_RANGE,
    )
    assert joined_df.columns == ["street", "number", "id", *ODD_RANGE, *EVEN_RANGE]
    assert_rows_equal(
        joined_df,
        [(*a, s[0], *s[2:]) for a in addresses for s in segments if holds(s, a)],
    )


def test_address_matches_each_segment_id_once(either_spark, streets):
    addresses, segments = streets
    segments_df = create_df(
        either_spark, "id int, street string, a int, b int, c int, d int", segments
    )
    index = AddressIndex.of_owners(
        explode_street_sides(segments_df, ("a", "b"), ("c", "d")), ["street"], "id"
    )
    expected = [
        (*a, segment_id)
        for a in addresses
        for segment_id in {s[0] for s in segments if holds(s, a)}
    ]
    for variant in (index, index.stored()):
        assert_rows_equal(
            variant.match(
                create_df(either_spark, "street string, number int", addresses),
                "number",
            ),
            expected,
        )


@pytest.mark.parametrize("sampled", ["true", "number = 128", "false"])
def test_skew_join_result_is_independent_of_sample(either_spark, streets, sampled):
    addresses, segments = streets
    segments_df = create_df(
        either_spark, "id int, street string, a int, b int, c int, d int", segments
    )
    index = AddressIndex.of_owners(
        explode_street_sides(segments_df, ("a", "b"), ("c", "d")), ["street"], "id"
    )
    address_rows = [(*address, row_id) for row_id, address in enumerate(addresses)]
    addresses_df = create_df(
        either_spark, "street string, number int, row int", address_rows
    )
    expected = [
        (*a, segment_id)
        for a in address_rows
        for segment_id in {s[0] for s in segments if holds(s, a[:2])}
    ]
    assert_rows_equal(
        index.match_crowded(
            addresses_df, "number", addresses_df.filter(sampled), salt="row"
        ),
        expected,
    )


@pytest.mark.parametrize("mark_bits", [20, 4])
def test_overlap_index_finds_all_segments_for_ambiguous_addresses(
    spark, monkeypatch, mark_bits
):
    monkeypatch.setattr(ranges, "_MARK_MASK", 2**mark_bits - 1)
    rng = random.Random(5)
    numbers = [*range(300), *range(2**20 - 20, 2**20 + 20)]

    def random_bounds():
        low = rng.choice(numbers)
        return low, low + rng.choice([0, 1, 20, 20, 150, 150, 150, 9000, 2**20])

    segments = [
        (rng.randrange(4), str(rng.randrange(30)), *random_bounds(), *random_bounds())
        for _ in range(150)
    ]
    addresses = [(str(street), number) for street in range(30) for number in numbers]
    segments_df = create_df(
        spark, "id int, street string, a int, b int, c int, d int", segments
    )
    index = AddressIndex.of_owners(
        explode_street_sides(segments_df, ("a", "b"), ("c", "d")), ["street"], "id"
    ).contested()
    matches = to_sorted_rows(
        index.match(
            index.screen(
                create_df(spark, "street string, number int", addresses), "number"
            ),
            "number",
        )
    )
    segment_ids = {a: {s[0] for s in segments if holds(s, a)} for a in addresses}
    assert len(matches) == len(set(matches))
    assert {
        (*a, segment_id)
        for a in addresses
        for segment_id in segment_ids[a]
        if len(segment_ids[a]) > 1
    } <= set(matches)
    assert all(
        segment_id in segment_ids[street, number]
        for street, number, segment_id in matches
    )


def test_ambiguous_addresses_handles_nulls_and_duplicates_and_filters_before_shuffle(
    cramped_spark, tmp_path
):
    segment_ranges = [
        (1, 1, 9),
        (1, 1, 9),
        (2, 9, 19),
        (None, 19, 29),
        (3, 129, 1999),
        (3, 1001, 2999),
        (4, None, 99),
    ]
    street = {"borocode": 1, "st_label": "MAIN", "full_stree": "Main"}
    segments = [
        street
        | {
            "physicalid": segment_id,
            "l_low_hn": low and str(low),
            "l_high_hn": str(high),
        }
        for segment_id, low, high in segment_ranges
    ]
    violation = {
        "issue_date": "01/05/2015",
        "county": "NY",
        "house_number": "9",
        "street_name": "Main",
    }
    incomplete_rows = [
        violation | {column: blank} for column in violation for blank in (None, "")
    ]
    append_rows(tmp_path, "centerlines", segments)
    append_rows(tmp_path, "county_aliases", [{"spelling": "ny", "borocode": 1}])
    append_rows(
        tmp_path,
        "violations",
        [
            violation,
            *incomplete_rows,
            *(violation | {"house_number": str(n)} for n in range(3000)),
        ],
    )
    ambiguous_df = ambiguous_addresses(cramped_spark, str(tmp_path))
    assert_rows_equal(ambiguous_df, [(1, "main", 9, [1, 2], 2)])
    assert (
        max(row_count for _, row_count in collect_shuffle_metrics(ambiguous_df)) <= 64
    )


def test_skew_join_distributes_hot_key_across_partitions(cramped_spark):
    ranges_df = create_df(
        cramped_spark, "street string, odd int, low int, high int", [("main", 1, 1, 9)]
    )
    skewed_df = cramped_spark.range(1_000_000).selectExpr(
        "id", "md5(string(id)) AS bulk", "'main' AS street", "7 AS number"
    )
    matched_df = AddressIndex.of_ranges(ranges_df, ["street"]).match_crowded(
        skewed_df, "number", skewed_df.limit(100), salt="id"
    )
    partition_stats_df = matched_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("bulk")
    )
    assert max(row[1] for row in partition_stats_df.collect()) < 300_000


@pytest.mark.parametrize(
    "options, first_row",
    [
        ({}, (1, 2, 0, 1, 0, 1, -0.2)),
        ({"strip_letters": False, "dedupe": "count_vector"}, (1, 1, 0, 0, 0, 1, 0.0)),
    ],
)
def test_segment_report_matches_hand_computed_result(spark, options, first_row):
    centerlines_df = create_df(
        spark,
        """physicalid long, borocode int, st_label string, full_stree string,
        l_low_hn string, l_high_hn string, r_low_hn string, r_high_hn string""",
        [
            (1, 1, "MAIN ST", "MAIN STREET", "1", "99", "2", "100"),
            (2, 4, "5 AVE", "5 AVE", "12-01", "12-99", "12-00", "12-98"),
            (3, 2, "OAK ST", "OAK ST", None, None, "2", "50"),
            (4, 3, "ELM ST", "ELM ST", "1", "9", "2", "10"),
            (5, 1, "MAIN ST", "MAIN STREET", "101", "199", "100", "200"),
        ],
    )
    violations_df = create_df(
        spark,
        "issue_date string, county string, house_number string, street_name string",
        [
            ("01/05/2015", "NY", "1", "main st"),
            ("02/05/2015", "Man", "99", "Main St"),
            ("03/05/2019", "MN", "100", "MAIN STREET"),
            ("04/05/2017", "NY", "7B", "main st"),
            ("05/05/2018", "QN", "12-34", "5 ave"),
            ("06/05/2014", "BX", "4", "oak st"),
            ("07/05/2016", "BX", "5", "oak st"),
            ("08/05/2016", "ZZ", "1", "main st"),
            ("09/05/2016", "NY", None, "main st"),
        ],
    )
    assert_rows_equal(
        segment_violation_trends(violations_df, centerlines_df, **options),
        [
            first_row,
            (2, 0, 0, 0, 1, 0, 0.1),
            (3, 0, 0, 0, 0, 0, 0.0),
            (5, 0, 0, 0, 0, 1, 0.2),
        ],
    )


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "aé😀"
    names = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]

    def generate_single_edits(name):
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        return {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ["", *alphabet]
            for skip in (0, 1)
        } - {name}

    left_df = create_df(
        spark, "borough int, name string", [(1, name) for name in names] + [(2, "a")]
    )
    right_df = create_df(
        spark, "borough int, name string", [(1, name) for name in names] + [(3, "aa")]
    )
    expected = [
        (1, name, variant)
        for name in names
        for variant in generate_single_edits(name)
        if len(variant) < 5
    ]
    assert_rows_equal(
        find_one_edit_pairs(left_df, right_df, "name", ["borough"], "other"), expected
    )

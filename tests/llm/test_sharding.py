import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from curbline.llm.queries import document_shards
from curbline.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import to_sorted_rows, read_table_rows


def compute_shard_assignments(spark, *weightings):
    columns = [
        rendezvous_shard(col("id"), weights).alias(f"shard_{n}")
        for n, weights in enumerate(weightings)
    ]
    return [
        column.to_numpy()
        for column in spark.range(60_000).select(*columns).toArrow().columns
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    (shards,) = compute_shard_assignments(spark, [1, 0, 2, 5])
    assert np.bincount(shards) / len(shards) == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], abs=0.01
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    before, added, drained, upweighted = compute_shard_assignments(
        spark, [1] * 9, [1] * 10, [0] + [1] * 8, [3] + [1] * 8
    )
    assert set(added[added != before]) == {9} and np.mean(
        added != before
    ) == pytest.approx(0.1, abs=0.01)
    assert set(before[drained != before]) == {0} and set(
        upweighted[upweighted != before]
    ) == {0}


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(lit(1), weights)


def test_hot_key_and_edge_case_rows_get_same_contiguous_slots_across_partitionings(
    spark, cramped_spark
):
    rows = (
        make_edge_case_rows()
        + [(77, "same", "a")] * 300
        + [(i, f"text {i}", "a") for i in range(100, 700)]
    )
    results = []
    for session, num_partitions in ((spark, 2), (cramped_spark, 7)):
        docs = with_clashing_columns(documents(session, rows, num_partitions))
        sharded = assign_shards(docs, [1, 2, 1], tie_break=["text", "source"])
        assert to_sorted_rows(sharded.drop("shard", "slot")) == to_sorted_rows(
            docs.drop("shard", "slot")
        )
        assert_contiguous_slots(sharded.select("shard", "slot").collect())
        results.append(to_sorted_rows(sharded))
    assert results[0] == results[1]


def test_write_shards_preserves_all_records(spark, tmp_path):
    write_shards(
        documents(spark, [(i, f"text {i}") for i in range(200)]),
        str(tmp_path / "out"),
        [1, 1, 1],
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(row.doc_id for row in written) == list(range(200))
    assert_contiguous_slots(written)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), [1, 1]).collect() == []


def test_document_shards_uses_key_based_assignment(spark, supplied):
    actual = document_shards(spark, supplied).collect()
    texts = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_table_rows(supplied, "documents")
    ]
    assert Counter(row[:4] for row in actual) == Counter(
        (i, len(t) + 8, zlib.crc32(t), "key") for i, t in texts
    )
    assert {row.shard for row in actual} == set(range(24))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(actual)

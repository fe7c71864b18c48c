"""Candidate generation for the Jaccard join: frequency-ordered prefixes, prefix groups and candidate neighborhoods."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from curbline.llm.kernels import shingles
from curbline.llm.kernels.arrays import (
    lookup_sorted,
    count_occurrences,
    offsets_to_row_indices,
)
from curbline.llm.kernels.words import iter_text_slices
from curbline.llm.ordering import group_by_partition_id
from curbline.llm.parcels import PackedShuffle
from curbline.workspace import store

_MAX_HOT_TOKENS = 200_000
_HOT_FREQUENCY = 1 << 31


def compute_rare_token_prefixes(
    docs: DataFrame, sets: DataFrame, num_groups: int, width: int, threshold_pct: int
) -> DataFrame:
    """Compute prefixes for the ``sets`` that have enough shared shingles to reach the similarity threshold.

    Every shingle in ``docs`` (``node``, ``text``) is counted in one of ``num_groups`` groups. Shared shingles are then
    shuffled back to their set and passed to :func:`~curbline.llm.kernels.shingles.compute_prefixes`. To avoid skew,
    hot shingles are partitioned by node instead of by token, and rank after all others. Any consistent global order
    produces the same similar pairs, so the list of hot shingles can safely be capped.
    """
    hot_tokens = _broadcast_hot_tokens(docs, num_groups)
    token_shuffle = PackedShuffle(num_groups, {"node": "<i8", "token": "<i8"})
    node_shuffle = PackedShuffle(
        num_groups, {"node": "<i8", "token": "<i8", "frequency": "<u4"}
    )

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[text_slice]
            for full_batch in batches
            for text_slice in iter_text_slices(full_batch["text"])
        ):
            hashes, offsets = shingles.build_shingle_sets(batch["text"], width)
            node = batch["node"].to_numpy()[offsets_to_row_indices(offsets)]
            token = shingles.hashes_to_tokens(hashes, num_groups)
            group = np.where(
                lookup_sorted(*hot_tokens.value, token), node % num_groups, token >> 32
            )
            yield token_shuffle.pack(group=group, node=node, token=token)

    def count_shared_tokens(packed: pa.Table) -> pa.Table:
        records = token_shuffle.unpack(packed)
        frequency = np.maximum(
            count_occurrences(records["token"]),
            lookup_sorted(*hot_tokens.value, records["token"]),
        )
        node, token, frequency = (
            column[frequency > 1]
            for column in (records["node"], records["token"], frequency)
        )
        return pa.table(
            node_shuffle.pack(
                group=node % num_groups, node=node, token=token, frequency=frequency
            )
        )

    def build_prefixes(group_sets: pa.Table, packed: pa.Table) -> pa.Table:
        shared = node_shuffle.unpack(packed)
        return shingles.compute_prefixes(
            group_sets,
            shared["node"],
            shared["token"],
            shared["frequency"],
            threshold_pct,
        )

    packed_tokens = docs.select("node", "text").mapInArrow(
        partition_tokens, PackedShuffle.SCHEMA
    )
    token_counts = token_shuffle.grouped(packed_tokens).applyInArrow(
        count_shared_tokens, PackedShuffle.SCHEMA
    )
    return (
        group_by_partition_id(
            sets.selectExpr(f"node % {num_groups} AS group", "node", "size"),
            "group",
            num_groups,
        )
        .cogroup(node_shuffle.grouped(token_counts))
        .applyInArrow(
            build_prefixes,
            "node long, size long, reach long, prefix array<long>, commonness double",
        )
    )


def build_candidate_neighborhoods(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``leader``, ``group``, ``node``, ``size`` and ``reach`` such that any two similar sets share a leader.

    Sets with the same size and prefix are collapsed into one ``group``, and only groups enter the inverted index.
    Posting lists are never expanded into pairs. Each is keyed by its most common group, the leader, so the many lists
    shared by the same near duplicates merge into a few neighborhoods. ``reach`` is an upper bound on the overlap of a
    pair whose first shared token is in that neighborhood.
    """
    # More common groups get lower ids. An id collision only adds candidates.
    group_id_expr = "shiftleft(bigint(-16 * commonness), 52) + shiftrightunsigned(xxhash64(size, reach, prefix), 12)"
    members = store(
        prefixes.selectExpr("* EXCEPT (commonness)", f"{group_id_expr} AS group")
    )
    postings = (
        members.groupBy("group", "size", "reach", "prefix")
        .agg(count("*").alias("members"))
        .selectExpr(
            "group",
            "size",
            "reach",
            "members",
            "posexplode(prefix) AS (position, token)",
        )
        .selectExpr("token", "group", "size", "members", "reach - position AS reach")
    )
    # For the smaller set of a similar pair, the overlap bound must meet the threshold even against a set of equal size.
    can_be_smaller = f"{100 + threshold_pct} * reach >= {threshold_pct} * (size + size)"
    token_stats = postings.groupBy("token").agg(
        expr(f"min(if({can_be_smaller}, `group`, NULL)) AS leader"),
        expr(f"min(if({can_be_smaller}, size, NULL)) AS smallest"),
        expr("sum(members) AS holders"),
    )
    return (
        postings.join(
            store(
                token_stats.filter("holders > 1 AND leader IS NOT NULL").drop("holders")
            ),
            "token",
        )
        .filter(
            f"size >= smallest AND {100 + threshold_pct} * reach >= {threshold_pct} * (size + smallest)"
        )
        .groupBy("leader", "group")
        .agg(F.max("reach").alias("reach"))
        .join(members.select("group", "node", "size"), "group")
    )


def _broadcast_hot_tokens(docs: DataFrame, num_groups: int) -> Broadcast:
    """Broadcast the most frequently sampled tokens in ascending order, each with a frequency above any exact count."""
    hash_counts = store(
        docs.selectExpr("explode(sightings) AS hash").groupBy("hash").count()
    )
    # Find the cutoff among the distinct counts: n occurrences produce fewer than sqrt(2n) of them.
    cumulative_counts = hash_counts.groupBy("count").agg(
        expr("sum(count(*)) OVER (ORDER BY count DESC) AS tokens")
    )
    min_count = (
        cumulative_counts.filter(col("tokens") <= _MAX_HOT_TOKENS)
        .agg(F.min("count"))
        .scalar()
    )
    top_hashes = hash_counts.filter(col("count") >= min_count).toArrow().sort_by("hash")
    tokens, first_indices = np.unique(
        shingles.hashes_to_tokens(top_hashes["hash"].to_numpy(), num_groups),
        return_index=True,
    )
    frequency = _HOT_FREQUENCY + np.minimum(
        top_hashes["count"].to_numpy()[first_indices], _HOT_FREQUENCY - 1
    )
    return docs.sparkSession.sparkContext.broadcast((tokens, frequency))

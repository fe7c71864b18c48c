"""Near-duplicate detection by an exact Jaccard similarity join on word shingles.

Uses grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, struct

from curbline.kernels.graphs import find_component_min_nodes
from curbline.llm.kernels import shingles
from curbline.llm.kernels.words import iter_text_slices
from curbline.llm.prefix_groups import (
    build_candidate_neighborhoods,
    compute_rare_token_prefixes,
)
from curbline.operators.aggregates import add_group_aggregate
from curbline.operators.components import label_components
from curbline.workspace import prepare_lookup_table, store, store_with_total

_SET_KEY_COLUMNS = ["size", "digest", "check"]
_MEMBERSHIP_COLUMNS = ["leader", "group", "node", "size", "reach", "label"]
_MAX_SETS_PER_TILE = 800
_HOME_TILE_SETS = 64


class JaccardJoin:
    """Similarity self-join of ``docs_df`` (``doc_id``, ``text``) on sets of ``width``-word shingles.

    ASCII letters are lowercased. Two documents match if their Jaccard similarity is at least ``threshold_pct`` percent.
    There are no false negatives or false positives, though shingles are compared by 64-bit hash. Identical sets are
    deduplicated before the join. Each task counts about ``count_shingles`` shingles, or compares two tiles of about
    ``tile_shingles``, regardless of the size of a duplicate cluster.

    A text with fewer than ``width`` words has one shingle. A null or blank text has none and matches nothing. Every
    row is a separate document, even with a null or duplicate id; null ids sort last.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        width: int = 5,
        threshold_pct: int = 80,
        count_shingles: int = 1_000_000,
        tile_shingles: int = 400_000,
    ):
        if width < 1 or not 0 < threshold_pct <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100.")
        self._width = width
        self._percent = threshold_pct
        self._tile_shingles = tile_shingles

        def profile_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    shingles.profile_shingle_sets(texts[row_slice], width)
                    for row_slice in iter_text_slices(texts)
                ]
            )

        profile_col = arrow_udf(
            profile_texts, "size long, digest long, check long, sightings array<long>"
        )("text")
        profiled_df = docs_df.select(struct("*").alias("doc"), profile_col.alias("set"))
        profiled_df, total_shingles = store_with_total(
            profiled_df.selectExpr(
                "monotonically_increasing_id() AS node", "doc", "set.*"
            ),
            "size",
        )
        self._rows = profiled_df.select("*", "doc.doc_id", "doc.text")
        # Use an odd number of groups so that node ids, whose high bits hold the partition id, are distributed evenly.
        self._groups = math.ceil(total_shingles / count_shingles) | 1

    def components(self, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each row.

        ``component_id`` is the minimum id in the connected component, and ``copy_of`` is the minimum id among documents
        with the same shingle set.

        ``count_links`` adds ``n_links``, the number of other rows that a row matches, including exact duplicates. The
        pairs are counted within each task, but every pair in a near-duplicate cluster has to be compared.
        """
        joined_df = self._rows.join(self._classes, _SET_KEY_COLUMNS, "left")
        columns = ["doc_id", "size AS n_shingles"]
        columns += [
            f"coalesce({name}, doc_id) AS {name}"
            for name in ("component_id", "copy_of")
        ]
        if count_links:
            joined_df = joined_df.join(self._link_counts, _SET_KEY_COLUMNS, "left")
            columns.append("coalesce(n_links, 0) AS n_links")
        return joined_df.selectExpr(*columns)

    def survivors(self) -> DataFrame:
        """Deduplicate to one row per component, with all its columns. Keep the minimum id, or the first row on ties."""
        return (
            self._rows.join(self._classes, _SET_KEY_COLUMNS, "left")
            .filter("coalesce(survivor = node, true)")
            .select("doc.*")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``doc_a``, ``doc_b`` (see ``copy_of``) and ``similarity``.

        Unlike ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        width, threshold_pct = self._width, self._percent

        def verify_candidates(cell: pa.Table) -> pa.Table:
            a, b, overlap = shingles.find_unique_similar_pairs(
                cell, width, threshold_pct
            )
            size = cell["size"].to_numpy()
            similarity = overlap / (size[a] + size[b] - overlap)
            return pa.table(
                {
                    "a": cell["node"].take(a),
                    "b": cell["node"].take(b),
                    "similarity": similarity,
                }
            )

        doc_ids_df = self._sets.select("node", "first.doc_id")
        return (
            self._in_cells(
                self._meetings, verify_candidates, "a long, b long, similarity double"
            )
            .join(doc_ids_df.toDF("a", "one"), "a")
            .join(doc_ids_df.toDF("b", "other"), "b")
            .selectExpr("array_sort(array(one, other)) AS ids", "similarity")
            .selectExpr("ids[0] AS doc_a", "ids[1] AS doc_b", "similarity")
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Distinct shingle sets, each with its ``first`` row, representative ``node`` and row count (``copies``)."""
        first_row = expr(
            "min(struct(doc_id IS NULL AS unnamed, doc_id, node)) AS first"
        )
        sets_df = (
            self._rows.filter("size > 0")
            .groupBy(*_SET_KEY_COLUMNS)
            .agg(first_row, count("*").alias("copies"))
        )
        return store(sets_df.select("*", "first.node"))

    @cached_property
    def _seats(self) -> DataFrame:
        prefixes_df = compute_rare_token_prefixes(
            self._rows, self._sets, self._groups, self._width, self._percent
        )
        return store(build_candidate_neighborhoods(prefixes_df, self._percent))

    @cached_property
    def _seated_texts(self) -> DataFrame:
        candidate_nodes_df = prepare_lookup_table(self._seats.select("node").distinct())
        return store(self._rows.select("node", "text").join(candidate_nodes_df, "node"))

    @cached_property
    def _classes(self) -> DataFrame:
        """Lookup table of ``copy_of``, ``component_id`` and ``survivor`` node for sets with duplicates or matches."""
        sets_df = self._sets.join(self._labels(), "node", "left").filter(
            "copies > 1 OR label IS NOT NULL"
        )
        sets_df = add_group_aggregate(
            sets_df.withColumn("label", coalesce("label", "node")),
            ["label"],
            "min(first)",
            "least",
        )
        id_exprs = (
            "first.doc_id AS copy_of",
            "least.doc_id AS component_id",
            "least.node AS survivor",
        )
        return prepare_lookup_table(sets_df.selectExpr(*_SET_KEY_COLUMNS, *id_exprs))

    @cached_property
    def _meetings(self) -> DataFrame:
        """Comparison cells covering all candidate pairs, with each set's ``copies`` and ``earlier`` neighborhoods.

        A pair is verified only in its first shared neighborhood, so a set uses its maximum ``reach`` in all of them.
        A set belongs to at most as many neighborhoods as it has prefix tokens.
        """
        memberships_df = (
            self._seats.groupBy("group", "node", "size")
            .agg(
                expr("max(reach) AS reach"),
                expr("sort_array(collect_list(leader)) AS leaders"),
            )
            .join(self._sets.select("node", "copies"), "node")
            .selectExpr("*", "node AS label", "posexplode(leaders) AS (before, leader)")
            .selectExpr(
                *_MEMBERSHIP_COLUMNS, "copies", "slice(leaders, 1, before) AS earlier"
            )
        )
        return self._cells_across_labels(store(memberships_df))

    @cached_property
    def _link_counts(self) -> DataFrame:
        """Lookup table of the per-row match count (``n_links``) for sets with duplicates or matches."""
        width, threshold_pct = self._width, self._percent

        def count_matches(cell: pa.Table) -> pa.Table:
            a, b, _ = shingles.find_unique_similar_pairs(cell, width, threshold_pct)
            copies = cell["copies"].to_numpy()
            match_counts = np.bincount(a, copies[b], len(cell)) + np.bincount(
                b, copies[a], len(cell)
            )
            return pa.table(
                {"node": cell["node"], "partners": match_counts.astype(np.int64)}
            ).filter(match_counts > 0)

        counts_df = self._in_cells(
            self._meetings, count_matches, "node long, partners long"
        )
        sets_df = self._sets.join(
            counts_df.groupBy("node").agg(expr("sum(partners) AS partners")),
            "node",
            "left",
        )
        return prepare_lookup_table(
            sets_df.selectExpr(
                *_SET_KEY_COLUMNS, "copies - 1 + zeroifnull(partners) AS n_links"
            ).filter("n_links > 0")
        )

    def _labels(self) -> DataFrame:
        """Return the connected component ``label`` of each matched ``node``.

        The first pass is linear in the number of sets and is enough to connect a large near-duplicate cluster. The
        second verifies every candidate pair still in different components, which makes the result exact.
        """
        labels_df = label_components(self._spanning_links(self._home_cells()))
        memberships_df = store(
            self._seats.join(labels_df, "node", "left").withColumn(
                "label", coalesce("label", "node")
            )
        )
        cross_edges_df, num_edges = store_with_total(
            self._spanning_links(self._cells_across_labels(memberships_df))
        )
        return (
            label_components(cross_edges_df.union(labels_df))
            if num_edges
            else labels_df
        )

    def _home_cells(self) -> DataFrame:
        """Assign each set to one small tile of its primary neighborhood.

        One set from the neighborhood's leader group is replicated to all of its tiles.
        """
        primary_df = self._seats.groupBy("group", "node", "size").agg(
            F.min("leader"), F.max("reach")
        )
        primary_df = store(
            primary_df.toDF("group", "node", "size", "leader", "reach").withColumn(
                "label", col("node")
            )
        )
        num_tiles = expr(
            f"ceil(greatest(sum(size) / {self._tile_shingles}, count(*) / {_HOME_TILE_SETS})) AS tiles"
        )
        layout_df = store(primary_df.groupBy("leader").agg(num_tiles))
        members_df = primary_df.join(layout_df, "leader").selectExpr(
            *_MEMBERSHIP_COLUMNS, "pmod(xxhash64(node), tiles) AS cell"
        )
        representatives_df = (
            primary_df.groupBy("group")
            .agg(expr("min(struct(node, size, reach, label)) AS hub"))
            .selectExpr("group AS leader", "group", "hub.*")
            .join(layout_df, "leader")
            .selectExpr(
                *_MEMBERSHIP_COLUMNS, "explode(sequence(0L, tiles - 1)) AS cell"
            )
        )
        return members_df.union(representatives_df).selectExpr(
            "*", "true AS left", "true AS right"
        )

    def _cells_across_labels(self, memberships_df: DataFrame) -> DataFrame:
        """Build cells (tile pairs) that cover every pair of differently labeled sets in a neighborhood.

        Sets with the label of highest load fill the last (*inner*) tiles, which need not be compared with each other.
        The remaining tiles are *outer*.
        """
        min_load = math.ceil(self._tile_shingles / _MAX_SETS_PER_TILE)
        loads_df = memberships_df.groupBy("leader", "label").agg(
            expr(f"sum(greatest(size, {min_load})) AS load")
        )
        layout_df = loads_df.groupBy("leader").agg(
            expr("max(struct(load, label)).label AS heaviest"),
            expr(
                f"ceil((sum(load) - max(load)) / {self._tile_shingles}) AS outer_tiles"
            ),
            expr(f"ceil(max(load) / {self._tile_shingles}) AS inner_tiles"),
        )
        is_inner = "label = heaviest"
        tile_expr = f"if({is_inner}, outer_tiles + pmod(xxhash64(node), inner_tiles), pmod(xxhash64(node), outer_tiles))"
        paired_tiles_expr = (
            f"sequence(0L, outer_tiles + if({is_inner}, 0, inner_tiles) - 1)"
        )
        cell_expr = "shiftleft(least(tile, partner), 32) + greatest(tile, partner)"
        return (
            memberships_df.join(store(layout_df.filter("outer_tiles > 0")), "leader")
            .selectExpr(
                *memberships_df.columns,
                f"{tile_expr} AS tile",
                f"explode({paired_tiles_expr}) AS partner",
            )
            .selectExpr(
                *memberships_df.columns,
                f"{cell_expr} AS cell",
                "tile <= partner AS left",
                "tile >= partner AS right",
            )
        )

    def _spanning_links(self, cells_df: DataFrame) -> DataFrame:
        """Reduce each cell's matches to at most one ``a``, ``b`` edge per row, preserving its connected components."""
        width, threshold_pct = self._width, self._percent

        def build_spanning_edges(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("node")
            a, b, _ = shingles.find_similar_pairs(cell, width, threshold_pct)
            node = cell["node"].to_numpy()
            root = node[find_component_min_nodes(len(node), a, b)]
            return pa.table({"a": node[root != node], "b": root[root != node]})

        return self._in_cells(cells_df, build_spanning_edges, "a long, b long")

    def _in_cells(
        self, cells_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            cells_df.join(self._seated_texts.hint("merge"), "node")
            .groupBy("leader", "cell")
            .applyInArrow(func, schema)
        )

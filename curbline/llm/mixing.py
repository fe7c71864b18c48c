"""Mix sources to target weights using balanced sampling of whole documents.

For a source with ``rate`` = target / size, each document gets ``floor(rate)`` copies, plus one more with probability
equal to the fractional part. Independent Bernoulli sampling would miss the target by many documents. The cube method
preserves the inclusion probabilities while matching the source's target word and document counts within two documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from curbline.llm.kernels.cube import CubeSampler
from curbline.llm.kernels.words import WordSpans, iter_text_slices
from curbline.llm.ordering import add_row_number
from curbline.workspace import prepare_lookup_table, store

#: Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_UNDECIDED_UNITS = 96
_UNIT_SCHEMA = "unit long, doc_id long, size long, rows long, source_key long, source_units long, copies long, chance double"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None matches documents with a null source."""
    _validate_weights([*weights.values(), default])
    weight_exprs = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_exprs, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    _validate_weights(weights)
    weight = lit([float(value) for value in weights])[
        (col("number") % len(weights)).cast("int")
    ]
    return (
        lambda sources: add_row_number(sources, [asc_nulls_last("source")])
        .withColumn("weight", weight)
        .drop("number")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    group_units: int = 4096,
) -> DataFrame:
    """Return the per-row sampling plan: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts. ``budget`` times the corpus size is allocated to sources by weight. Each source is capped at
    ``max_repeats`` times its own size, and any excess is redistributed to the others. A task holds about
    ``group_units`` documents regardless of source size. The result depends on the data and ``seed``, not partitioning.

    Null texts have size 0 and are sampled normally, but a source with no words contributes nothing. Null is treated as
    its own source. Duplicates on id, source and text each keep a row in the plan and get the same number of copies.
    """
    return (
        _sample_units(docs, weight_fn, budget, max_repeats, seed, group_units)
        .withColumn("row", expr("explode(sequence(1, rows))"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    group_units: int = 4096,
) -> DataFrame:
    """Apply the plan from :func:`plan_mix`, returning each row with all its columns once per sampled copy.

    Each candidate copy is joined to the plan on its own hash key. The shuffle for that join also interleaves the
    sources and spreads out the copies of each document.
    """

    def explode_copy_keys_sql(copies: str) -> str:
        return f"explode(transform(sequence(1, {copies}), copy -> xxhash64({seed}, unit, copy))) AS place"

    units = _sample_units(
        docs, weight_fn, budget, max_repeats, seed, group_units
    ).filter("copies > 0")
    sampled_keys = units.selectExpr(explode_copy_keys_sql("copies"), "doc_id").toDF(
        "taken", "doc_id"
    )
    return (
        docs.select(
            _unit_key().alias("unit"),
            xxhash64("source").alias("source_key"),
            struct("*").alias("doc"),
        )
        .join(
            prepare_lookup_table(
                units.groupBy("source_key").agg(F.max("copies").alias("most"))
            ),
            "source_key",
        )
        .selectExpr("doc", explode_copy_keys_sql("most"))
        .join(
            sampled_keys.hint("merge"),
            expr("place = taken AND doc.doc_id <=> doc_id"),
            "semi",
        )
        .select("doc.*")
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("Weights must be finite, not negative and not all zero.")


def _unit_key() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", "text")


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                np.diff(WordSpans(texts[text_slice]).bounds)
                for text_slice in iter_text_slices(texts)
            ]
        )
    )


def _sample_units(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_repeats: int,
    seed: int,
    group_units: int,
) -> DataFrame:
    """Return one row per sampling unit (set of duplicate rows) with its ``copies``, source size and source target."""
    if not 0 <= budget < math.inf or max_repeats < 1:
        raise ValueError(
            "budget must be finite and not negative, and max_repeats at least 1."
        )
    if group_units < 2 * _MAX_UNDECIDED_UNITS:
        raise ValueError(f"group_units must be at least {2 * _MAX_UNDECIDED_UNITS}.")
    word_count = arrow_udf(_count_words, "long")("text")
    units = store(
        docs.select(
            _unit_key().alias("unit"),
            col("doc_id").cast("long"),
            "source",
            word_count.alias("size"),
        )
        .groupBy("unit", "doc_id", "source", "size")
        .agg(count("*").alias("rows"))
        .withColumn("source_key", xxhash64("source"))
    )
    source_aggs = expr("sum(size * rows) AS source_size"), expr(
        "count(*) AS source_units"
    )
    sources = weight_fn(store(units.groupBy("source", "source_key").agg(*source_aggs)))
    targets = prepare_lookup_table(
        _add_source_targets(sources, budget, max_repeats).drop("source", "weight")
    )

    rate = f"least(coalesce(try_divide(target, source_size), 0), {max_repeats})"
    passthrough_cols = "unit", "doc_id", "size", "rows", "source_key", "source_units"
    sampling_exprs = f"floor({rate}) AS copies", f"{rate} % 1 AS chance"
    pending = units.join(targets, "source_key").selectExpr(
        *passthrough_cols, *sampling_exprs
    )
    max_source_units = targets.agg(F.max("source_units")).first()[0] or 0
    return _run_flight_phase(pending, max_source_units, group_units, seed).join(
        targets.drop("source_units"), "source_key"
    )


def _add_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    sources = store(
        sources.withColumn("cap", expr(f"double({max_repeats} * source_size)"))
    )
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"weight > 0 AND cap <= {words_per_weight!r}D * weight"
        num_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{float(budget)!r}D * sum(source_size) - sum(if({is_capped}, cap, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", expr(f"least(cap, {words_per_weight!r}D * weight)")
            ).drop("cap")
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _run_flight_phase(
    pending: DataFrame, max_source_units: int, group_units: int, seed: int
) -> DataFrame:
    """Resolve each ``chance`` to zero or one extra copy using stratified balanced sampling (Chauvet, 2009).

    The flight phase runs on hash buckets of each source and leaves a few undecided units per bucket. These are merged
    into fewer buckets for the next round. Once a source has a single bucket, the landing phase resolves the rest.
    """

    def sample_group(units: pa.Table) -> pa.Table:
        units = units.sort_by([("size", "descending"), ("unit", "ascending")])
        keys, sizes, row_counts, probs = (
            units[name].to_numpy() for name in ("unit", "size", "rows", "chance")
        )
        sampler = CubeSampler(
            probs,
            sizes,
            row_counts,
            np.random.default_rng([seed % 2**64, len(keys), int(keys.sum()) % 2**64]),
        )
        sampler.thin(_MAX_UNDECIDED_UNITS)
        if units["groups"][0].as_py() == 1:
            sampler.land()
        copies = units["copies"].to_numpy() + (sampler.chance == 1)
        passthrough = units.drop_columns(["copies", "chance", "groups", "group"])
        return passthrough.append_column("copies", [copies]).append_column(
            "chance", [sampler.chance % 1]
        )

    decided_dfs, units_per_bucket = [], group_units
    while True:
        bucketed = pending.withColumn(
            "groups", ceil(col("source_units") / float(units_per_bucket))
        )
        bucketed = bucketed.withColumn("group", expr("pmod(unit, groups)"))
        sampled = store(
            bucketed.groupBy("source_key", "group").applyInArrow(
                sample_group, _UNIT_SCHEMA
            )
        )
        decided_dfs.append(sampled.filter("chance = 0"))
        if units_per_bucket >= max_source_units:
            return reduce(DataFrame.union, decided_dfs)
        pending = sampled.filter("chance > 0")
        units_per_bucket = units_per_bucket * (group_units // _MAX_UNDECIDED_UNITS)

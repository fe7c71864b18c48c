"""Multinomial naive Bayes text classification, implemented with joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    count_distinct,
    expr,
    greatest,
    lit,
    size,
)

from curbline.functions.names import quoted
from curbline.functions.text import extract_terms
from curbline.operators.aggregates import count_by
from curbline.operators.cleaning import with_computed
from curbline.operators.skew import HotKeySalter
from curbline.workspace import (
    checkpoint,
    checkpoint_with_total,
    checkpoint_and_check_broadcastable,
)

_SMOOTHING = 0.1
# Log weights are summed as fixed-point integers so that predictions do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_MAX_LABELS = 10_000
_HOT_TERM_SAMPLE_INTERVAL = 100


def classify_texts(
    training_df: DataFrame, df: DataFrame, key_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Train a model on ``training_df`` and add its ``predicted`` label to each row of ``df``.

    ``key_col`` uniquely identifies a row. Terms are deduplicated within each document. The model has one row per
    observed (term, label) pair and is broadcast if its measured size allows; otherwise frequent terms are salted.
    Up to 10,000 labels are supported. Predictions are null if there are no training rows.
    """
    labelled = _with_terms(
        training_df, f"{quoted(label_col)} AS _label", text_col
    ).filter("_label IS NOT NULL")
    term_counts = checkpoint(
        count_by(
            labelled.selectExpr("explode(_terms) AS _term", "_label"),
            ["_term", "_label"],
        )
    )
    weights = term_counts.selectExpr(
        "xxhash64(_term) AS _term",
        "_label",
        _to_fixed_point_sql(f"ln(1 + n / {_SMOOTHING}D)", "_weight"),
    )

    documents = _with_terms(df, f"{quoted(key_col)} AS _key", text_col)
    label_weights = (
        _join_term_weights(documents, weights)
        .groupBy("_key", "_label")
        .agg(expr("sum(_weight) AS _weight"))
        .groupBy("_key")
        .agg(
            expr("map_from_entries(collect_list(struct(_label, _weight))) AS _evidence")
        )
    )
    score_sql = "class.prior + coalesce(try_element_at(_evidence, class.label), 0) - _length * class.cost_per_term"
    return (
        df.join(label_weights, expr(f"_key = {quoted(key_col)}"), "left")
        .transform(
            with_computed,
            {
                "_length": greatest(
                    size(array_distinct(extract_terms(text_col))), lit(0)
                )
            },
        )
        .withColumn("_classes", _classes(labelled, term_counts))
        .withColumn(
            "predicted",
            expr(
                f"array_max(transform(_classes, class -> struct({score_sql}, class.label))).label"
            ),
        )
        .drop("_key", "_evidence", "_length", "_classes")
    )


def _classes(labelled: DataFrame, term_counts: DataFrame) -> Column:
    """Return an array of structs holding each ``label``, its log ``prior`` and its ``cost_per_term`` normalizer."""
    label_counts = labelled.selectExpr("_label", "1L AS texts", "1L AS n").union(
        term_counts.selectExpr("_label", "0L", "n")
    )
    vocab_size = term_counts.select(count_distinct("_term")).first()[0] + 1
    cost_sql = _to_fixed_point_sql(
        f"ln(sum(n) / {_SMOOTHING}D + {vocab_size})", "cost_per_term"
    )
    classes = label_counts.groupBy(expr("_label AS label")).agg(
        expr(_to_fixed_point_sql("ln(sum(texts))", "prior")), expr(cost_sql)
    )
    classes, num_labels = checkpoint_with_total(classes)
    if num_labels > _MAX_LABELS:
        raise ValueError(
            f"There are {num_labels} labels, but every task has to hold them all: at most {_MAX_LABELS}."
        )
    return classes.selectExpr("collect_list(struct(*))").scalar()


def _join_term_weights(documents: DataFrame, weights: DataFrame) -> DataFrame:
    def explode_terms(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("_key", "explode(_terms) AS _term")
        return exploded.selectExpr(
            "_key", "xxhash64(_key) AS _salt", "xxhash64(_term) AS _term"
        )

    weights, can_broadcast = checkpoint_and_check_broadcastable(weights)
    if can_broadcast:
        return explode_terms(documents).join(broadcast(weights), "_term")
    salter = HotKeySalter(
        explode_terms(
            documents.filter(f"xxhash64(_key) % {_HOT_TERM_SAMPLE_INTERVAL} = 0")
        ).select("_term")
    )
    return salter.scatter(explode_terms(documents), "_term", "_salt").join(
        salter.replicate(weights, "_term").hint("merge"), "_term"
    )


def _with_terms(df: DataFrame, passthrough_sql: str, text_col: str) -> DataFrame:
    return df.select(
        expr(passthrough_sql), array_distinct(extract_terms(text_col)).alias("_terms")
    )


def _to_fixed_point_sql(value_sql: str, alias: str) -> str:
    return f"bigint({_FIXED_POINT_SCALE} * {value_sql}) AS {alias}"

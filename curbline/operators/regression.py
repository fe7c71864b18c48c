"""Regression on one numeric feature and several categorical features, fitted by aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.names import quoted
from curbline.workspace import checkpoint, prepare_lookup_table

# An effect estimated from this many rows is shrunk halfway toward zero.
_EFFECT_PRIOR_WEIGHT = 10


def fit_predict_with_effects(
    training_df: DataFrame,
    scoring_df: DataFrame,
    x: str,
    y: str,
    factors: Sequence[str],
) -> DataFrame:
    """Fit ``y`` on ``training_df`` and add ``predicted`` to ``scoring_df``; null if no training rows are usable.

    The model is a least-squares line in ``x`` plus, for each of ``factors`` in turn, the shrunken mean residual of the
    row's category. Categories unseen in training have no effect. The training data is scanned once to compute
    sufficient statistics per combination of categories. The size of each effects table is measured so that
    low-cardinality factors can be joined without shuffling ``scoring_df``.
    """
    x = f"double({quoted(x)})"
    y = f"double({quoted(y)})"
    sum_terms = {"_n": "1", "_x": x, "_y": y, "_xx": f"{x} * {x}", "_xy": f"{x} * {y}"}
    group_stats = checkpoint(
        training_df.filter(f"{x} + {y} IS NOT NULL")
        .groupBy(*map(quoted, factors))
        .agg(*(expr(f"sum({value}) AS {name}") for name, value in sum_terms.items()))
    )
    mean_x, mean_y, mean_xx, mean_xy = group_stats.selectExpr(
        *(f"sum({name}) / sum(_n)" for name in list(sum_terms)[1:])
    ).first()
    if mean_y is None:
        return scoring_df.selectExpr("*", "double(NULL) AS predicted")
    variance = mean_xx - mean_x * mean_x
    slope = (
        (mean_xy - mean_x * mean_y) / variance if variance > 1e-12 * mean_xx else 0.0
    )
    intercept = mean_y - slope * mean_x

    group_stats = group_stats.selectExpr(
        "*", f"_y - _n * {intercept}D - _x * {slope}D AS _unexplained"
    )
    scoring_df = scoring_df.selectExpr(
        "*", f"{intercept}D + {x} * {slope}D AS predicted"
    )
    for factor in map(quoted, factors):
        effect = expr(f"sum(_unexplained) / (sum(_n) + {_EFFECT_PRIOR_WEIGHT})")
        effects = prepare_lookup_table(
            group_stats.groupBy(factor).agg(effect).toDF("_category", "_effect")
        )
        group_stats = _apply_factor_effect(
            group_stats, effects, factor, "_unexplained", "-_n"
        )
        scoring_df = _apply_factor_effect(scoring_df, effects, factor, "predicted", "1")
    return scoring_df


def _apply_factor_effect(
    df: DataFrame, effects: DataFrame, factor: str, column: str, multiplier: str
) -> DataFrame:
    joined = df.join(effects, expr(f"_category = {factor}"), "left")
    return joined.withColumn(
        column, expr(f"{column} + {multiplier} * coalesce(_effect, 0)")
    ).drop("_category", "_effect")

"""Least-squares linear regression over a short time series stored in a single row.

A series maps each integer time, such as a year, to its count column. The fits use closed-form expressions with
integer arithmetic until the final division, so a constant series has a slope of exactly zero.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbline.functions.names import quoted

Series = Mapping[int, str]


def total(series: Series) -> Column:
    """Return the sum of the series."""
    return expr(" + ".join(map(quoted, series.values())))


def slope(series: Series) -> Column:
    """Return the slope of the regression line, fitted with an intercept."""
    return expr("{} / {}D".format(*_weighted_sum_sql(series, _slope_weights(series))))


def fitted_value(series: Series, time: int) -> Column:
    """Evaluate the regression line at ``time``."""
    weights = [
        Fraction(1, len(series)) + (time - _mean_time(series)) * weight
        for weight in _slope_weights(series)
    ]
    return expr("{} / {}D".format(*_weighted_sum_sql(series, weights)))


def r_squared(series: Series) -> Column:
    """Return the coefficient of determination (R-squared), or null for a constant series."""
    n = len(series)
    columns = [quoted(name) for name in series.values()]
    sum_squares = " + ".join(
        f"pow({n}L * {column} - ({' + '.join(columns)}), 2)" for column in columns
    )
    slope_num, slope_denom = _weighted_sum_sql(series, _slope_weights(series))
    scale = n * n * _time_sum_of_squares(series) / slope_denom**2
    return expr(
        f"try_divide({scale.numerator} * pow({slope_num}, 2), {scale.denominator} * ({sum_squares}))"
    )


def _mean_time(series: Series) -> Fraction:
    return Fraction(sum(series), len(series))


def _time_sum_of_squares(series: Series) -> Fraction:
    return sum((time - _mean_time(series)) ** 2 for time in series)


def _slope_weights(series: Series) -> list[Fraction]:
    if len(series) < 2:
        raise ValueError("A trend needs at least two points in time.")
    return [
        (time - _mean_time(series)) / _time_sum_of_squares(series) for time in series
    ]


def _weighted_sum_sql(series: Series, weights: list[Fraction]) -> tuple[str, int]:
    """Return the weighted sum as a SQL expression for its integer numerator, paired with its denominator."""
    denominator = math.lcm(*(weight.denominator for weight in weights))
    terms = (
        f"{weight * denominator}L * {quoted(name)}"
        for weight, name in zip(weights, series.values())
    )
    return f"({' + '.join(terms)})", denominator

"""A one-week forecast of daily counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.names import quoted

# Event count at which a key's own weekday distribution has the same weight as the global one.
_WEEKDAY_PRIOR = 500
# A key's slope is shrunk by half when it is this many standard errors from zero.
_SLOPE_PRIOR = 2


def forecast_week(
    daily_counts: DataFrame, key_col: str, half_life_weeks: float = 13.0
) -> DataFrame:
    """Forecast days 0 to 6 from the counts ``n`` per ``key_col`` and ``day``, using all days before 0.

    Each forecast is the product of three factors: the weekly total across all keys, extrapolated from the change over
    the last two weeks; the key's share of that total, extrapolated from its linear trend; and the weekday's historical
    share. The last two use exponentially decayed counts with a half-life of ``half_life_weeks``. Low counts are noisy,
    so each key's slope is shrunk towards zero and its weekday distribution towards the global one.
    """
    history = daily_counts.filter("n > 0 AND day < 0").selectExpr(
        "*", "floor(day / 7) AS week"
    )
    history = history.selectExpr(
        "*", f"n * pow(2, (week + 1) / {half_life_weeks}D) AS events"
    )
    weekday_sums_sql = _period_sums_sql(
        "events", "pmod(day, 7)", range(7), "by_weekday"
    )
    moments = (f"coalesce(sum(events * pow(week, {power})), 0)" for power in range(3))
    weekly_totals, weekday_totals, total_events, first_moment, second_moment = (
        history.selectExpr(
            _period_sums_sql("n", "week", range(-3, 0), "by_week"),
            weekday_sums_sql,
            *moments,
        ).first()
    )
    forecast_total = max(
        0, weekly_totals[-1] + (weekly_totals[-1] - weekly_totals[-3]) / 2
    )
    total_events = total_events or 1.0
    mean_week = first_moment / total_events
    week_sum_squares = max(second_moment - first_moment * mean_week, 1.0)

    # Under Poisson noise alone, the variance of the slope is usual_share / week_sum_squares.
    shrinkage_factor = f"try_divide(slope * slope, slope * slope + {_SLOPE_PRIOR**2} * usual_share / {week_sum_squares}D)"
    key_share = f"greatest(0, usual_share + {shrinkage_factor} * slope * {-mean_week}D)"
    global_weekday_share = f"array({', '.join(f'{events / total_events}D' for events in weekday_totals)})[day]"
    weekday_share = f"(that_day + {_WEEKDAY_PRIOR} * {global_weekday_share}) / (events + {_WEEKDAY_PRIOR})"
    slope_sql = f"sum(events * (week - {mean_week}D)) / {week_sum_squares}D AS slope"
    return (
        history.groupBy(quoted(key_col))
        .agg(expr("sum(events) AS events"), expr(slope_sql), expr(weekday_sums_sql))
        .selectExpr(
            "*",
            f"events / {total_events}D AS usual_share",
            "posexplode(by_weekday) AS (day, that_day)",
        )
        .selectExpr(
            quoted(key_col),
            "day",
            f"{forecast_total}D * {key_share} * {weekday_share} AS forecast",
        )
    )


def _period_sums_sql(
    value_sql: str, period_sql: str, periods: range, alias: str
) -> str:
    sums = (
        f"coalesce(sum({value_sql}) FILTER (WHERE {period_sql} = {period}), 0)"
        for period in periods
    )
    return f"array({', '.join(sums)}) AS {alias}"

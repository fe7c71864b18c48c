"""Year range covered by the trend reports."""

from curbline.operators.aggregates import get_count_column_names

YEARS = range(2015, 2020)
COUNT_COLUMN_BY_YEAR = get_count_column_names(YEARS)
YEAR_COUNT_COLUMNS = list(COUNT_COLUMN_BY_YEAR.values())
IN_REPORT_YEARS = f"year IN {tuple(YEARS)}"

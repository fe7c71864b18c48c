"""DuckDB reference queries for the complaint reports."""

from curbline.plans.sql import YEAR_COUNTS, YEAR_SLOPE, parse_date_sql, tokenize_sql

COMPLAINTS_CTES = f"""checked AS (
    SELECT complaint_id, date_received, narrative, {parse_date_sql("date_received")} AS received, year(received)::INT AS year,
           coalesce(lower(product), '') AS product, coalesce(lower(company), '') AS company
    FROM complaints
),
dated AS (SELECT * FROM checked WHERE year IS NOT NULL),
per_company AS (SELECT product, year, company, count(*) AS n FROM dated GROUP BY ALL)"""

COMPLAINTS_VALIDATED = f"""
WITH {COMPLAINTS_CTES} SELECT complaint_id, year IS NOT NULL AS valid, received, year, product, company FROM checked"""

CURRENT_COMPLAINTS = """
SELECT complaint_id, date_received, product, company, outcome, loaded_at
FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY loaded_at DESC) = 1"""

COMPLAINT_CONCENTRATION = f"""
WITH {COMPLAINTS_CTES}
SELECT product, year, sum(n)::BIGINT AS complaints, count(*) AS companies,
       round_even(100 * max(n) / sum(n), 0)::INT AS top_share_pct
FROM per_company GROUP BY ALL"""

COMPANY_COUNT_LISTS = f"""
WITH {COMPLAINTS_CTES} SELECT product, year, list(n ORDER BY n DESC) AS counts FROM per_company GROUP BY ALL"""

TOP_COMPANIES_BY_PRODUCT = f"""
WITH {COMPLAINTS_CTES}
SELECT product, year, row_number() OVER (PARTITION BY product, year ORDER BY n DESC, company)::INT AS place,
       company, n AS complaints, round_even(100 * n / total, 0)::INT AS share_pct
FROM (SELECT *, sum(n) OVER (PARTITION BY product, year) AS total FROM per_company)
QUALIFY place <= 3"""

COMPANY_COMPLAINT_TRENDS = f"""
WITH {COMPLAINTS_CTES} SELECT *, {YEAR_SLOPE} AS ols_coef FROM (SELECT company, {YEAR_COUNTS} FROM dated GROUP BY ALL)"""

EXACT_COMPANIES_PER_PRODUCT = f"""
WITH {COMPLAINTS_CTES}
SELECT product, year, count(*) AS complaints, count(DISTINCT company) AS companies
FROM dated GROUP BY CUBE (product, year)"""

NARRATIVE_DISTINCTIVE_WORDS = f"""
WITH {COMPLAINTS_CTES},
counts AS (
    SELECT product, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY word)::BIGINT AS n_all
    FROM (SELECT product, unnest({tokenize_sql("narrative")}) AS word FROM checked) GROUP BY product, word
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY n / n_all DESC, n DESC, word)::INT AS place,
       word, n, n_all, n / n_all AS share
FROM counts WHERE n >= 5 QUALIFY place <= 20"""

NARRATIVE_WORD_TRENDS = f"""
WITH {COMPLAINTS_CTES},
mentions AS (
    SELECT year, unnest(list_distinct({tokenize_sql("narrative")})) AS word FROM dated WHERE year BETWEEN 2015 AND 2019
)
SELECT *, {YEAR_SLOPE} AS ols_coef FROM (SELECT word, {YEAR_COUNTS} FROM mentions GROUP BY ALL)"""

UNDATED_COMPLAINTS = f"WITH {COMPLAINTS_CTES} SELECT complaint_id, date_received FROM checked WHERE year IS NULL"

COMPLAINTS_PER_YEAR = f"WITH {COMPLAINTS_CTES} SELECT year, count(*) AS complaints FROM checked GROUP BY ALL"

COMPANY_SPELLINGS = """
SELECT lower(company) AS company, count(*) AS spellings FROM (SELECT DISTINCT company FROM complaints) GROUP BY ALL"""

ISSUE_OUTCOMES = (
    "SELECT issue, outcome, count(*) AS complaints FROM complaints GROUP BY ALL"
)

PRODUCT_YEAR_LISTS = f"""
WITH {COMPLAINTS_CTES}
SELECT product, list(year ORDER BY year) AS years, list(n ORDER BY year) AS complaints
FROM (SELECT product, year, count(*) AS n FROM dated GROUP BY ALL) GROUP BY ALL"""

COMPLAINT_HISTORY = "SELECT complaint_id, loaded_at, outcome FROM complaints ORDER BY complaint_id, loaded_at"

"""DuckDB SQL queries for the word reports."""

from curbline.plans.sql import tokenize_sql

BOOK_WORDS = f"SELECT line_id, book_id, unnest({tokenize_sql('line_text')}) AS word FROM book_lines"

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({BOOK_WORDS}) GROUP BY ALL"

WORD_BOOK_INDEX = f"""
SELECT word, sum(uses)::BIGINT AS n, list(book_id ORDER BY book_id) AS book_ids, list(uses ORDER BY book_id) AS counts
FROM (SELECT word, book_id, count(*) AS uses FROM ({BOOK_WORDS}) GROUP BY ALL) GROUP BY ALL"""

TOP_WORDS_BY_LANGUAGE = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)::INT AS place, word, n,
       n / sum(n) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, word, count(*) AS n
      FROM (SELECT lang, unnest({tokenize_sql("text")}) AS word FROM documents) GROUP BY ALL)
QUALIFY place <= 100"""

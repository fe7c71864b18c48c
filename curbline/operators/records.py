"""Parse CSV records from a table of numbered lines: ``file_name``, ``line_no`` and ``line_text``.

Files are never collected into a single task, so the input may be heavily skewed towards one file.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.csv import (
    ends_within_quotes,
    fields,
    split_raw_fields,
    unquote_field,
)
from curbline.functions.names import literal, quoted
from curbline.workspace import prepare_lookup_table

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def extract_file_headers(lines_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return the number (``header_no``) and fields (``header``) of each file's first line, plus ``file_columns``."""
    headers_df = lines_df.groupBy("file_name", *file_columns).agg(
        expr("min(line_no) AS header_no"), expr("min_by(line_text, line_no) AS header")
    )
    return headers_df.withColumn("header", fields("header"))


def extract_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header, split into ``fields`` with quotes preserved."""
    return _parse_lines_after_header(
        lines_df, lines_df.groupBy("file_name").agg(expr("min(line_no) AS header_no"))
    )


def parse_records_by_header(
    lines_df: DataFrame, column_mapping: Mapping[str, str], ignore_case: bool = False
) -> DataFrame:
    """Parse each data line into a row, using ``column_mapping`` to map header names to output column names.

    Field positions are resolved from each file's own header. Fields that are empty, missing from the line or absent
    from the file become null.
    """
    header_expr = "transform(header, name -> lower(name))" if ignore_case else "header"
    escaped_mapping = {
        literal(source.lower() if ignore_case else source): quoted(name)
        for source, name in column_mapping.items()
    }
    position_exprs = (
        f"int(array_position({header_expr}, {source})) - 1 AS {name}"
        for source, name in escaped_mapping.items()
    )
    return (
        _parse_lines_after_header(
            lines_df,
            extract_file_headers(lines_df).selectExpr(
                "file_name", "header_no", *position_exprs
            ),
        )
        .selectExpr(
            "file_name",
            "line_no",
            *(f"get(fields, {name}) AS {name}" for name in escaped_mapping.values()),
        )
        .withColumns({name: unquote_field(name) for name in column_mapping.values()})
        .selectExpr(
            "file_name",
            "line_no",
            *(f"nullif({name}, '') AS {name}" for name in escaped_mapping.values()),
        )
    )


def extract_fields_by_position(
    df: DataFrame, record_column: str, column_mapping: Mapping[int, str]
) -> DataFrame:
    """Add fields of ``record_column`` as columns, using ``column_mapping`` to map 0-based positions to column names.

    Empty fields remain empty strings, and missing fields become null.
    """
    field_exprs = (
        f"get(_fields, {position}) AS {quoted(name)}"
        for position, name in column_mapping.items()
    )
    return (
        df.withColumn("_fields", split_raw_fields(record_column))
        .selectExpr("* EXCEPT (_fields)", *field_exprs)
        .withColumns({name: unquote_field(name) for name in column_mapping.values()})
    )


def assemble_multiline_records(
    lines_df: DataFrame, lines_per_block: int = 16384, as_read: bool = False
) -> DataFrame:
    """Assemble records with multiline quoted fields, returning ``file_name``, the first ``line_no`` and ``record``.

    A line continues a record if it starts inside a quoted field. Since that depends on all preceding lines, each line
    is evaluated for both initial quote states, and the state is propagated at two levels: across blocks of lines, using
    one summary row per block, then within each block. Before the second step, a block's leading continuation lines are
    reassigned to the block where their record starts, so the text is shuffled only once.

    Empty records and each file's header (its first record) are dropped. Lines are joined with line feeds by default.
    With ``as_read``, lines already include their original line terminators, and empty lines may precede the header.
    """
    flagged_df = lines_df.select(
        "file_name",
        "line_no",
        "line_text",
        expr(f"line_no div {lines_per_block} AS block"),
        ends_within_quotes("line_text", starts_within=False).alias("opens"),
        ends_within_quotes("line_text", starts_within=True).alias("stays_open"),
    )
    header_candidate_expr = (
        r"line_text NOT IN ('\n', '\r\n', '\r')" if as_read else "true"
    )
    separator = "''" if as_read else r"'\n'"
    record_expr = f"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, {separator})"
    window_spec = "PARTITION BY file_name, home ORDER BY line_no"
    return (
        flagged_df.join(
            prepare_lookup_table(_summarize_blocks(flagged_df, header_candidate_expr)),
            ["file_name", "block"],
        )
        .selectExpr("*", "if(line_no <= carried_until, opening_block, block) AS home")
        .transform(_with_initial_quote_state, window_spec)
        .selectExpr(
            "*",
            f"max(if(within, NULL, line_no)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS first_line",
        )
        .groupBy("file_name", "home", "first_line")
        .agg(
            expr(f"{record_expr} AS record"),
            expr("max(line_no <=> header_no) AS is_header"),
        )
        .withColumn(
            "record",
            expr(r"trim(TRAILING '\r\n' FROM record)" if as_read else "record"),
        )
        .filter("NOT is_header AND record != ''")
        .selectExpr("file_name", "first_line AS line_no", "record")
    )


def _summarize_blocks(flagged_df: DataFrame, header_candidate_expr: str) -> DataFrame:
    """Return one row per block with the file's ``header_no`` and the bounds of any record the block continues.

    ``carried_until`` is that record's last line in this block, and ``opening_block`` is the block where it starts.
    """
    transitions_expr = "sort_array(collect_list(if(opens OR NOT stays_open, struct(line_no, opens, stays_open), NULL)))"
    final_state_template = f"aggregate({transitions_expr}, {{}}, (within, turn) -> if(within, turn.stays_open, turn.opens))"
    window_spec = "PARTITION BY file_name ORDER BY block"
    return (
        flagged_df.groupBy("file_name", "block")
        .agg(
            expr(f"{final_state_template.format('false')} AS opens"),
            expr(f"{final_state_template.format('true')} AS stays_open"),
            expr(f"min(if({header_candidate_expr}, line_no, NULL)) AS first_line"),
            expr("min(if(stays_open, NULL, line_no)) AS first_close"),
            expr("max(line_no) AS last_line"),
        )
        .transform(_with_initial_quote_state, window_spec)
        .selectExpr(
            "file_name",
            "block",
            f"min(first_line) OVER ({window_spec}) AS header_no",
            "if(within, coalesce(first_close, last_line), NULL) AS carried_until",
            f"max(if(within AND first_close IS NULL, NULL, block)) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}) AS opening_block",
        )
    )


def _with_initial_quote_state(rows: DataFrame, in_order: str) -> DataFrame:
    """Add a ``within`` column indicating whether each line or block starts inside a quoted field.

    Depending on its ``opens`` and ``stays_open`` flags, each preceding row in the ``in_order`` window preserves,
    toggles or overwrites the quote state. The result follows from the last overwrite and the parity of later toggles.
    """
    toggle_count_expr = (
        f"count_if(opens AND NOT stays_open) OVER ({in_order} {_PRECEDING_ROWS_FRAME})"
    )
    last_overwrite_expr = f"last_value(if(opens = stays_open, int(opens) + flips, NULL)) IGNORE NULLS OVER ({in_order} {_PRECEDING_ROWS_FRAME})"
    toggle_counts_df = rows.selectExpr("*", f"{toggle_count_expr} AS flips")
    return toggle_counts_df.selectExpr(
        "* EXCEPT (flips)",
        f"(coalesce({last_overwrite_expr}, 0) + flips) % 2 = 1 AS within",
    )


def _parse_lines_after_header(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    data_lines_df = (
        lines_df.filter("line_text != ''")
        .join(prepare_lookup_table(headers_df), "file_name")
        .filter("line_no > header_no")
    )
    return data_lines_df.withColumn("fields", split_raw_fields("line_text")).drop(
        "header_no"
    )

"""Test column functions against Python reference implementations."""

import csv
import io
import itertools
import re
from datetime import date

import dateutil.parser
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.functions import trend
from curbline.functions.addresses import COUNTY_ALIASES, house_number
from curbline.functions.csv import fields
from curbline.functions.dates import parse_date
from curbline.functions.text import words
from tests.support import create_df, read_table_rows


def evaluate_column(spark, texts, expr) -> list:
    """Evaluate ``expr`` for each input string, supplied in a column named ``text``."""
    return [
        row[0]
        for row in create_df(spark, "text string", [(text,) for text in texts])
        .select(expr)
        .collect()
    ]


@pytest.mark.parametrize("strip_letters", [True, False])
def test_house_number_matches_reference_parser(spark, strip_letters):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("07a- .", repeat=length)
    ]
    texts += ["2147483647", "2147483648", "0" * 30 + "5", "9" * 30, "+1", "1\n", "1é"]

    def parse_house_number(text):
        digits = re.sub("[-A-Za-z]" if strip_letters else "-", "", text).strip(" ")
        return (
            int(digits)
            if re.fullmatch("[0-9]+", digits) and int(digits) < 2**31
            else None
        )

    assert evaluate_column(spark, texts, house_number("text", strip_letters)) == [
        parse_house_number(text) for text in texts
    ]


def test_builtin_county_aliases_match_lookup_table(supplied):
    assert COUNTY_ALIASES == {
        row["spelling"]: row["borocode"]
        for row in read_table_rows(supplied, "county_aliases")
    }


def test_words_splits_on_same_whitespace_as_python(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x11000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{character}b" for character in characters]
    assert evaluate_column(spark, texts, words("text")) == [
        text.split() for text in texts
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text(" \t\n\xa0\u200baé,"), min_size=20, max_size=40))
def test_words_matches_str_split(spark, texts):
    assert evaluate_column(spark, texts, words("text")) == [
        text.split() for text in texts
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\n\\'), min_size=1, max_size=5), min_size=20, max_size=40
    ),
    st.booleans(),
)
def test_csv_fields_round_trip_with_csv_writer(spark, records, quote_all):
    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate_column(spark, map(serialize_record, records), fields("text"))
        == records
    )


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    text = 'say ""a"", ' * 50_000
    assert evaluate_column(spark, [f'1,"{text}",2'], fields("text")) == [
        ["1", text.replace('""', '"'), "2"]
    ]


def test_parse_date_with_custom_formats(spark):
    texts = ["05.03.2017", "5.3.2017", "30.02.2017", "5 Mar 2017", "2017-03-05"]
    parsed = evaluate_column(
        spark, texts, parse_date("text", ["dd.MM.yyyy", "d MMM yyyy"])
    )
    assert parsed == [date(2017, 3, 5), None, None, date(2017, 3, 5), None]


@pytest.mark.parametrize(
    "times", [range(2015, 2020), range(8), (1, 2), (-3, 0, 10, 11)]
)
def test_linear_trend_matches_numpy(spark, times):
    columns_by_time = {time: f"at {time}" for time in times}
    counts = np.random.default_rng(1).integers(0, 10**12, (20, len(columns_by_time)))
    df = spark.createDataFrame(counts.tolist(), list(columns_by_time.values()))
    fits = df.select(
        trend.slope(columns_by_time),
        trend.fitted_value(columns_by_time, 30),
        trend.r_squared(columns_by_time),
    ).collect()
    for values, fit in zip(counts, fits):
        coeffs = np.polyfit(times, values, 1)
        assert tuple(fit) == pytest.approx(
            (coeffs[0], np.polyval(coeffs, 30), np.corrcoef(times, values)[0, 1] ** 2)
        )


def test_constant_series_has_zero_slope_and_null_r_squared(spark):
    columns_by_time = {2015: "a", 2016: "b", 2017: "c"}
    constant_df = create_df(spark, "a long, b long, c long", [(10**11 + 1,) * 3])
    assert tuple(
        constant_df.select(
            trend.slope(columns_by_time), trend.r_squared(columns_by_time)
        ).first()
    ) == (0.0, None)

"""Edge-case tests for column expressions. All input strings are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from firmpulse.functions import arrays, dates, delimited, numbers, text
from tests.building import make_df

fast_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)
edge_case_texts = st.text(alphabet=' ab,;"\\\r\n%+&ü精𝒜', max_size=8)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        row[1] for row in sorted(df.select("place", expression(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            text.is_usable,
            {None: False, "": False, "N/A": False, "n/a": True, "NA": True, " ": True},
        ),
        (text.strip_space, {"\t a b \n": "a b", " ": "", None: None}),
        (text.scrub, {"a,b;c\r\nd": "abc\r d"}),
        (
            text.percent_encode,
            {"A & B": "A%20%26%20B", "a+b~*.-_": "a%2Bb%7E*.-_", "ü": "%C3%BC"},
        ),
        (
            text.phrase,
            {
                " Müller-WERKE, S.A. ": "müller werke s a",
                "İZMİR 3M": "izmir 3m",
                "--": "",
                None: None,
            },
        ),
        (
            text.terms,
            {"Über uns: über 2024, ÜBER!": ["über", "2024"], "𝒜𝒜𝒜": [], None: []},
        ),
        (
            numbers.plain_decimal,
            {
                "-1.50": Decimal("-1.5"),
                "1e3": None,
                " 1": None,
                "1\n": None,
                "NaN": None,
                "": None,
            },
        ),
        (
            numbers.whole_number,
            {
                "12.0": 12,
                "-3": -3,
                "5000000000": 5 * 10**9,
                "12.7": None,
                "9" * 30: None,
            },
        ),
        (
            numbers.finite_number,
            {".5": 0.5, "1e-3": 0.001, "Infinity": None, "0,5": None},
        ),
        (
            dates.iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-1": None,
                "2024-02-01 10": None,
            },
        ),
        (
            delimited.cell_value,
            {"nan": None, None: "", "NA": "NA", "N/A": "N/A", " nan": " nan"},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_expressions(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == list(expected.values())


def test_format_price_rounds_half_up_and_uses_decimal_comma(spark):
    prices = [Decimal("2.675"), Decimal("0.125"), Decimal("1234567"), Decimal(0), None]
    assert evaluate_expression(
        spark, numbers.format_price, prices, "decimal(24,6)"
    ) == ["2,68", "0,13", "1234567,00", "0,00", None]


def test_equal_ratios_produce_identical_doubles(spark):
    pairs = [(Decimal("1.1") * factor, Decimal(factor)) for factor in (1, 3, 7, 49)]
    ratios_df = make_df(spark, "a decimal(18,4), b decimal(18,4)", pairs).select(
        numbers.exact_ratio("a", "b")
    )
    assert {ratio for (ratio,) in ratios_df.collect()} == {1.1}


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30, 5, 999)]
    assert evaluate_expression(
        spark, dates.iso_instant, dst_gap_timestamps, "timestamp_ntz"
    ) == ["2024-03-10T02:30:05Z"]
    assert evaluate_expression(
        spark, dates.floor_to_hours, dst_gap_timestamps, "timestamp_ntz"
    ) == [datetime(2024, 3, 10, 2)]


def test_take_while_valid_stops_at_first_invalid_element(spark):
    inputs = [[1, -1, 2], [-1], [1, 2], [], None]
    prefixes = evaluate_expression(
        spark,
        lambda value: arrays.take_while_valid(value, lambda item: item < 0),
        inputs,
        "array<int>",
    )
    assert prefixes == [[1], [], [1, 2], [], None]


@fast_settings
@given(
    records=st.lists(
        st.lists(edge_case_texts, min_size=2, max_size=4), min_size=5, max_size=20
    )
)
def test_join_and_split_cells_match_csv_module(spark, records):
    def to_csv_line(cells):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(cells) for cells in records]
    assert (
        evaluate_expression(
            spark,
            lambda cells: delimited.join_cells(cells, ";"),
            records,
            "array<string>",
        )
        == lines
    )
    assert (
        evaluate_expression(
            spark, lambda value: delimited.split_cells(value, ";"), lines
        )
        == records
    )


def test_split_cells_handles_very_long_quoted_cell(spark):
    long_cell = 'a";' * 50_000
    line = 'x;"{}"'.format(long_cell.replace('"', '""'))
    assert evaluate_expression(
        spark, lambda value: delimited.split_cells(value, ";"), [line]
    ) == [["x", long_cell]]


@fast_settings
@given(names=st.lists(edge_case_texts, min_size=5, max_size=20))
def test_percent_encode_round_trips(spark, names):
    assert [
        unquote(encoded)
        for encoded in evaluate_expression(spark, text.percent_encode, names)
    ] == names

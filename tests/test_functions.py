"""Tests for column expressions."""

import csv
import html
import io
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import make_df, options, values
from wellbook.functions import calendar, numbers, parsing, text
from wellbook.functions.references import decode_plain_references
from wellbook.functions.hashing import row_hash, surrogate_key


def evaluate(function, inputs, data_type="string"):
    input_df = make_df(f"place int, given {data_type}", enumerate(inputs))
    result_df = input_df.withColumn("result", function(col("given")))
    return [result for _, result in values(result_df, "place", "result")]


def assert_maps(function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(function, cases, data_type))) == cases


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_bigint_returns_exact_value_or_null(ansi):
    valid = {
        "7": 7,
        "+7.0": 7,
        "-007": -7,
        "7e2": 700,
        "700E-2": 7,
        ".5e1": 5,
        "0e999": 0,
    }
    valid |= {"9007199254740993.00": 2**53 + 1, "-9223372036854775808": -(2**63)}
    invalid = [
        "",
        "1.5",
        "75e-1",
        " 7",
        "7\n",
        "7L",
        "٧",
        "9223372036854775808",
        "1e19",
    ]
    invalid += ["7." + "0" * 40 + "1", "1e99999999999", "1e-99999999999"]
    with options({"spark.sql.ansi.enabled": ansi}):
        assert_maps(parsing.parse_bigint, valid | dict.fromkeys(invalid))


def test_parse_double_accepts_only_finite_decimals():
    invalid = ["", "nan", "Infinity", "1e400", "1.5d", "0x1p3", "1,5", " 1", "."]
    valid = {"-0.00000001": -1e-8, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    assert_maps(parsing.parse_double, valid | dict.fromkeys(invalid))


def test_parse_instant_defaults_to_utc_regardless_of_session_time_zone():
    valid = {
        "2023-01-10": utc(2023, 1, 10),
        "2024-02-29 23:59:59.25": utc(2024, 2, 29, 23, 59, 59, 250_000),
        "2023-01-10T22:00:00-03:00": utc(2023, 1, 11, 1),
    }
    invalid = [
        "2026",
        "2023-02-29",
        "2023-1-10",
        "2023-01-10 24:00:00",
        "2023-01-10Z",
        "now",
    ]
    with options({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(parsing.parse_instant, valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\n\ré'), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trips_csv_writer_output(records):
    serialized = []
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        serialized.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(parsing.csv_fields, serialized) == records


def test_csv_fields_rejects_only_unclosed_quotes_and_supports_long_fields():
    lenient_cases = {
        'a"b,c': ['a"b', "c"],
        '"a"b"",c': ['ab""', "c"],
        '""x,"y,"z': ["x", "y,z"],
    }
    assert_maps(
        parsing.csv_fields, lenient_cases | dict.fromkeys(['a,"b', '"a""b,c', '"""'])
    )
    long_field = 'say "x", ' * 50_000
    assert evaluate(
        parsing.csv_fields, ['1,"' + long_field.replace('"', '""') + '"']
    ) == [["1", long_field]]


def test_decode_plain_references_matches_html5():
    encoded = [
        "&nbsp1&period;50&#160",
        "&#x32&#46;&#X0033;&Tab;",
        "&amp;nbsp;",
        "&period 1&#1;",
    ]
    encoded += ["&&#;&nope;", "plain"]
    assert_maps(
        decode_plain_references, {text: html.unescape(text) for text in encoded}
    )


def test_names_are_normalized_for_matching_search_and_display():
    assert_maps(
        text.match_key,
        {" Área—Nº 1.": "AREANO 1", "ﬁncá  uno": "FINCA UNO", None: None},
    )
    assert_maps(text.search_form, {"CAÑADÓN Nº": "canadon nº"})
    assert_maps(text.display_form, {"\tgas\u00a0 ágil ": "GAS ÁGIL"})


def test_calendar_functions_handle_boundary_values():
    assert_maps(
        calendar.days_in_month, {date(2024, 2, 1): 29, date(2023, 2, 1): 28}, "date"
    )
    month_start_cases = {12: date(2026, 12, 1), 13: None, 0: None, 2**40: None}
    assert_maps(
        lambda month: calendar.month_start(lit(2026), month),
        month_start_cases,
        "bigint",
    )
    midnight_cases = {
        utc(2026, 10, 1, 2): date(2026, 9, 30),
        utc(2026, 10, 1, 3): date(2026, 10, 1),
    }
    time_zone = "America/Argentina/Buenos_Aires"
    assert_maps(
        lambda instant: calendar.local_date(instant, time_zone),
        midnight_cases,
        "timestamp",
    )


def test_percent_change_is_null_unless_base_is_positive():
    cases = {50.0: 80.0, 0.0: None, -1.0: None, None: None}
    assert_maps(lambda base: numbers.percent_change(lit(90.0), base), cases, "double")


def test_surrogate_key_distinguishes_null_and_empty_ids():
    df = make_df("month int, id string", [(1, None), (1, ""), (1, ":")])
    assert len(set(values(df.select(surrogate_key("month", "id"))))) == 3


def test_row_hash_distinguishes_nulls_and_field_boundaries():
    df = make_df(
        "x string, y string",
        [("a", ""), ("", "a"), ("a", None), (None, "a"), ("a", "")],
    )
    assert len(set(values(df.select(row_hash("x", "y").alias("hash"))))) == 4

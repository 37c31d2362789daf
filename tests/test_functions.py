"""Tests for column expression helpers."""

from datetime import date

from pyspark.sql.functions import concat_ws, lit, struct

from netlapse.functions import times
from netlapse.functions.cells import csv_cells, whole_number
from netlapse.functions.cities import city_label, folded_name
from netlapse.functions.measures import finite_or_null, fixed_point
from netlapse.functions.wire import is_valid_message, parse_message_fields, series_key
from tests.builders import (
    INF,
    NAN,
    at_hour,
    evaluate_expression,
    make_dataframe,
    row,
    ts,
)


def test_unknown_cities_are_labelled_by_subdivision(spark):
    labels = {
        ("unknown", "ENG", "LND"): "unknown (ENG, LND)",
        ("unknown", "ENG", None): "unknown (ENG)",
        ("unknown", "ENG", ""): "unknown (ENG)",
        ("unknown", "", "LND"): "unknown (LND)",
        ("unknown", None, "LND"): "unknown (LND)",
        ("unknown", "", ""): "unknown",
        ("unknown", None, None): "unknown",
        ("Unknown", "ENG", None): "Unknown",
        (None, "ENG", None): None,
    }
    df = make_dataframe(
        spark,
        [
            row(0, city, key=("GB", subdiv1, subdiv2))
            for city, subdiv1, subdiv2 in labels
        ],
    )
    assert [label for (label,) in df.select(city_label()).collect()] == list(
        labels.values()
    )


def test_case_folding_preserves_accents_and_inner_whitespace(spark):
    cases = {" BÉGIN ": "bégin", "Be\u0301gin": "bégin", "\tA B": "\ta b", "": ""}
    assert evaluate_expression(spark, folded_name, cases) == cases


def test_non_finite_values_become_null(spark):
    cases = {
        0.5: 0.5,
        -1.0: -1.0,
        1e308: 1e308,
        INF: None,
        -INF: None,
        NAN: None,
        None: None,
    }
    assert evaluate_expression(spark, lambda _: finite_or_null("given"), cases) == cases


def test_fixed_point_truncates_and_returns_null_when_out_of_range(spark):
    cases = {
        2 / 3: 6666666666,
        0.57: 5699999999,
        1.0: 10**10,
        -2 / 3: -6666666666,
        9e8: 9 * 10**18,
        1e9: None,
        -1e9: None,
        INF: None,
        NAN: None,
        None: None,
    }
    assert evaluate_expression(spark, fixed_point, cases) == cases


def test_whole_number_parses_only_int64_values(spark):
    cases = dict.fromkeys(["9", "9.0", "009", " 9", "9 ", "+9", "9.00"], 9)
    cases |= dict.fromkeys(
        ["9.5", "9.00000000001", "tbd", "?", "9;10", "9\n", "", None], None
    )
    cases |= {str(2**63 - 1): 2**63 - 1, f"{2**53 + 1}.0": 2**53 + 1, str(2**63): None}
    assert evaluate_expression(spark, whole_number, cases) == cases


def test_csv_cells_handles_quoted_and_empty_fields(spark):
    # The lines with unterminated quotes are synthetic test data.
    cases = {
        "NA,01, x ": ["NA", "01", " x "],
        ',"",': [None, None, None],
        '"a,b","say ""hi""",""""': ["a,b", 'say "hi"', '"'],
        'back\\,5" disk': ["back\\", '5" disk'],
        f'"{'a""' * 20000}"': ['a"' * 20000],
        '"open,b': None,
        'a,"still ""open': None,
    }
    assert evaluate_expression(spark, csv_cells, cases) == cases


def test_valid_messages_are_exactly_a_key_and_two_integers(spark):
    # The malformed payloads are synthetic test data.
    malformed = [None, "", "k 1", " 1 2", "k  1 2", "k 1 2 ", "k 1 2\n", "k\t 1 2"]
    malformed += ["k +1 2", "k 1.0 2"]
    cases = dict.fromkeys([*malformed, f"k {10**18} 2"], False)
    cases |= dict.fromkeys(["k 1 2", "a.?? -01 -2", f"k {10**18 - 1} 2"], True)
    assert evaluate_expression(spark, is_valid_message, cases) == cases


def test_numeric_message_fields_are_parsed_as_integers(spark):
    def parse_to_struct(payload):
        return struct(
            *(
                column.alias(name)
                for name, column in parse_message_fields(payload).items()
            )
        )

    cases = {"a.b -007 12": {"ts": 12, "key": "a.b", "value": -7}}
    assert evaluate_expression(spark, parse_to_struct, cases) == cases


def test_series_key_joins_parts_with_dots(spark):
    def build_key(location):
        return series_key("net", lit("EU"), lit("region"), location, lit("city_count"))

    assert evaluate_expression(spark, build_key, ["9"]) == {
        "9": "net.EU.region.9.city_count"
    }


def test_days_hours_and_weeks_are_utc(spark):
    def format_time_parts(timestamp):
        day = times.utc_day(timestamp)
        return concat_ws(
            " ", day, times.utc_hour(timestamp), times.truncate_to_week(day)
        )

    cases = {
        at_hour(0): "2024-03-09 0 2024-03-04",
        at_hour(47.99): "2024-03-10 23 2024-03-04",
        at_hour(48): "2024-03-11 0 2024-03-11",
        at_hour(-ts(0) / 3600 - 0.5): "1969-12-31 23 1969-12-29",
    }
    assert evaluate_expression(spark, format_time_parts, cases) == cases


def test_converts_to_and_from_epoch_seconds(spark):
    assert evaluate_expression(spark, times.from_epoch, [ts(30)]) == {
        ts(30): at_hour(30)
    }
    assert evaluate_expression(spark, times.to_epoch, [at_hour(30.0002)]) == {
        at_hour(30.0002): ts(30)
    }
    assert (
        times.parse_epoch_seconds("2024-03-09")
        == times.parse_epoch_seconds("2024-03-09T02:00+02:00")
        == ts(0)
    )
    assert times.format_iso_date(ts(23.5)) == "2024-03-09"


def test_out_of_range_epoch_seconds_are_clamped_to_valid_dates(spark):
    cases = {ts(1): date(2024, 3, 9), 10**17: date.max, -(10**17): date.min}
    assert (
        evaluate_expression(
            spark, lambda ts: times.utc_day(times.to_clamped_timestamp(ts)), cases
        )
        == cases
    )

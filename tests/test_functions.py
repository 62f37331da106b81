"""Tests for scalar functions, focusing on edge cases that a plain cast gets wrong."""

import hashlib
from datetime import UTC, date, datetime

import pytest

from tests.building import at, day
from vitalstrata.functions import ids, numbers, string_literal, times
from vitalstrata.operators.frames import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a function that maps each input (a scalar or tuple) to the result of a SQL expression."""

    def evaluate_expression(expression: str, inputs, schema: str = "x string") -> dict:
        df = create_local_df(
            spark,
            [value if isinstance(value, tuple) else (value,) for value in inputs],
            schema,
        )
        return dict(
            zip(inputs, df.selectExpr(expression).toArrow()[0].to_pylist(), strict=True)
        )

    return evaluate_expression


def test_number_accepts_only_finite_decimal_and_exponent_notation(evaluate):
    expected = {
        " 26 ": 26.0,
        "007": 7.0,
        "3e0": 3.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E-2": 0.01,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "n/a",
            "1,5",
            "NaN",
            "inf",
            "1d",
            "0x1p3",
            "1e999",
            "1\n",
            "1 2",
            "٣",
        ]
    )
    assert evaluate(numbers.number("x"), expected) == expected


def test_whole_number_truncates_and_preserves_64_bit_precision(evaluate):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "3e2": 300,
        " 5 ": 5,
        str(2**63 - 1): 2**63 - 1,
        str(2**53 + 1): 2**53 + 1,
    }
    expected |= dict.fromkeys([str(2**63), "1e30", "x", None])
    assert evaluate(numbers.whole_number("x"), expected) == expected


def test_duration_seconds(evaluate):
    expected = {"-18000s": -18000, "95.600s": 95, "60": 60, "s": None, "": None}
    assert evaluate(numbers.duration_seconds("x"), expected) == expected


def test_powers_of_ten_are_exact(evaluate):
    expected = {
        (68251, exponent): 68251 * float(f"1e{exponent}") for exponent in range(-12, 13)
    } | {(1, None): None}
    assert (
        evaluate(numbers.times_power_of_ten("x", "y"), expected, "x double, y bigint")
        == expected
    )


def test_round_to_tenth_rounds_half_away_from_zero(evaluate):
    expected = {0.25: 0.3, -0.25: -0.3, 19.3 - 8.1: 11.2, 0.04: 0.0}
    assert evaluate(numbers.round_to_tenth("x"), expected, "x double") == expected


def test_format_decimal_never_uses_scientific_notation(evaluate):
    expected = {
        68250.0: "68250.0",
        23.4: "23.4",
        12345678.0: "12345678.0",
        0.0005: "0.0005",
        None: None,
    }
    assert evaluate(numbers.format_decimal("x"), expected, "x double") == expected


def test_timestamp_parsers_each_accept_one_format(evaluate):
    expected = {
        "2025-03-01T00:00:07.25Z": at(7.25),
        "2025-03-01T00:00:07": None,
        "2025-02-30T00:00:00Z": None,
    }
    assert evaluate(times.utc_instant("x"), expected) == expected
    expected = {
        "2025-03-01 01:30:00 +0130": at(),
        "2025-03-01 01:30": None,
        "2025-03-01 25:00:00 +0000": None,
    }
    assert evaluate(times.parse_offset_timestamp("x"), expected) == expected


def test_leading_date_parses_date_prefix_without_time_zone_conversion(evaluate):
    expected = {
        "2025-03-01 00:10:00 +0200": day(1),
        "2025-3-1 00:10": None,
        "2025-02-29 1": None,
        "0000-01-01": None,
    }
    assert evaluate(times.leading_date("x"), expected) == expected


def test_civil_date_is_null_for_incomplete_or_invalid_dates(evaluate):
    expected = {
        ("2024", "2", "29"): date(2024, 2, 29),
        ("25", " 3", "1e0"): date(25, 3, 1),
    }
    expected |= dict.fromkeys(
        [("2025", "2", "29"), ("2025", None, "1"), ("0", "1", "1"), ("20250", "1", "1")]
    )
    expected |= dict.fromkeys([("2025", "-3", "1"), ("2025", "3", "101")])
    schema = "year string, month string, day string"
    assert (
        evaluate(times.civil_date("struct(year, month, day)"), expected, schema)
        == expected
    )


def test_civil_date_struct(evaluate):
    expected = {day(9): {"year": 2025, "month": 3, "day": 9}}
    assert evaluate(times.civil_date_struct("x"), expected, "x date") == expected


def test_local_date_applies_utc_offset(evaluate):
    late_evening = at(hours=23.5)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    expected = {
        (late_evening, 3600): day(2),
        (late_evening, None): day(1),
        (at(), -1): day(0),
        (pre_epoch, 0): pre_epoch.date(),
    }
    expected |= {
        (None, 0): None,
        (late_evening, 2**63 - 1): None,
        (late_evening, 10**15): None,
    }
    assert (
        evaluate(times.local_date("x", "y"), expected, "x timestamp, y bigint")
        == expected
    )


def test_minutes_between_counts_minute_boundaries_crossed(evaluate):
    expected = {
        (at(50), at(70)): 1,
        (at(0), at(59.9)): 0,
        (at(70), at(50)): -1,
        (at(), None): None,
    }
    assert (
        evaluate(times.minutes_between("x", "y"), expected, "x timestamp, y timestamp")
        == expected
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(at().replace(tzinfo=None))


def test_content_hash_encodes_nulls_as_none_string(evaluate):
    expected = {
        ("é", None): hashlib.sha1("é|None".encode()).hexdigest(),
        ("", ""): hashlib.sha1(b"|").hexdigest(),
    }
    assert (
        evaluate(ids.content_hash("x", "y"), expected, "x string, y string") == expected
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${env:HOME}", "line\nbreak", '"%_', ""]
)
def test_string_literal_round_trips(evaluate, text):
    assert evaluate(string_literal(text), ["any"]) == {"any": text}

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from dimlake.functions import times
from dimlake.functions.numbers import finite_or_null, lenient_cast, sentinel_to_null
from dimlake.functions.text import blank_to_null, clean_text, normalize_case
from tests.support import NON_DEFAULT_CONF, at, frame, settings


@pytest.fixture(params=[{}, NON_DEFAULT_CONF], ids=["usual", "unusual"])
def check(request, spark):
    """Assert that a function maps each key of ``cases`` to its value, under both Spark configs."""

    def assert_cases(function, input_type, cases):
        df = frame(spark, f"value {input_type}", [(value,) for value in cases])
        with settings(spark, request.param):
            results = (
                df.select(function(F.col("value"))).toArrow().column(0).to_pylist()
            )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_clean_text_trims_only_spaces_and_nulls_ascii_blanks(check):
    cases = {
        " a b ": "a b",
        "\ta\n": "\ta\n",
        " \ta": "\ta",
        "\xa0": "\xa0",
        "\x01": "\x01",
    }
    check(clean_text, "string", cases | dict.fromkeys(["", "  ", " \t\r\n\f\v", None]))


def test_blank_to_null_preserves_padding(check):
    check(blank_to_null, "string", {" a ": " a ", " ": None})


def test_normalize_case_applies_only_full_unicode_uppercasing(check):
    check(normalize_case, "string", {"Straße": "STRASSE", "ﬁn": "FIN", "é  x": "É  X"})


def test_integer_cast_truncates_fractions(check):
    cases = {
        "12": 12,
        "-12.9": -12,
        "+7.": 7,
        "0012": 12,
        "\t5 \n": 5,
        "32767.9": 32767,
    }
    check(lambda col: lenient_cast(col, "smallint"), "string", cases)


def test_integer_cast_returns_null_for_invalid_input(check):
    cases = ["", ".5", "1.5E12", "1,5", "n/a", "1 2", "٣", "5 ", "\x015", "32768", None]
    check(lambda col: lenient_cast(col, "smallint"), "string", dict.fromkeys(cases))


def test_bigint_cast_preserves_precision(check):
    cases = {f"{2**63 - 1}.0": 2**63 - 1, f"{-(2**63)}": -(2**63), f"{2**63}": None}
    check(lambda col: lenient_cast(col, "bigint"), "string", cases)


def test_double_cast_accepts_decimal_and_scientific_notation(check):
    cases = {"2.4e2": 240.0, " .5\t": 0.5, "-1.": -1.0, "-Infinity": -math.inf}
    invalid_cases = dict.fromkeys(["3:45", "1,5", "3d", "2f", "0x1p4", "e5", ""])
    check(lambda col: lenient_cast(col, "double"), "string", cases | invalid_cases)
    check(lambda col: F.isnan(lenient_cast(col, "double")), "string", {"NaN": True})


def test_sentinels_and_non_finite_numbers_become_null(check):
    check(sentinel_to_null, "smallint", {0: None, 1999: 1999, -1: -1})
    check(finite_or_null, "double", {1.5: 1.5, math.nan: None, -math.inf: None})


def test_epoch_ms_to_time_truncates_toward_zero_and_nulls_out_of_range_values(check):
    cases = {
        1999: at("1970-01-01 00:00:01"),
        -999: at("1970-01-01"),
        -1001: at("1969-12-31 23:59:59"),
        1741487400000: at("2025-03-09 02:30"),
        253402300799999: at("9999-12-31 23:59:59"),
        -62135596800999: at("0001-01-01"),
    }
    out_of_range = dict.fromkeys(
        [253402300800000, -62135596801000, 2**63 - 1, -(2**63)]
    )
    check(
        times.epoch_ms_to_time,
        "string",
        {str(ms): t for ms, t in (cases | out_of_range).items()},
    )


def test_hour_and_week_start_ignore_dst_transitions(check):
    hour_cases = {
        at("2025-03-09 02:30"): at("2025-03-09 02:00"),
        at("1969-12-31 23:59:59"): at("1969-12-31 23:00"),
    }
    check(times.hour_start, "timestamp_ntz", hour_cases)
    check(
        times.week_start, "timestamp_ntz", {at("2025-01-05 23:59"): date(2024, 12, 30)}
    )


def test_calendar_parts_use_iso_week_and_calendar_year(check):
    def to_parts_array(timestamp):
        return F.array(*times.calendar_parts(timestamp).values())

    cases = {
        at("2024-12-31 23:00"): [23, 31, 3, 1, 12, 2024],
        at("2021-01-03"): [0, 3, 1, 53, 1, 2021],
    }
    check(to_parts_array, "timestamp_ntz", cases)

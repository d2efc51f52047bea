"""Tests for whitespace stripping, title casing and strict parsing. All names are fictional."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import BooleanType, LongType

from modelyard.functions.parsing import (
    parse_as,
    parse_double,
    parse_long,
    parse_timestamp,
)
from modelyard.functions.text import strip, title_case
from tests.support import apply_column_function


def test_strip_removes_leading_and_trailing_whitespace(spark):
    cases = {
        " \t\n a  b\u00a0\u2003\r\n": "a  b",
        " \u3000": "",
        f"a{' ' * 200_000}b ": f"a{' ' * 200_000}b",
        None: None,
    }
    assert apply_column_function(spark, strip, cases) == cases


def test_title_case_capitalizes_each_letter_sequence(spark):
    cases = {
        "o'neil mc-GEE 3rd": "O'Neil Mc-Gee 3Rd",
        "ИВАНОВ\tøst": "Иванов\tØst",
        "e\u0301ric": "E\u0301Ric",
        "王aB Ⅷ": "王Ab Ⅷ",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, title_case, cases) == cases
    assert (
        apply_column_function(spark, lambda text: title_case(title_case(text)), cases)
        == cases
    )


def test_parse_long_accepts_only_64_bit_integers(spark):
    invalid = ["100.0", "1e2", "", " 1", "1\n", "١٢", str(2**63), None]
    cases = {"0200": 200, "+5": 5, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)}
    assert apply_column_function(spark, parse_long, cases) == cases


def test_parse_double_accepts_only_decimal_numbers(spark):
    invalid = ["1d", "0x10", "NaN", "Infinity", ".", "1e", "1 "]
    cases = {"1.": 1.0, "-.5": -0.5, "2E-2": 0.02, **dict.fromkeys(invalid)}
    assert apply_column_function(spark, parse_double, cases) == cases


def test_parse_timestamp_accepts_only_valid_iso_formats(spark):
    invalid = [
        "2025-01",
        "2025-02-30",
        "2025-1-2",
        "2025-01-02 24:00:00",
        "2025-01-02T10:00",
    ]
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5),
        **dict.fromkeys(invalid),
    }
    assert apply_column_function(spark, parse_timestamp, cases) == cases


def test_strict_parsing_error_includes_invalid_value(spark):
    def parse_strict(text):
        return parse_as(text, LongType(), strict=True)

    assert apply_column_function(spark, parse_strict, ["7", None]) == {
        "7": 7,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="'auto' is not a readable bigint"):
        apply_column_function(spark, parse_strict, ["7", "auto"])


def test_parse_as_rejects_unsupported_type():
    with pytest.raises(TypeError, match="boolean"):
        parse_as("text", BooleanType())

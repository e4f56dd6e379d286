"""Strict parsers for raw text. Invalid input yields null instead of raising or being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"-?\d+(\.\d+)?"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_YMD = r"\d{8}"


def _when_matches(pattern: str, text: str, value_expr: str) -> Column:
    return expr(rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value_expr} END")


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return _when_matches(_INTEGER, text, f"try_cast({text} AS {data_type})")


def parse_count(text: str) -> Column:
    """Parse a 32-bit integer, ignoring leading and trailing spaces."""
    return parse_integer(f"trim({text})", "int")


def parse_degrees(text: str) -> Column:
    """Parse a plain decimal with magnitude below 1000 as ``DECIMAL``, for exact comparison and rounding."""
    return _when_matches(_DECIMAL, text, f"try_cast({text} AS DECIMAL(38, 35))")


def parse_time(text: str) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _when_matches(_TIME, text, f"try_cast({text} AS TIMESTAMP_NTZ)")


def parse_ymd(text: str) -> Column:
    """Parse a valid date in the exact format ``yyyyMMdd``."""
    return _when_matches(_YMD, text, f"try_to_date({text}, 'yyyyMMdd')")


def decode_utf8(payload: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return expr(f"make_valid_utf8(string({payload}))")

"""Wall-clock arithmetic that does not depend on the session's time zone.

Timestamps are ``timestamp_ntz``. Spark's ``unix_timestamp``, ``date_trunc`` and ``date_format`` would
convert them via the session time zone and shift times in a daylight saving gap. The library therefore
uses whole seconds, hours and days since 1970-01-01, in columns named ``at``, ``hour`` and ``day``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOUR_S = 3_600
DAY_S = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(timestamp: str) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return expr(f"CAST(({timestamp}) - {_EPOCH} AS BIGINT)")


def to_exact_seconds(timestamp: str) -> Column:
    """Convert a timestamp to epoch seconds as a decimal with microsecond precision."""
    return expr(f"CAST(({timestamp}) - {_EPOCH} AS DECIMAL(18, 6))")


def from_seconds(seconds: str | int | None) -> Column:
    """Convert epoch seconds to a timestamp. The inverse of `to_seconds`."""
    return expr(
        f"{_EPOCH} + CAST({'NULL' if seconds is None else seconds} AS INTERVAL SECOND)"
    )


def period_number(seconds: str, length: int) -> Column:
    """Return the zero-based index of the period of the given ``length`` that contains ``seconds``."""
    return expr(f"floor(({seconds}) / {length})")


def period_start(value: str, length: int) -> Column:
    """Round an integer, such as epoch seconds or an offset, down to a multiple of ``length``."""
    return expr(f"({value}) - pmod({value}, {length})")


def ymd_text(date_or_timestamp: str) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return expr(f"replace(string(date({date_or_timestamp})), '-', '')")


def hh_text(hour: str) -> Column:
    """Format an hour number as the hour of the day, ``00`` to ``23``."""
    return expr(f"lpad(string(pmod({hour}, 24)), 2, '0')")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(date({timestamp}) AS TIMESTAMP_NTZ) + CAST(hour({timestamp}) AS INTERVAL HOUR)"
    )

"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")


def period_index(ts: str, period_seconds: int) -> Column:
    """Return the index of the period containing ``ts``, counted from the Unix epoch."""
    return expr(_period_index_sql(ts, period_seconds))


def period_start(ts: str, period_seconds: int) -> Column:
    """Return the start timestamp of the period containing ``ts``."""
    return expr(
        f"timestamp_seconds({_period_index_sql(ts, period_seconds)} * {period_seconds})"
    )


def overlapping_periods(
    ts: str, start_offset: int, end_offset: int, period_seconds: int
) -> Column:
    """Return indices of periods overlapping ``ts + start_offset .. ts + end_offset`` seconds."""
    return expr(
        f"sequence({_period_index_sql(ts, period_seconds, start_offset)}, {_period_index_sql(ts, period_seconds, end_offset)})"
    )


def _period_index_sql(ts: str, period_seconds: int, offset: int = 0) -> str:
    return f"floor((unix_seconds({ts}) + {offset}) / {period_seconds})"


def utc_day(ts: str = "ts") -> Column:
    """Return the UTC date of ``ts``."""
    return expr(f"date_from_unix_date(int({_period_index_sql(ts, DAY)}))")


def epoch_day(day: date) -> int:
    """Return the days since the Unix epoch, matching :func:`period_index` for daily periods."""
    return (day - date(1970, 1, 1)).days


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a constant that allows predicate pushdown."""
    return expr(f"timestamp_seconds({epoch_day(day) * DAY})")


def format_utc(ts: str) -> Column:
    """Format ``ts`` as yyyy-MM-dd HH:mm:ss in UTC."""
    return expr(
        f"string(TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * unix_seconds({ts}))"
    )

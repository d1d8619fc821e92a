"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def _floor_div(dividend: str, divisor: int) -> str:
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"


def time_bucket(column: str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.expr(_floor_div(f"unix_micros({column})", width_micros))


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_div(f'unix_micros({column})', DAY_MICROS)}))"
    )


def utc_period_start(unit: str, column: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(utc_date(column), unit)


def utc_year(column: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(column))


def utc_month_label(column: str) -> Column:
    """Format the UTC month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_date(column), "yyyy-MM")


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of the given day in UTC."""
    return F.expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of seconds between two timestamps, rounded down."""
    return F.expr(
        _floor_div(f"unix_micros({end_col}) - unix_micros({start_col})", SECOND_MICROS)
    )


def days_between(start_col: str, end_col: str) -> Column:
    """Return the fractional number of 24-hour days between two timestamps."""
    return F.expr(f"(unix_micros({end_col}) - unix_micros({start_col})) / {DAY_MICROS}")

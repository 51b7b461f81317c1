"""Date expressions. Timestamps are epoch seconds, interpreted in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"

# The catalog's release date format, e.g. "March 4, 2011". Year 0000 is rejected because the calendar has no year 0.
RELEASE_DATE_PATTERN = r"\A([A-Za-z]+) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"


def _utc_day_sql(seconds: str) -> str:
    return f"date_from_unix_date(CAST(floor({seconds} / 86400) AS INT))"


def utc_day(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(_utc_day_sql(seconds))


def yearmonth(seconds: str) -> Column:
    """Convert epoch seconds to a ``yyyyMM`` integer (year * 100 + month)."""
    date_sql = _utc_day_sql(seconds)
    return expr(f"year({date_sql}) * 100 + month({date_sql})")


def release_date(text: str) -> Column:
    """Parse the whole string as a release date, returning null for other formats and invalid dates."""
    month, day, year = (
        f"regexp_extract({text}, r'{RELEASE_DATE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    month_number = f"CAST(find_in_set(lower({month}), '{MONTHS}') AS STRING)"
    return expr(f"try_cast(concat({year}, '-', {month_number}, '-', {day}) AS DATE)")

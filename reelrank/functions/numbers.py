"""Number parsing and formatting. Parsing is stricter than a cast and returns null on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelrank.functions.text import trimmed_sql

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def parse_id(text: str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return expr(
        f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"
    )


def parse_seconds(text: str) -> Column:
    """Parse epoch seconds like :func:`parse_id`, but limited to 32 bits to reject millisecond timestamps."""
    return expr(
        f"if({text} RLIKE r'{INTEGER_PATTERN}', CAST(try_cast({text} AS INT) AS BIGINT), NULL)"
    )


def parse_score(text: str) -> Column:
    """Parse a finite double, allowing surrounding whitespace and an exponent. The range is not validated."""
    value = f"try_cast({trimmed_sql(text)} AS DOUBLE)"
    return expr(
        f"if({text} RLIKE r'{DECIMAL_PATTERN}' AND abs({value}) < double('Infinity'), {value}, NULL)"
    )


def plain_decimal(number: str) -> Column:
    """Format a double without scientific notation and with at least one fractional digit."""
    text = f"CAST({number} AS STRING)"
    exponent = f"CAST(substring_index({text}, 'E', -1) AS INT)"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    sign = f"if({number} < 0, '-', '')"
    return expr(f"""CASE
            WHEN NOT contains({text}, 'E') THEN {text}
            WHEN contains({text}, 'E-') THEN concat({sign}, '0.', repeat('0', -{exponent} - 1), {digits})
            ELSE concat({sign}, rpad({digits}, {exponent} + 1, '0'), '.',
                        if(length({digits}) > {exponent} + 1, substr({digits}, {exponent} + 2), '0'))
        END""")

"""String expressions for trimming, tokenizing, splitting and hashing usernames to ids."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# All code points up to and including U+0020 are trimmed. Non-breaking spaces are not.
TRIM_CHARS = "".join(f"\\u{code:04x}" for code in range(0x21))


def trimmed_sql(text: str) -> str:
    """Return the SQL string for :func:`trimmed`, for use inside a larger expression."""
    return f"btrim({text}, '{TRIM_CHARS}')"


def trimmed(text: str) -> Column:
    """Strip leading and trailing spaces, tabs and other control characters."""
    return expr(trimmed_sql(text))


def words(text: str) -> Column:
    """Tokenize text into maximal runs of Unicode letters and decimal digits, preserving case."""
    return expr(rf"regexp_extract_all({text}, r'[\p{{L}}\p{{Nd}}]+', 0)")


def comma_pieces(text: str) -> Column:
    """Split on commas without trimming the elements. Empty elements are kept unless they are trailing."""
    stripped = f"trim(TRAILING ',' FROM {text})"
    return expr(f"if({stripped} = '', array(), split({stripped}, ','))")


def name_id(name: str) -> Column:
    """Hash a name like Java's ``String.hashCode``: a signed 32-bit, base-31 polynomial over its UTF-16 code units."""
    return expr(f"""aggregate(
            regexp_extract_all(hex(encode({name}, 'UTF-16BE')), '....', 0),
            0L,
            (id, unit) -> (31 * id + CAST(conv(unit, 16, 10) AS BIGINT)) % {2**32},
            id -> if(id < {2**31}, id, id - {2**32}))""")

"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str) -> Column:
    """Return the dot product in double precision, or null if either vector is null."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"
    )

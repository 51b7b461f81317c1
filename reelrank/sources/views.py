"""Ad-hoc SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql_with_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], statements: Mapping[str, str]
) -> DataFrame:
    """Run the SQL ``statements`` in order and return the result of the last one.

    Each statement can reference ``tables`` and earlier results by name. The names are scoped to
    that statement as CTEs, so callers that share a session cannot see each other's views.
    """
    if not statements:
        raise ValueError("give at least one statement")
    views = dict(tables)
    for name, statement in statements.items():
        views[name] = result = _run(spark, statement, views)
    return result


def _run(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    if not views:
        return spark.sql(statement)
    bindings = {f"view{index}": df for index, df in enumerate(views.values())}
    ctes = ", ".join(
        f"`{name}` AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(views, bindings)
    )
    query = statement.rstrip("; \n").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **bindings)

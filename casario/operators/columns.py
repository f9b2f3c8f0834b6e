"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown on the column so it is evaluated once.

    Spark pushes a filter below a projection by inlining the expression, which re-evaluates a
    regular expression or split for every reference. It does not do so for a generator's output.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def with_column_drop_nulls(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column using `with_column_no_pushdown` and drop the rows where it is null."""
    return with_column_no_pushdown(df, name, expression).where(F.isnotnull(name))

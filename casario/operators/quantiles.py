"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casario.operators.joins import null_safe_join

# Each log-scale bucket has a relative width of about 0.1%, so all monetary amounts fit into
# roughly 75,000 buckets.
BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    quantiles: dict[str, Fraction],
) -> DataFrame:
    """Return each group's non-null count `n` and one column per named quantile.

    Uses the nearest-rank method: quantile q is the value at 1-based rank ceil(q * n). To avoid
    sorting whole groups, a coarse histogram locates the bucket containing each rank, and only the
    distinct values in those buckets are sorted.
    """
    magnitude = F.floor(F.log1p(F.abs(value_column)) * BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.where(F.isnotnull(value_column))
        .groupBy(*group_columns, value_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_bucket", F.when(F.col(value_column) < 0, -magnitude).otherwise(magnitude)
        )
    )

    def reaches_quantile(rank: Column, quantile: Fraction) -> Column:
        return rank * quantile.denominator >= F.col("n") * quantile.numerator

    group_window = Window.partitionBy(*group_columns)
    offset = F.col("_below")
    bucket_size = F.col("_size")
    contains_quantile = (
        reaches_quantile(offset + bucket_size, q) & ~reaches_quantile(offset, q)
        for q in quantiles.values()
    )
    target_buckets = (
        value_counts.groupBy(*group_columns, "_bucket")
        .agg(F.sum("_rows").alias("_size"))
        .withColumns(
            {
                "n": F.sum(bucket_size).over(group_window),
                "_below": F.sum(bucket_size).over(group_window.orderBy("_bucket"))
                - bucket_size,
            }
        )
        .where(reduce(or_, contains_quantile))
    )

    bucket_window = Window.partitionBy(*group_columns, "_bucket").orderBy(value_column)
    quantile_aggregates = (
        F.min(
            F.when(reaches_quantile(F.col("_rank"), quantile), F.col(value_column))
        ).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        null_safe_join(value_counts, target_buckets, [*group_columns, "_bucket"])
        .withColumn("_rank", offset + F.sum("_rows").over(bucket_window))
        .groupBy(*group_columns, "n")
        .agg(*quantile_aggregates)
    )

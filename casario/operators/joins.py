"""Join and union helpers that handle data skew, null join keys and mismatched schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `parents` to a DataFrame whose join key may be heavily skewed.

    Spark broadcasts `parents` if it is small enough. Otherwise, adaptive query execution splits a
    hot key across tasks, but only when both inputs come directly from a shuffle and no downstream
    step reuses the join's partitioning. Grouping `parents` by the key before the join, or grouping
    the result by it afterwards, would silently disable that optimization, so the key's
    partitioning is masked on both input and output.
    """
    keys = [on] if isinstance(on, str) else on
    parent_keys = {f"_parent_{key}": _mask_partitioning(key) for key in keys}
    condition = [F.col(key) == F.col(alias) for key, alias in zip(keys, parent_keys)]
    joined = df.join(parents.withColumns(parent_keys).drop(*keys), condition, how)
    return joined.drop(*parent_keys).withColumns(dict(zip(keys, parent_keys.values())))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _mask_partitioning(key: str) -> Column:
    """Wrap the key in an identity expression that Spark does not associate with a partitioning."""
    return F.greatest(key, key)

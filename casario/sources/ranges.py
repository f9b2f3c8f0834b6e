"""Data skipping for reading a few keys from a large Parquet table sorted by key.

The lookup keys are reduced to a short list of range predicates. These are pushed down to the scan,
which skips every file, row group and page whose min/max statistics fall outside the ranges.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from casario.sources.storage import estimate_size_bytes

# Below this size, a full scan is faster than computing the ranges.
RESTRICT_FROM_BYTES = 4 * 2**20

# Limits on the key buckets collected to the driver and on the ranges built from them.
MAX_CELLS = 4096
MAX_RANGES = 128


def sort_for_write(df: DataFrame, sort_columns: Sequence[Column | str]) -> DataFrame:
    """Sort rows for writing. A partition ID tiebreaker spreads skewed keys over several tasks."""
    if estimate_size_bytes(df) <= RESTRICT_FROM_BYTES:
        return df.sortWithinPartitions(*sort_columns)
    salted_df = df.withColumn("_source", F.spark_partition_id())
    return salted_df.orderBy(*sort_columns, "_source").drop("_source")


def prune_by_key_ranges(
    stored_df: DataFrame, keys_df: DataFrame, key: str, since_column: str | None = None
) -> DataFrame:
    """Return a superset of the rows whose integer `key`, including null, occurs in `keys_df`.

    If `since_column` names another integer column of both DataFrames, a key's rows are needed only
    from its minimum value in `keys_df` onward, so the older history of a hot key is skipped too.
    """
    if estimate_size_bytes(stored_df) <= RESTRICT_FROM_BYTES:
        return stored_df

    def build_predicate(buckets: list[Row]) -> str:
        min_key = buckets[0]["first"]
        max_key = buckets[-1]["last"]
        predicate = (
            f"{key} IS NULL"
            if min_key is None
            else f"{key} >= {min_key} AND {key} <= {max_key}"
        )
        return (
            f"{predicate} AND {since_column} >= {min(bucket['since'] for bucket in buckets)}"
            if since_column
            else predicate
        )

    buckets = _get_key_bucket_bounds(keys_df, key, since_column)
    ranges = _group_buckets_into_ranges(
        sorted(bucket for bucket in buckets if bucket["first"] is not None)
    )
    ranges += [[bucket] for bucket in buckets if bucket["first"] is None]
    return stored_df.where(" OR ".join(map(build_predicate, ranges)) or "false")


def _get_key_bucket_bounds(
    keys_df: DataFrame, key: str, since_column: str | None
) -> list[Row]:
    """Return each bucket's min and max key, widening buckets until at most `MAX_CELLS` remain."""
    bounds = (
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        F.min(since_column or key).alias("since"),
    )
    for shift_bits in range(10, 64, 8):
        buckets = (
            keys_df.groupBy(F.shiftright(key, shift_bits))
            .agg(*bounds)
            .take(MAX_CELLS + 1)
        )
        if len(buckets) <= MAX_CELLS:
            break
    return buckets


def _group_buckets_into_ranges(buckets: list[Row]) -> list[list[Row]]:
    """Group sorted buckets into at most `MAX_RANGES` ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(buckets)),
        key=lambda i: buckets[i - 1]["last"] - buckets[i]["first"],
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
    return [buckets[start:stop] for start, stop in pairwise(boundaries)]

"""Skew-safe running totals and previous-value lookups over ordered groups.

A plain window sends each group to one task, which fails when one project holds a third of all
rows. This module samples the data to find oversized groups and range-partitions them into
consecutive slices. The window runs per slice, and a small broadcast table supplies the total or
the last value of the preceding slices. The rows are shuffled once, and the sample only affects
task balance, never the result.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from casario.functions.numbers import zero_if_null
from casario.operators.columns import with_column_no_pushdown
from casario.operators.joins import null_safe_join

# Session config that sets the rows per slice instead of deriving them from the table's size.
SLICE_ROWS_CONFIG_KEY = "spark.casario.sliceRows"

# Groups below SMALL_GROUP_ROWS are not worth splitting. Slices stay below MAX_SLICE_ROWS as long
# as there are enough split points.
SMALL_GROUP_ROWS = 100_000
MAX_SLICE_ROWS = 5_000_000

# These bound the size of the collected sample and of the broadcast table of carry-over values.
MAX_SPLIT_POINTS = 16_384
SAMPLES_PER_SPLIT_POINT = 20

_SLICE_COLUMN = "_slice"
_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """Window operations partitioned by `keys` and sorted by `order_by`, ascending with nulls first.

    Without keys the whole table is one group. The constructor scans `reference_df` to choose the
    split points. It need not be the DataFrame passed to the methods: use one that is cheap to scan
    and has a similar distribution, such as the same rows before a shuffle. The methods leave a
    helper column on their result, which lets a subsequent call reuse the same shuffle.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._position = F.struct(*keys, *order_by)
        self._group_hash = F.xxhash64(F.lit(0), *keys)
        self._in_slice = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)

        split_points = self._sample_cuts(reference_df)
        positions = {point.position for point in split_points}
        self._cut_groups = sorted({point.group for point in split_points})
        self._is_cut = self._group_hash.isin(self._cut_groups)
        self._has_heavy_ties = len(positions) < len(split_points)
        # Embedding the split points as a literal keeps them identical across tasks and retries.
        self._cuts = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(sorted(positions))}]"),
                reference_df.select(F.array(self._position)).schema[0].dataType,
                _JSON_OPTIONS,
            )
        )
        self._search_steps = [
            2**bit for bit in reversed(range(len(positions).bit_length()))
        ]

    def running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of `amount` within each group. Tied rows share the same total."""
        df = self._with_slice(df)
        slice_running_total = zero_if_null(F.sum(amount).over(self._in_slice))
        if not self._cut_groups:
            return df.withColumn(output_col, slice_running_total)

        slice_totals_df = self._per_slice(df, F.sum(amount))
        with_offsets_df = self._carry(
            df, slice_totals_df, F.sum("_own").over(self._earlier_slices())
        )

        def add_offset(subset_df: DataFrame, local_total: Column) -> DataFrame:
            return subset_df.withColumn(
                output_col, zero_if_null("_carried") + local_total
            ).drop("_own", "_carried")

        if not self._has_heavy_ties:
            return add_offset(with_offsets_df, slice_running_total)
        # Rows tied on a split point cannot be split further, but they all take their slice's
        # total, so they need neither a window nor a shuffle.
        is_split_point = F.col(_SLICE_COLUMN) % 2 == 1
        return add_offset(
            with_offsets_df.where(~is_split_point), slice_running_total
        ).unionByName(
            add_offset(with_offsets_df.where(is_split_point), zero_if_null("_own"))
        )

    def previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the last non-null `value` of the group's preceding rows. Rows must not be tied."""
        df = self._with_slice(df)
        preceding_window = self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        previous_in_slice = F.last(value, ignorenulls=True).over(preceding_window)
        if not self._cut_groups:
            return df.withColumn(output_col, previous_in_slice)

        last_values_df = self._per_slice(
            df, F.max_by(value, F.when(value.isNotNull(), self._position))
        )
        carry_over = F.last("_own", ignorenulls=True).over(self._earlier_slices())
        joined_df = self._carry(
            df.withColumn(output_col, previous_in_slice), last_values_df, carry_over
        )
        return joined_df.withColumn(
            output_col, F.coalesce(output_col, "_carried")
        ).drop("_own", "_carried")

    def _sample_cuts(self, reference_df: DataFrame) -> list[Row]:
        """Sample evenly spaced split points within the groups that are larger than one slice."""
        row_count = reference_df.count()
        num_slices = min(
            math.ceil(row_count / self._slice_rows(reference_df, row_count)),
            MAX_SPLIT_POINTS,
        )
        if num_slices < 2:
            return []
        target_sample_size = num_slices * SAMPLES_PER_SPLIT_POINT
        sample = (
            reference_df.select(
                self._position.alias("position"), self._group_hash.alias("group")
            )
            .sample(min(1.0, target_sample_size / row_count), seed=0)
            .orderBy("position")
            .limit(2 * target_sample_size)
            .select(F.to_json("position", _JSON_OPTIONS).alias("position"), "group")
            .collect()
        )
        stride = len(sample) // num_slices + 1
        samples_per_group = Counter(row.group for row in sample)
        return [
            point
            for point in sample[stride::stride]
            if samples_per_group[point.group] > stride
        ]

    def _slice_rows(self, reference_df: DataFrame, row_count: int) -> int:
        spark = reference_df.sparkSession
        if configured_rows := spark.conf.get(SLICE_ROWS_CONFIG_KEY, None):
            return int(configured_rows)
        # Keys already distribute small groups across tasks; without keys, only slicing does.
        min_rows = SMALL_GROUP_ROWS if self._keys else 1
        return max(
            min_rows,
            min(
                row_count // (4 * spark.sparkContext.defaultParallelism), MAX_SLICE_ROWS
            ),
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add an ordered slice index: even between split points, odd for rows equal to one."""
        if _SLICE_COLUMN in df.columns:
            return df
        if not self._cut_groups:
            return df.withColumn(_SLICE_COLUMN, F.lit(0))

        # Binary search, unrolled into one projection per step so that codegen compiles it.
        position = F.col("_position")
        num_below = F.col("_below")
        search_key = F.when(self._is_cut, self._position)
        df = df.withColumns({"_position": search_key, "_below": F.lit(0)})
        for step in self._search_steps:
            should_advance = F.get(self._cuts, num_below + (step - 1)) < position
            df = df.withColumn(
                "_below", F.when(should_advance, num_below + step).otherwise(num_below)
            )
        slice_index = 2 * num_below + F.when(
            F.get(self._cuts, num_below) == position, 1
        ).otherwise(0)
        return with_column_no_pushdown(df, _SLICE_COLUMN, slice_index).drop(
            "_position", "_below"
        )

    def _per_slice(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate the split groups to one row per slice, at most three per split point."""
        grouped = df.where(self._is_cut).groupBy(*self._keys, _SLICE_COLUMN)
        return grouped.agg(
            agg_expr.alias("_own"), F.first(self._group_hash).alias("_group")
        )

    def _earlier_slices(self) -> WindowSpec:
        # Without keys all `_per_slice` rows share one window partition. There are few of them, and
        # partitioning by `_group` avoids Spark's warning about moving all data to one partition.
        group_window = Window.partitionBy("_group", *self._keys).orderBy(_SLICE_COLUMN)
        return group_window.rowsBetween(Window.unboundedPreceding, -1)

    def _carry(
        self, df: DataFrame, per_slice_df: DataFrame, carry_over: Column
    ) -> DataFrame:
        carry_over_df = F.broadcast(
            per_slice_df.withColumn("_carried", carry_over).drop("_group")
        )
        return null_safe_join(df, carry_over_df, [*self._keys, _SLICE_COLUMN], "left")

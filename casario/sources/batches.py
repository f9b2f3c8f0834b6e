"""Parquet tables written incrementally in numbered batches.

Each batch is one directory and is committed only once Spark writes its success marker. A job
derives batch n solely from its input and the batches before n, so retrying a failed batch overwrites
the same directory with the same rows. These idempotent writes provide exactly-once semantics.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from casario.functions.dates import MICROS_PER_HOUR
from casario.operators.joins import null_safe_join, union_by_name
from casario.operators.keys import get_latest_records
from casario.schema import BOOLEAN, INTEGER
from casario.sources.ranges import sort_for_write, prune_by_key_ranges
from casario.sources.storage import SUCCESS_MARKER, exists, glob, join_path, store

# Batch id of a table's initial snapshot, lower than any regular batch id.
INITIAL_BATCH_ID = -1

# Optional column in an `UpsertTable` batch that marks a key as deleted.
TOMBSTONE_COLUMN = "_removed"

# Number of directories that a `SortedBatchStore` compacts into one.
FAN_IN = 8

_BATCH_COLUMN = "_batch"
_MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


class BatchLog:
    """An append-only table with one ``batch=<id>`` directory per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order. This lists every batch directory."""
        markers = glob(self._spark, join_path(self._folder, "batch=*", SUCCESS_MARKER))
        return sorted(
            int(re.search(r"batch=(-?\d+)/[^/]+$", path)[1]) for path in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return exists(self._spark, join_path(self.path(batch_id), SUCCESS_MARKER))

    def path(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return join_path(self._folder, f"batch={batch_id}")

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch, overwriting any previous attempt, and return the stored rows."""
        return store(df.select(self._schema.names), self.path(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        return _read_folders(self._spark, self._schema, list(map(self.path, batch_ids)))


class SortedBatchStore:
    """A batch history optimized for key lookups. Batch ids must be consecutive, starting at 0.

    Rows are stored sorted by `key` so that lookups can skip most other data. If `time` names a
    column of microsecond timestamps, rows are sorted by week first, so a lookup also skips the weeks
    before its time range.

    Every `FAN_IN` directories are compacted into one, recursively, so a million batches are read
    from at most 45 directories, whose paths are derived from the batch id. `condense` is applied
    during compaction and may reduce the rows written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        time: str | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key
        self._time = time
        self._order = (
            [F.floor(F.col(time) / _MICROS_PER_WEEK), key, time] if time else [key]
        )
        self._condense = condense

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a previous run has already committed it."""
        if not self._level(1).has(INITIAL_BATCH_ID):
            self._level(1).write(INITIAL_BATCH_ID, sort_for_write(df, self._order))

    def next_batch(self) -> int:
        """Return the id after the last batch that is committed along with its compactions."""
        last_batch_id = max(self._level(1).batches(), default=INITIAL_BATCH_ID)
        return last_batch_id + all(
            self._level(span).has(last_batch_id)
            for span in _compaction_spans(last_batch_id)
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch, overwriting any previous attempt, compact if due and return the stored rows."""
        written = self._level(1).write(batch_id, df.sortWithinPartitions(self._order))
        for span in _compaction_spans(batch_id):
            child_span = span // FAN_IN
            child_rows = self._level(child_span).read_batches(
                range(batch_id, batch_id - span, -child_span)
            )
            self._level(span).write(
                batch_id, sort_for_write(self._condense(child_rows), self._order)
            )
        return written

    def read(self, before: int) -> DataFrame:
        """Read the initial snapshot and all batches with an id lower than `before`."""
        folders = [self._level(1).path(INITIAL_BATCH_ID)] * self._level(1).has(
            INITIAL_BATCH_ID
        )
        while before:
            span = max(_compaction_spans(before - 1), default=1)
            folders.append(self._level(span).path(before - 1))
            before -= span
        return _read_folders(self._spark, self._schema, folders)

    def read_near(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Like `read`, but pruned to the key ranges of `lookup_df`. May also return other keys."""
        return prune_by_key_ranges(self.read(before), lookup_df, self._key, self._time)

    def _level(self, span: int) -> BatchLog:
        """Return the compaction level with `span` batches per directory, indexed by last batch id."""
        return BatchLog(
            self._spark, join_path(self._folder, f"span={span}"), self._schema
        )


class MergeResult(NamedTuple):
    """The changes applied by a merge and the rows they replaced."""

    applied: DataFrame
    replaced: DataFrame


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Each batch writes only its own rows to a `SortedBatchStore`, and reads use each key's latest
    batch. Nothing is physically deleted, so the table can be read as of any batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        storage_schema = StructType(
            [
                *schema,
                StructField(TOMBSTONE_COLUMN, BOOLEAN),
                StructField(_BATCH_COLUMN, INTEGER),
            ]
        )
        self._ledger = SortedBatchStore(
            spark, folder, storage_schema, keys[0], condense=self._overlay
        )
        self._columns = storage_schema.names
        self._keys = list(keys)

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a previous run has already committed it."""
        self._ledger.start(_with_batch_metadata(df, INITIAL_BATCH_ID))

    def next_batch(self) -> int:
        """Return the next batch id, which equals the number of batches applied so far."""
        return self._ledger.next_batch()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before batch `before`."""
        before = self.next_batch() if before is None else before
        return self._visible(self._ledger.read(before), before)

    def read_keys(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Like `read`, but only for the keys in `lookup_df`. The first key column must be an integer."""
        return self._visible(
            self._of_keys(self._ledger.read_near(lookup_df, before), lookup_df), before
        )

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert `df`, replacing all existing rows for its keys, and return the stored rows."""
        return self._ledger.write(batch_id, _with_batch_metadata(df, batch_id)).drop(
            _BATCH_COLUMN
        )

    def merge(
        self, batch_id: int, changes: DataFrame, version: Sequence[str]
    ) -> MergeResult:
        """Upsert the latest change for each key, unless the stored version is the same or newer.

        `version` names the columns that order a key's changes; they are null in the initial snapshot.
        A tombstone keeps its version, so a late-arriving older change cannot restore a deleted key.
        """
        (key,) = self._keys
        stored = self._ledger.read_near(changes.where(F.isnotnull(key)), batch_id)
        # Rank stored versions together with the changes. Stored rows win ties via their non-null batch id.
        stored_versions = stored.where(F.col(_BATCH_COLUMN) > INITIAL_BATCH_ID).select(
            key, *version, _BATCH_COLUMN
        )
        matched_versions = self._of_keys(stored_versions, changes)
        changes = changes.select(
            [name for name in changes.columns if name in self._columns]
        )
        latest = get_latest_records(
            union_by_name([changes, matched_versions]), key, [*version, _BATCH_COLUMN]
        )
        applied = self.replace(batch_id, latest.where(F.isnull(_BATCH_COLUMN)))
        return MergeResult(
            applied, self._visible(self._of_keys(stored, applied), batch_id)
        )

    def _of_keys(self, stored: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return null_safe_join(
            stored, lookup_df.select(self._keys).distinct(), self._keys, "left_semi"
        )

    def _visible(self, stored: DataFrame, before: int) -> DataFrame:
        latest = self._overlay(stored) if before else stored
        return latest.where(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _BATCH_COLUMN
        )

    def _overlay(self, stored: DataFrame) -> DataFrame:
        changes = stored.where(F.col(_BATCH_COLUMN) > INITIAL_BATCH_ID)
        latest_batch_per_key = changes.groupBy(*self._keys).agg(
            F.max(_BATCH_COLUMN).alias("_last")
        )
        return (
            null_safe_join(stored, latest_batch_per_key, self._keys, "left")
            .where(F.isnull("_last") | (F.col(_BATCH_COLUMN) == F.col("_last")))
            .drop("_last")
        )


def with_null_version(
    df: DataFrame, change_feed: DataFrame, version: Sequence[str]
) -> DataFrame:
    """Add the change feed's version columns as nulls, so any change supersedes these initial rows."""
    return df.withColumns(
        {name: F.lit(None).cast(change_feed.schema[name].dataType) for name in version}
    )


def _with_batch_metadata(df: DataFrame, batch_id: int) -> DataFrame:
    is_deleted = (
        F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
    )
    return df.withColumns(
        {TOMBSTONE_COLUMN: is_deleted, _BATCH_COLUMN: F.lit(batch_id).cast("bigint")}
    )


def _compaction_spans(batch_id: int) -> list[int]:
    """Return the batch count of each compacted directory that ends at `batch_id`, in ascending order."""
    spans, span = [], FAN_IN
    while batch_id >= 0 and (batch_id + 1) % span == 0:
        spans.append(span)
        span *= FAN_IN
    return spans


def _read_folders(
    spark: SparkSession, schema: StructType, folders: list[str]
) -> DataFrame:
    if not folders:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*folders)

"""Helpers for reading tables as streams and running streaming queries that write to tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casario.schema import SCHEMAS
from casario.sources.storage import is_file, join_path

# Late rows are never dropped, so there is no watermark to expire state. RocksDB keeps this
# unbounded state on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum input per core in one micro-batch, so that a backlog is processed over several batches.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's existing and future Parquet files as a stream."""
    path = join_path(data_dir, f"{table_name}.parquet")
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = join_path(data_dir, f"{{{table_name}}}.parquet")
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default Spark ignores files that are more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its id. A batch may be replayed."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", join_path(folder, "checkpoint")
    ).trigger(**trigger)
    # A query copies the session config when it starts, so the config can be restored right away.
    with _apply_state_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cache_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize `rows` for a micro-batch, which also gives joins accurate size stats.

    If an executor is lost, Spark recomputes its partitions.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for config keys that the session has not set."""
    defaults = dict(STATE_SETTINGS)
    # The number of state partitions cannot change later, so match it to a fixed-size cluster.
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

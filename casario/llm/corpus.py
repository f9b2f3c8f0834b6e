"""Read corpus tables and join operator results back to their documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.operators.columns import with_column_no_pushdown
from casario.sources.storage import join_path

KEY_TYPE = "struct<doc_id: long, fingerprint: long>"

# Each Arrow batch is copied several times across the JVM and Python, so keep text batches small.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` Parquet table from a data folder.

    Also sets the Arrow batch size to `BATCH_BYTES` unless the session already configures one.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Return the text with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> Column:
    """Build the join key `key` from a document's id and a fingerprint of its text.

    Unlike a row number, it is deterministic across task retries. Unlike the id alone, it matches
    in joins when the id is null, and it distinguishes different texts that share an id.
    """
    # Cast to the exact type of stored keys; a type mismatch in the join would shuffle twice.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with working columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the `pack_row` struct and add `new_columns`, replacing columns of the same name."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def expand_struct(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct once per row."""
    packed = rows.select(pack_row(), result.alias("result"))
    packed = with_column_no_pushdown(packed, "result", F.col("result"))
    field_names = packed.schema["result"].dataType.names
    return unpack_row(packed, {name: F.col("result")[name] for name in field_names})


def select_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Join `selected`, which must be unique by `key`, to one document per key, packed as `row`.

    Deduplication is deterministic across runs. Spark drops duplicates before the shuffle, so a
    heavily duplicated row does not skew a single task.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    ranked = documents.select(document_key(), pack_row()).withColumn(
        "place", row_number
    )
    return ranked.where(F.col("place") == 1).drop("place").join(selected, "key")

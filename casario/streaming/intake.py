"""Ingest delivered CSV files as they arrive, loading each distinct file once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.functions.numbers import total
from casario.operators.joins import null_safe_join, union_by_name
from casario.schema import (
    DELIVERED_TABLES,
    BOOLEAN,
    INTEGER,
    TEXT,
    get_id_column,
    build_schema,
)
from casario.sources.batches import BatchLog, SortedBatchStore
from casario.sources.deliveries import get_overflow_records, get_typed_records
from casario.sources.storage import output_path, join_path
from casario.streaming.runner import cache_batch, for_each_batch, read_stream

# Deduplication key for files; resumo is the SHA-256 digest of the file's bytes.
_FILE_KEY_COLUMNS = ("tabela", "codificacao", "resumo")

# One row per batch and distinct file: its first delivery id, its copy count and whether it was new.
# indice is a 64-bit hash of the digest, used as the registry's sort and lookup key.
_FILE_REGISTRY_SCHEMA = build_schema(
    indice=INTEGER,
    tabela=TEXT,
    codificacao=TEXT,
    resumo=TEXT,
    id_remessa=INTEGER,
    copias=INTEGER,
    novo=BOOLEAN,
)


class FileIngestor:
    """Maintains one table per file schema, a quarantine table and a registry of files seen."""

    def __init__(self, deliveries: DataFrame, folder: str):
        spark = deliveries.sparkSession
        quarantine_schema = get_overflow_records(deliveries).schema
        self._register = SortedBatchStore(
            spark, join_path(folder, "arquivos"), _FILE_REGISTRY_SCHEMA, "indice"
        )
        self.quarantine = BatchLog(
            spark, join_path(folder, "quarentena"), quarantine_schema
        )
        self.tables = {
            name: BatchLog(
                spark, join_path(folder, name), _parse_records(deliveries, name).schema
            )
            for name in DELIVERED_TABLES
        }

    def load(self, deliveries: DataFrame, batch_id: int) -> None:
        """Register a micro-batch of files and load those not seen in an earlier batch."""
        with cache_batch(_deduplicate_files(deliveries)) as distinct_files:
            loaded = self._register.read_near(distinct_files, batch_id).where("novo")
            joined = null_safe_join(
                distinct_files,
                loaded.select(*_FILE_KEY_COLUMNS, "novo"),
                _FILE_KEY_COLUMNS,
                "left",
            )
            registry_entries = self._register.write(
                batch_id, joined.withColumn("novo", F.isnull("novo"))
            )

        spark = deliveries.sparkSession
        new_files = deliveries.join(
            registry_entries.where("novo"), "id_remessa", "left_semi"
        )
        repartitioned = new_files.repartition(
            spark.sparkContext.defaultParallelism, "id_remessa"
        )
        with cache_batch(repartitioned) as files:
            writers = [
                partial(self.quarantine.write, batch_id, get_overflow_records(files))
            ]
            for name, table in self.tables.items():
                writers.append(
                    partial(table.write, batch_id, _parse_records(files, name))
                )
            execute_concurrently(spark, writers)

    def summary(self) -> DataFrame:
        """Count files loaded and skipped, records loaded and rejected, and distinct ids per table."""
        is_new = F.col("novo").cast("bigint")
        file_counts = self._register.read(self._register.next_batch()).select(
            "tabela",
            is_new.alias("arquivos"),
            (F.col("copias") - is_new).alias("reenvios"),
        )
        ids = union_by_name(
            table.read().select(
                F.lit(name).alias("tabela"), F.col(get_id_column(name)).alias("id")
            )
            for name, table in self.tables.items()
        )
        record_counts = ids.groupBy("tabela").agg(
            F.count("*").alias("linhas"), F.count_distinct("id").alias("ids_distintos")
        )
        rejected_counts = self.quarantine.read().select(
            "tabela", F.lit(1).alias("rejeitadas")
        )
        counts = union_by_name([file_counts, record_counts, rejected_counts])
        return counts.groupBy("tabela").agg(
            *(total(name).alias(name) for name in counts.columns[1:])
        )


def run_stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load delivered files into typed tables as they arrive, skipping duplicate files."""
    folder = output_path(spark, output_dir, "fluxo_remessas")
    stream = read_stream(spark, data_dir, "remessas").where(
        F.col("tabela").isin(*DELIVERED_TABLES)
    )
    ingestor = FileIngestor(stream, folder)
    for_each_batch(stream, ingestor.load, folder, every)
    return ingestor.summary()


def _deduplicate_files(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.withColumn("resumo", F.sha2("conteudo", 256))
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(F.min("id_remessa").alias("id_remessa"), F.count("*").alias("copias"))
        .withColumn("indice", F.xxhash64("resumo"))
    )


def _parse_records(deliveries: DataFrame, table_name: str) -> DataFrame:
    return get_typed_records(deliveries, table_name).drop("colunas")

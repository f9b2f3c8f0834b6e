"""Incrementally upsert change feeds into the stored project and payment tables.

The latest change by event time takes precedence, regardless of arrival order. When rerun with the
same `output_dir`, a job merges only the feed periods that are new or have gained rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.operators.cleaning import clean_projects, parse_dates
from casario.schema import EVENT_ORDER, REVISION_ORDER
from casario.sources.batches import (
    TOMBSTONE_COLUMN,
    BatchLog,
    UpsertTable,
    with_null_version,
)
from casario.sources.feeds import FeedCheckpoint, compute_period_fingerprints
from casario.sources.storage import output_path, join_path
from casario.sources.tables import read_tables
from casario.vocabulary import DELETE_OPERATION

MONTHS_PER_BATCH = 3


def merge_change_feed(
    extract: DataFrame,
    feed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    version_columns: Sequence[str],
    folder: str,
    months_per_batch: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Initialize a table from the extract and merge the change feed into it in arrival order.

    `transform` converts feed rows to table rows. Rows with a null key cannot be merged and are
    written unchanged to a quarantine table. Returns the stored table.
    """
    spark = feed.sparkSession
    initial_rows = with_null_version(extract, feed, version_columns)
    table = UpsertTable(spark, folder, initial_rows.schema, [key])
    quarantine = BatchLog(spark, join_path(folder, "quarentena"), feed.schema)
    table.start(initial_rows)
    changes = transform(feed)
    null_key_rows = feed.where(F.isnull(key))
    checkpoint = FeedCheckpoint(spark, folder)
    for period, fingerprint in compute_period_fingerprints(
        feed, version_columns[-1], months_per_batch
    ).items():
        if checkpoint.latest().get(period.number) != fingerprint:
            tasks = [
                partial(
                    table.merge, len(checkpoint), period.rows(changes), version_columns
                ),
                partial(quarantine.write, period.number, period.rows(null_key_rows)),
            ]
            execute_concurrently(spark, tasks)
            checkpoint.issue(period, fingerprint)
    return table.read()


def run_upsert_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserted, updated and deleted projects into the stored table of cleaned projects."""

    def prepare_revisions(revisions: DataFrame) -> DataFrame:
        return clean_projects(revisions).withColumn(
            TOMBSTONE_COLUMN, F.col("operacao") == DELETE_OPERATION
        )

    projects, feed = read_tables(spark, data_dir, "projetos", "projetos_revisoes")
    folder = output_path(spark, output_dir, "projetos_atuais")
    extract = clean_projects(projects)
    table = merge_change_feed(
        extract, feed, prepare_revisions, "id_projeto", REVISION_ORDER, folder
    )
    return table.drop("revisado_em")


def run_upsert_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge payment events into the stored payment table, keeping each payment's latest state."""
    payments, feed = read_tables(spark, data_dir, "pagamentos", "pagamentos_eventos")
    folder = output_path(spark, output_dir, "pagamentos_atuais")
    extract = parse_dates(payments)
    table = merge_change_feed(
        extract, feed, parse_dates, "id_pagamento", EVENT_ORDER, folder
    )
    return table.drop("ocorrido_em")

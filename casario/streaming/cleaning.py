"""Streaming jobs that clean payments and beneficiaries."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import zero_if_null
from casario.operators.cleaning import (
    clean_beneficiaries,
    clean_payments_with_starts,
    count_project_starts,
)
from casario.operators.joins import null_safe_join
from casario.operators.quality import KEY_COLUMNS
from casario.sources.batches import BatchLog, UpsertTable, SortedBatchStore
from casario.sources.storage import output_path, join_path
from casario.sources.tables import read_table
from casario.streaming.runner import for_each_batch, read_stream


def run_stream_clean_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag early payments as they arrive and append them to the cleaned table.

    Project start dates are stored once, on the first run, and each micro-batch reads those it needs.
    """
    folder = output_path(spark, output_dir, "fluxo_pagamentos")
    payments = read_stream(spark, data_dir, "pagamentos")
    start_counts = count_project_starts(read_table(spark, data_dir, "projetos"))
    starts_store = SortedBatchStore(
        spark, join_path(folder, "inicios"), start_counts.schema, "id_projeto"
    )
    starts_store.start(start_counts)
    cleaned_schema = clean_payments_with_starts(payments, start_counts).schema
    cleaned_log = BatchLog(spark, join_path(folder, "linhas"), cleaned_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_log.write(
            batch_id,
            clean_payments_with_starts(
                batch_df, starts_store.read_near(batch_df, before=0)
            ),
        )

    for_each_batch(payments, process_batch, folder, every)
    return cleaned_log.read()


def summarize_beneficiary_quality(cleaned_df: DataFrame) -> DataFrame:
    """Count each project's cleaned registrations and how many are flagged or have a null key."""
    has_null_key = reduce(or_, map(F.isnull, KEY_COLUMNS["beneficiarios"]))
    return cleaned_df.groupBy("id_projeto").agg(
        F.count("*").alias("linhas"),
        F.count_if("flag_cpf_invalido").alias("cpf_invalido"),
        F.count_if("flag_faixa_renda_inconsistente").alias("faixa_inconsistente"),
        F.count_if(has_null_key).alias("chave_nula"),
    )


def run_stream_beneficiary_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean registrations as they arrive and upsert each project's data quality counts.

    The counts are computed from each micro-batch as written, so they match the cleaned table.
    """
    folder = output_path(spark, output_dir, "fluxo_beneficiarios")
    stream = clean_beneficiaries(read_stream(spark, data_dir, "beneficiarios"))
    counts_schema = summarize_beneficiary_quality(stream).schema
    cleaned_log = BatchLog(spark, join_path(folder, "tratados"), stream.schema)
    counts_table = UpsertTable(
        spark, join_path(folder, "qualidade"), counts_schema, ["id_projeto"]
    )
    count_columns = counts_schema.names[1:]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = summarize_beneficiary_quality(
            cleaned_log.write(batch_id, batch_df)
        )
        stored_counts = counts_table.read_keys(batch_counts, before=batch_id)
        previous_counts = stored_counts.select(
            "id_projeto", F.struct(count_columns).alias("antes")
        )
        totals = {
            name: F.col(name) + zero_if_null(F.col("antes")[name])
            for name in count_columns
        }
        joined_df = null_safe_join(
            batch_counts, previous_counts, ["id_projeto"], "left"
        )
        counts_table.replace(batch_id, joined_df.withColumns(totals))

    for_each_batch(stream, process_batch, folder, every)
    return counts_table.read()

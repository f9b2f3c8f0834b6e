"""Ingestion of the CSV files delivered by local offices.

Each job writes one typed table. Records with more fields than their header go to a separate
quarantine table, with their file ID and raw text, for follow-up with the sending office.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.operators.cleaning import clean_payments
from casario.schema import get_cleaned_column_types
from casario.sources.deliveries import (
    parse_delivery_records,
    read_deliveries,
    filter_overflow_records,
    filter_typed_records,
)
from casario.sources.outputs import write_outputs
from casario.sources.storage import materialize, resolve_output_folder
from casario.sources.tables import read_table
from casario.vocabulary import DATE_MISSING


def clean_delivered_payments(records: DataFrame, projects: DataFrame) -> DataFrame:
    """Clean delivered payments, flagging rows from files with no date column as `DATE_MISSING`."""
    has_date_column = F.array_contains("colunas", "dt_pagamento")
    payments_df = records.withColumn("com_datas", has_date_column)
    date_flag = F.when(F.col("com_datas"), F.col("flag_data_invalida")).otherwise(
        DATE_MISSING
    )
    return (
        clean_payments(payments_df, projects)
        .withColumn("flag_data_invalida", date_flag)
        .drop("extras", "colunas", "com_datas")
    )


def run_load_project_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered project files into one table, handling different charsets and layouts."""
    return _load_deliveries(
        spark, data_dir, output_dir, "projetos", lambda df: df.drop("extras", "colunas")
    )


def run_load_beneficiary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered beneficiary files into one table, keeping values from unknown columns."""
    return _load_deliveries(
        spark, data_dir, output_dir, "beneficiarios", lambda df: df.drop("colunas")
    )


def run_clean_payment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered payment files and flag payments dated before their project's start."""
    transform = partial(
        clean_delivered_payments, projects=read_table(spark, data_dir, "projetos")
    )
    return _load_deliveries(spark, data_dir, output_dir, "pagamentos", transform)


def _load_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse the table's files once, then write the transformed and the quarantined records."""
    deliveries_df = read_deliveries(spark, data_dir)
    parsed_df = materialize(
        parse_delivery_records(deliveries_df, table, get_cleaned_column_types(table))
    )
    outputs = {
        f"{table}_recebidos": transform(filter_typed_records(parsed_df)),
        f"{table}_quarentena": filter_overflow_records(parsed_df),
    }
    return write_outputs(outputs, resolve_output_folder(spark, output_dir), "parquet")[
        f"{table}_recebidos"
    ]

"""Recompute the stored early-payment flags after project start dates are revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.operators.cleaning import (
    flag_early_payments,
    parse_dates,
    payment_date_label,
    select_project_starts,
)
from casario.operators.joins import skew_safe_join
from casario.operators.keys import get_latest_records
from casario.schema import REVISION_ORDER
from casario.sources.batches import UpsertTable
from casario.sources.storage import output_path
from casario.sources.tables import read_tables
from casario.vocabulary import DELETE_OPERATION


def get_or_create_flagged_payments(
    payments: DataFrame, projects: DataFrame, folder: str
) -> UpsertTable:
    """Return the flagged payments table, initializing it from the extract if it does not exist.

    Each payment appears once and is checked against the earliest start date among its project's
    rows. Two extra columns preserve the original start date and flag; revisions never change them.
    """
    earliest_start = F.min("dt_inicio").alias("dt_inicio")
    flagged = (
        flag_early_payments(
            payments,
            select_project_starts(projects).groupBy("id_projeto").agg(earliest_start),
        )
        .withColumn("dt_inicio_anterior", F.col("dt_inicio"))
        .withColumn("flag_anterior", F.col("flag_data_invalida"))
    )
    table = UpsertTable(payments.sparkSession, folder, flagged.schema, ["id_projeto"])
    table.start(flagged)
    return table


def apply_start_date_revisions(table: UpsertTable, revisions: DataFrame) -> None:
    """Rewrite the payments of projects whose latest start date differs from the stored one."""
    latest = get_latest_records(
        revisions.select("id_projeto", *REVISION_ORDER, "operacao", "dt_inicio"),
        "id_projeto",
        REVISION_ORDER,
    )
    new_start = F.col("novo_inicio")
    start_dates = parse_dates(latest).select(
        "id_projeto",
        F.when(F.col("operacao") != DELETE_OPERATION, F.col("dt_inicio")).alias(
            "novo_inicio"
        ),
    )
    corrected = (
        skew_safe_join(table.read(), start_dates, "id_projeto", "inner")
        .where(~new_start.eqNullSafe(F.col("dt_inicio")))
        .withColumn("dt_inicio", new_start)
        .withColumn(
            "flag_data_invalida", payment_date_label(F.col("dt_pagamento"), new_start)
        )
    )
    table.replace(table.next_batch(), corrected)


def run_reflag_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recheck stored payments against revised start dates and return those whose flag changed."""
    payments, projects, revisions = read_tables(
        spark, data_dir, "pagamentos", "projetos", "projetos_revisoes"
    )
    folder = output_path(spark, output_dir, "pagamentos_sinalizados")
    table = get_or_create_flagged_payments(payments, projects, folder)
    apply_start_date_revisions(table, revisions)
    return (
        table.read()
        .where(F.col("flag_anterior") != F.col("flag_data_invalida"))
        .select(
            "id_pagamento",
            "id_projeto",
            "dt_pagamento",
            "dt_inicio_anterior",
            "dt_inicio",
            "flag_anterior",
            "flag_data_invalida",
        )
    )

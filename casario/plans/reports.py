"""The five management reports.

They read the raw, uncleaned tables and follow SQL semantics: null keys form their own group and
a sum with no non-null values is null. Duplicate ids cause join fan-out. Where a report only needs
totals, the many side is pre-aggregated so the fanned-out rows are never materialized.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import safe_divide, rounded_percent, total
from casario.functions.risk import MIN_FUNDED_PERCENT
from casario.operators.cleaning import parse_dates
from casario.operators.columns import with_column_no_pushdown
from casario.operators.joins import skew_safe_join
from casario.schema import MONEY_TOTAL
from casario.sources.tables import read_table, read_tables
from casario.vocabulary import (
    INCOME_BAND_1,
    CANCELLED,
    EXTRACT_DATE,
    PAID,
    IN_PROGRESS,
    UNDER_REVIEW,
)

PAYMENTS_VIEW = "vw_pagamentos_por_etapa"


def state_overview(projects: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Aggregate projects, planned units and delivered units per state, highest delivery rate first."""
    municipality_totals = projects.groupBy("id_municipio").agg(
        F.count("id_projeto").alias("projetos"),
        F.sum("unidades_previstas").alias("previstas"),
        F.sum("unidades_entregues").alias("entregues"),
    )
    return (
        municipality_totals.join(municipalities, "id_municipio")
        .groupBy("uf")
        .agg(
            F.sum("projetos").alias("total_projetos"),
            F.sum("previstas").alias("total_unidades_previstas"),
            F.sum("entregues").alias("total_unidades_entregues"),
            rounded_percent(F.sum("entregues"), F.sum("previstas")).alias(
                "total_porcentagem"
            ),
        )
        .orderBy(F.desc("total_porcentagem"), "uf")
    )


def run_state_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's progress in delivering its planned housing units."""
    return state_overview(*read_tables(spark, data_dir, "projetos", "municipios"))


def overdue_projects(
    projects: DataFrame, municipalities: DataFrame, today: date
) -> DataFrame:
    """Return in-progress projects that are past their due date, most overdue first."""
    overdue = (
        parse_dates(projects.where(F.col("situacao") == IN_PROGRESS))
        .where(F.col("dt_conclusao_prevista") < F.lit(today))
        .join(municipalities, "id_municipio")
        .select(
            "nome_projeto",
            "nome_municipio",
            "uf",
            "dt_conclusao_prevista",
            F.datediff(F.lit(today), "dt_conclusao_prevista").alias("dias_atraso"),
            "valor_total",
        )
    )
    return _sort_descending(overdue, "dias_atraso")


def run_overdue_projects(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """List in-progress projects that are past their due date."""
    return overdue_projects(
        *read_tables(spark, data_dir, "projetos", "municipios"), today
    )


def underfunded_projects(
    projects: DataFrame,
    municipalities: DataFrame,
    threshold_percent: int = MIN_FUNDED_PERCENT,
) -> DataFrame:
    """Return approved projects funded below `threshold_percent`, highest funded percentage first.

    The threshold applies to the rounded percentage shown in the report: 49.995 counts as 50.
    """
    approved = projects.where(~F.col("situacao").isin(CANCELLED, UNDER_REVIEW))
    funded_percent = rounded_percent("valor_repassado", "valor_total")
    underfunded = (
        with_column_no_pushdown(approved, "valor_percentual", funded_percent)
        .where(F.col("valor_percentual") < threshold_percent)
        .join(municipalities, "id_municipio")
        .select(
            "nome_projeto",
            "nome_municipio",
            "uf",
            "valor_total",
            "valor_repassado",
            (F.col("valor_total") - F.col("valor_repassado")).alias("valor_pendente"),
            "valor_percentual",
        )
    )
    return _sort_descending(underfunded, "valor_percentual")


def run_underfunded_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List projects that have received less than half of their contract value."""
    return underfunded_projects(*read_tables(spark, data_dir, "projetos", "municipios"))


def beneficiary_profile(beneficiaries: DataFrame, projects: DataFrame) -> DataFrame:
    """Count beneficiaries per programme, with the percentage of women and the mean income.

    `percent_benf` is the percentage in projects targeting the lowest income band, regardless of the
    beneficiary's own band. Both denominators count all rows, including those with a null id or sex.
    """
    project_totals = beneficiaries.groupBy("id_projeto").agg(
        F.count("*").alias("linhas"),
        F.count("id_beneficiario").alias("identificados"),
        F.count_if(F.col("sexo") == "F").alias("mulheres"),
        F.sum("renda_mensal").alias("renda"),
        F.count("renda_mensal").alias("com_renda"),
    )
    lowest_band_count = total(
        F.when(F.col("modalidade") == INCOME_BAND_1, F.col("linhas"))
    )
    return (
        skew_safe_join(projects, project_totals, "id_projeto", "inner")
        .groupBy("programa")
        .agg(
            F.sum("identificados").alias("total_beneficiario"),
            rounded_percent(F.sum("mulheres"), F.sum("linhas")).alias("percent_fem"),
            rounded_percent(lowest_band_count, F.sum("linhas")).alias("percent_benf"),
            safe_divide(F.sum("renda"), F.sum("com_renda")).alias("renda_media"),
        )
    )


def run_beneficiary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize beneficiary demographics per programme."""
    return beneficiary_profile(
        *read_tables(spark, data_dir, "beneficiarios", "projetos")
    )


def payments_by_stage(payments: DataFrame) -> DataFrame:
    """Return the count, sum and mean of paid instalments per construction stage."""
    return (
        payments.where(F.col("status_pagamento") == PAID)
        .groupBy("etapa")
        .agg(
            F.count("*").alias("total_pagamentos_pago"),
            F.sum("valor_pago").cast(MONEY_TOTAL).alias("soma_valores_pg"),
            safe_divide(F.sum("valor_pago"), F.count("valor_pago")).alias("ticket_med"),
        )
    )


def publish_payments_view(payments: DataFrame) -> DataFrame:
    """Register `payments_by_stage` as a temporary view and return the view as a DataFrame."""
    payments_by_stage(payments).createOrReplaceTempView(PAYMENTS_VIEW)
    return payments.sparkSession.table(PAYMENTS_VIEW)


def run_payments_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid amounts per construction stage and register the result as a temporary view."""
    return publish_payments_view(read_table(spark, data_dir, "pagamentos"))


def _sort_descending(projects: DataFrame, column: str) -> DataFrame:
    """Sort by `column` descending, then name. Partition id breaks ties to avoid skewed sort tasks."""
    salted = projects.withColumn("_source", F.spark_partition_id())
    return salted.orderBy(F.desc(column), "nome_projeto", "_source").drop("_source")

"""Build a denormalized project table so analysts do not need to join the four source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import sum_money, zero_if_null, safe_divide
from casario.operators.keys import known_projects, join_municipalities
from casario.plans.payments import filter_paid_instalments
from casario.sources.storage import output_path, store
from casario.sources.tables import read_tables


def build_project_summary(
    projects: DataFrame,
    municipalities: DataFrame,
    beneficiaries: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return each known project with its location and its beneficiary and paid instalment totals.

    `excedente` flags projects with more registrations than planned housing units. Beneficiaries
    and payments are aggregated separately before the join to avoid fan-out.
    """
    beneficiary_stats = beneficiaries.groupBy("id_projeto").agg(
        F.count("*").alias("beneficiarios"),
        safe_divide(F.sum("renda_mensal"), F.count("renda_mensal")).alias(
            "renda_media"
        ),
    )
    payment_stats = (
        filter_paid_instalments(payments)
        .groupBy("id_projeto")
        .agg(
            F.count("*").alias("pagamentos"),
            sum_money("valor_pago").alias("valor_pago"),
            F.max("dt_pagamento").alias("ultimo_pagamento"),
        )
    )
    project_columns = ("programa", "situacao", "unidades_previstas", "valor_total")
    summary = (
        known_projects(projects, "id_municipio", *project_columns)
        .join(beneficiary_stats, "id_projeto", "left")
        .join(payment_stats, "id_projeto", "left")
    )
    beneficiary_count = zero_if_null("beneficiarios")
    return join_municipalities(summary, municipalities, "nome_municipio", "uf").select(
        "id_projeto",
        "nome_municipio",
        "uf",
        *project_columns,
        beneficiary_count.alias("beneficiarios"),
        "renda_media",
        F.coalesce(beneficiary_count > F.col("unidades_previstas"), F.lit(False)).alias(
            "excedente"
        ),
        zero_if_null("pagamentos").alias("pagamentos"),
        zero_if_null("valor_pago").alias("valor_pago"),
        "ultimo_pagamento",
    )


def run_project_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per project with its location and its beneficiary and payment totals."""
    tables = read_tables(
        spark, data_dir, "projetos", "municipios", "beneficiarios", "pagamentos"
    )
    return store(
        build_project_summary(*tables),
        output_path(spark, output_dir, "resumo_projetos"),
    )

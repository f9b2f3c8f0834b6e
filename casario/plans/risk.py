"""Analyses built on the risk rating: exposure, scenario sensitivity and risk class migration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import sum_money, zero_if_null, total
from casario.functions.risk import (
    is_large_contract,
    is_overdue,
    is_underfunded,
    classify_risk,
)
from casario.operators.cleaning import cap_transfers, parse_dates
from casario.operators.keys import (
    known_projects,
    get_latest_records,
    join_municipalities,
)
from casario.operators.rating import RATING_INPUT_COLUMNS, is_active, rate_projects
from casario.schema import REVISION_ORDER
from casario.sources.tables import read_table, read_tables
from casario.vocabulary import DELETE_OPERATION, EXTRACT_DATE, FEED_END_DATE, OPEN

SCENARIO_DATES = (date(2026, 5, 1), date(2026, 11, 1), date(2027, 5, 1))
SCENARIO_FUNDED_PERCENTS = (40, 50, 60)
SCENARIO_LARGE_CONTRACT_THRESHOLDS = (5_000_000, 10_000_000, 20_000_000)

# Placeholder risk classes for projects that do not exist or are not active.
ABSENT = "Ausente"
INACTIVE = "Inativo"


def compute_risk_exposure(
    projects: DataFrame,
    municipalities: DataFrame,
    beneficiaries: DataFrame,
    payments: DataFrame,
    today: date,
) -> DataFrame:
    """Aggregate the amounts and beneficiaries of known active projects per state and risk class."""
    beneficiary_counts = beneficiaries.groupBy("id_projeto").agg(
        F.count("*").alias("beneficiarios")
    )
    open_amounts = (
        payments.where(F.col("status_pagamento") == OPEN)
        .groupBy("id_projeto")
        .agg(F.sum("valor_pago").alias("valor_em_aberto"))
    )
    active = known_projects(projects, "id_municipio", *RATING_INPUT_COLUMNS).where(
        is_active()
    )
    enriched = active.join(beneficiary_counts, "id_projeto", "left").join(
        open_amounts, "id_projeto", "left"
    )
    return (
        join_municipalities(rate_projects(enriched, today), municipalities, "uf")
        .groupBy("uf", "risco")
        .agg(
            F.count("*").alias("projetos"),
            sum_money("valor_total").alias("valor_total"),
            sum_money(F.col("valor_total") - F.col("valor_repassado")).alias(
                "valor_pendente"
            ),
            total("beneficiarios").alias("beneficiarios"),
            sum_money("valor_em_aberto").alias("valor_em_aberto"),
        )
    )


def run_risk_exposure(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Report financial exposure and beneficiary counts per state and risk class."""
    tables = read_tables(
        spark, data_dir, "projetos", "municipios", "beneficiarios", "pagamentos"
    )
    return compute_risk_exposure(*tables, today)


def evaluate_risk_scenarios(
    projects: DataFrame,
    as_of_dates: Sequence[date] = SCENARIO_DATES,
    funded_percents: Sequence[int] = SCENARIO_FUNDED_PERCENTS,
    contract_thresholds: Sequence[int] = SCENARIO_LARGE_CONTRACT_THRESHOLDS,
) -> DataFrame:
    """Aggregate active projects per risk class for every combination of date and the two thresholds.

    Projects are pre-aggregated by their risk flags for each parameter value, so only those few
    groups, not the individual projects, are exploded across scenarios.
    """
    contract_value = F.col("valor_total")
    transferred = F.col("valor_repassado")
    overdue_flags = [
        is_overdue(F.col("dt_conclusao_prevista"), as_of_date)
        for as_of_date in as_of_dates
    ]
    underfunded_flags = [
        is_underfunded(contract_value, transferred, percent)
        for percent in funded_percents
    ]
    large_contract_flags = [
        is_large_contract(contract_value, threshold)
        for threshold in contract_thresholds
    ]
    flag_totals = (
        cap_transfers(parse_dates(projects.where(is_active())))
        .groupBy(
            F.array(overdue_flags).alias("atrasos"),
            F.array(underfunded_flags).alias("repasses"),
            F.array(large_contract_flags).alias("valores"),
        )
        .agg(F.count("*").alias("projetos"), F.sum(contract_value).alias("valor_total"))
    )

    def explode_flags(param_values: Sequence, flags_column: str) -> Column:
        return F.explode(F.map_from_arrays(F.lit(list(param_values)), flags_column))

    return (
        flag_totals.select(
            "*", explode_flags(as_of_dates, "atrasos").alias("data_base", "atrasado")
        )
        .select(
            "*",
            explode_flags(funded_percents, "repasses").alias(
                "limite_repasse", "sem_repasse"
            ),
        )
        .select(
            "*",
            explode_flags(contract_thresholds, "valores").alias(
                "limite_valor", "grande"
            ),
        )
        .groupBy(
            "data_base",
            "limite_repasse",
            F.col("limite_valor").cast("bigint").alias("limite_valor"),
            classify_risk(
                F.col("atrasado"), F.col("sem_repasse"), F.col("grande")
            ).alias("risco"),
        )
        .agg(
            F.sum("projetos").alias("projetos"),
            sum_money(contract_value).alias("valor_total"),
        )
    )


def run_risk_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the risk rating changes with the as-of date and with stricter or looser thresholds."""
    return evaluate_risk_scenarios(read_table(spark, data_dir, "projetos"))


def compute_risk_migration(
    projects: DataFrame, revisions: DataFrame, extract_date: date, today: date
) -> DataFrame:
    """Count projects by risk class in the extract and after all revisions, with the net value change.

    A project without revisions can also change class, as its due date may have passed since the extract.
    """
    baseline = known_projects(projects, *RATING_INPUT_COLUMNS)
    extract = _with_risk_snapshot(
        _with_risk_snapshot(baseline, extract_date, "antes"), today, "sem_revisao"
    )
    absent = F.struct(F.lit(ABSENT).alias("risco"), F.lit(0).alias("valor"))
    snapshot = F.when(F.col("operacao") == DELETE_OPERATION, absent).otherwise(
        F.col("revisado")
    )
    rated_revisions = _with_risk_snapshot(revisions, today, "revisado").select(
        "id_projeto", *REVISION_ORDER, snapshot.alias("revisado")
    )
    before = F.coalesce("antes", absent)
    after = F.coalesce("revisado", "sem_revisao")
    return (
        extract.join(
            get_latest_records(rated_revisions, "id_projeto", REVISION_ORDER),
            "id_projeto",
            "full",
        )
        .groupBy(
            before["risco"].alias("risco_antes"), after["risco"].alias("risco_depois")
        )
        .agg(
            F.count("*").alias("projetos"),
            sum_money(after["valor"] - before["valor"]).alias("variacao_valor"),
        )
    )


def run_risk_migration(
    spark: SparkSession, data_dir: str, today: date = FEED_END_DATE
) -> DataFrame:
    """Count the projects that moved between risk classes since the extract."""
    tables = read_tables(spark, data_dir, "projetos", "projetos_revisoes")
    return compute_risk_migration(*tables, EXTRACT_DATE, today)


def _with_risk_snapshot(
    projects: DataFrame, as_of_date: date, output_column: str
) -> DataFrame:
    """Add a struct column with the project's risk class on `as_of_date` and its contract value."""
    snapshot = F.struct(
        F.when(is_active(), F.col("risco")).otherwise(INACTIVE).alias("risco"),
        zero_if_null("valor_total").alias("valor"),
    )
    return rate_projects(projects, as_of_date).withColumn(output_column, snapshot)

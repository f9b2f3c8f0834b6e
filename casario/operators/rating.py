"""Assign risk ratings to projects."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.functions.numbers import percent
from casario.functions.risk import (
    MIN_FUNDED_PERCENT,
    LARGE_CONTRACT_THRESHOLD,
    is_large_contract,
    is_overdue,
    is_underfunded,
    classify_risk,
)
from casario.operators.cleaning import cap_transfers, parse_dates
from casario.vocabulary import ACTIVE_STATUSES

# The project columns that `is_active` and `rate_projects` read.
RATING_INPUT_COLUMNS = (
    "situacao",
    "valor_total",
    "valor_repassado",
    "dt_conclusao_prevista",
)

# The columns produced by `precompute_ratings` for use with `resolve_ratings_as_of`.
PRECOMPUTED_RATING_COLUMNS = (
    "percentual_repasse",
    "dt_conclusao_prevista",
    "risco_no_prazo",
    "risco_em_atraso",
)


def is_active() -> Column:
    """Whether a project is signed or in progress, and so should be rated; null for a null status."""
    return F.col("situacao").isin(*ACTIVE_STATUSES)


def rate_projects(
    projects: DataFrame,
    as_of_date: date,
    min_funded_percent: int = MIN_FUNDED_PERCENT,
    large_contract_threshold: int = LARGE_CONTRACT_THRESHOLD,
) -> DataFrame:
    """Parse dates and cap transfers as cleaning does, then apply `rate_cleaned_projects`."""
    cleaned = cap_transfers(parse_dates(projects))
    return rate_cleaned_projects(
        cleaned, as_of_date, min_funded_percent, large_contract_threshold
    )


def rate_cleaned_projects(
    projects: DataFrame,
    as_of_date: date,
    min_funded_percent: int = MIN_FUNDED_PERCENT,
    large_contract_threshold: int = LARGE_CONTRACT_THRESHOLD,
) -> DataFrame:
    """Add percentual_repasse, atrasado and risco to cleaned projects without altering the inputs."""
    contract_value = F.col("valor_total")
    transferred = F.col("valor_repassado")
    overdue = is_overdue(F.col("dt_conclusao_prevista"), as_of_date)
    underfunded = is_underfunded(contract_value, transferred, min_funded_percent)
    return projects.withColumns(
        {
            "percentual_repasse": percent(transferred, contract_value),
            "atrasado": overdue,
            "risco": classify_risk(
                overdue,
                underfunded,
                is_large_contract(contract_value, large_contract_threshold),
            ),
        }
    )


def precompute_ratings(projects: DataFrame) -> DataFrame:
    """Add both on-time and overdue ratings to raw projects, so the result is valid for any date."""
    contract_value = F.col("valor_total")
    transferred = F.col("valor_repassado")
    financial_flags = (
        is_underfunded(contract_value, transferred),
        is_large_contract(contract_value),
    )
    return cap_transfers(parse_dates(projects)).withColumns(
        {
            "percentual_repasse": percent(transferred, contract_value),
            "risco_no_prazo": classify_risk(F.lit(False), *financial_flags),
            "risco_em_atraso": classify_risk(F.lit(True), *financial_flags),
        }
    )


def resolve_ratings_as_of(ratings: DataFrame, as_of_date: date) -> DataFrame:
    """Add atrasado and risco for `as_of_date` to the output of `precompute_ratings`."""
    overdue = is_overdue(F.col("dt_conclusao_prevista"), as_of_date)
    risk = F.when(overdue, F.col("risco_em_atraso")).otherwise(F.col("risco_no_prazo"))
    return ratings.withColumns({"atrasado": overdue, "risco": risk})

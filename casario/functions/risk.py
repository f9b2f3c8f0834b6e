"""The three non-nullable project risk flags and the risk level derived from them."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from casario.vocabulary import HIGH_RISK, LOW_RISK, MEDIUM_RISK

# Thresholds for the underfunded flag (percent of contract value) and large-contract flag (reais).
MIN_FUNDED_PERCENT = 50
LARGE_CONTRACT_THRESHOLD = 10_000_000


def is_overdue(due_date: Column, today: date) -> Column:
    """Check whether the due date has passed. A project due today is not overdue."""
    return F.coalesce(due_date < F.lit(today), F.lit(False))


def is_underfunded(
    contract_value: Column, transferred: Column, min_percent: int = MIN_FUNDED_PERCENT
) -> Column:
    """Check whether less than `min_percent` of the contract value was transferred.

    A null or zero contract value counts as underfunded; a null transfer against a non-zero value
    does not. The comparison multiplies instead of dividing, so it is exact at the threshold.
    """
    shortfall = contract_value * min_percent - transferred * 100
    below_threshold = (
        F.when(contract_value > 0, shortfall > 0)
        .when(contract_value < 0, shortfall < 0)
        .otherwise(True)
    )
    return F.coalesce(below_threshold, F.lit(False))


def is_large_contract(
    contract_value: Column, threshold: int = LARGE_CONTRACT_THRESHOLD
) -> Column:
    """Check whether the contract value is at or above the threshold."""
    return F.coalesce(contract_value >= threshold, F.lit(False))


def classify_risk(
    overdue: Column, underfunded: Column, large_contract: Column
) -> Column:
    """Return high if there is both schedule and financial risk, medium if only one, else low."""
    has_financial_risk = underfunded | large_contract
    return (
        F.when(overdue & has_financial_risk, HIGH_RISK)
        .when(overdue | has_financial_risk, MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )

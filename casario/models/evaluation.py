"""Holdout splitting and reporting of model evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame

from casario.sources.storage import join_path, store

logger = logging.getLogger(__name__)

# One in every HOLDOUT_MODULUS ids is held out, and its rows have conjunto set to TEST_SPLIT.
HOLDOUT_MODULUS = 5
TEST_SPLIT = "teste"


def is_holdout(row_id: Column) -> Column:
    """Return whether the row is held out. Splitting by id keeps duplicates in the same split."""
    return row_id % HOLDOUT_MODULUS == 0


def report_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write a model's single row of holdout metrics to ``qualidade`` and log it."""
    stored = store(metrics, join_path(model_dir, "qualidade"))
    if logger.isEnabledFor(logging.INFO):
        logger.info("Quality on held-out rows: %s", stored.first().asDict())

"""Impute missing incomes so that beneficiaries can be assigned an income band.

Ridge regression is fitted on log income, so the prediction is a typical income rather than a
mean inflated by outliers.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.income import classify_income_band
from casario.functions.numbers import clamp, percent, safe_divide
from casario.models.evaluation import TEST_SPLIT, is_holdout, report_metrics
from casario.models.features import (
    Scaling,
    valid_hdi_or_null,
    predict,
    assemble_features,
)
from casario.operators.joins import skew_safe_join
from casario.operators.keys import get_latest_records, join_municipalities
from casario.schema import MONEY
from casario.sources.storage import materialize, output_path, join_path, store
from casario.sources.tables import read_table, read_tables

IMPUTED_SPLIT = "imputado"

# Just enough regularization for a unique solution, since the one-hot features are collinear.
RIDGE_PENALTY = 1e-3

_CATEGORICAL_FEATURES = ["sexo", "modalidade", "programa", "tipologia", "uf"]
_NUMERIC_FEATURES = ["log_custo", "idhm", "log_populacao"]


def split_beneficiaries(beneficiaries: DataFrame) -> DataFrame:
    """Add the split column `conjunto`, which is null for training rows."""
    in_holdout = is_holdout(F.col("id_beneficiario"))
    split = F.when(F.isnull("renda_mensal"), IMPUTED_SPLIT).when(in_holdout, TEST_SPLIT)
    return beneficiaries.withColumn("conjunto", split)


def build_project_features(projects: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return one row of model features per project id.

    Conflicting rows are deduplicated deterministically rather than dropped, because any version
    of a project is more useful for prediction than none.
    """
    log_unit_cost = F.log(safe_divide("valor_total", "unidades_previstas")).alias(
        "log_custo"
    )
    versions = projects.select(
        "id_projeto",
        "modalidade",
        "programa",
        "tipologia",
        "id_municipio",
        log_unit_cost,
    )
    deduplicated = get_latest_records(versions, "id_projeto", versions.columns)
    return join_municipalities(
        deduplicated, municipalities, "uf", "idhm", "populacao"
    ).withColumns(
        {"idhm": valid_hdi_or_null(F.col("idhm")), "log_populacao": F.log("populacao")}
    )


def impute_incomes(beneficiaries: DataFrame, project_features: DataFrame) -> DataFrame:
    """Fit on the training rows from `split_beneficiaries` and predict income for all other rows.

    Beneficiaries with the same project and sex have identical features, so they are aggregated
    into one weighted example and share one prediction. This gives the same fit as training on
    individual rows while removing the skew caused by large projects.
    """
    # A struct join key also matches on null fields, so rows with no project or sex get predictions.
    beneficiaries = beneficiaries.withColumn("celula", F.struct("id_projeto", "sexo"))
    log_income = F.when(F.isnull("conjunto"), F.log("renda_mensal"))
    groups = (
        beneficiaries.groupBy("id_projeto", "sexo")
        .agg(F.avg(log_income).alias("label"), F.count(log_income).alias("peso"))
        .join(project_features, "id_projeto", "left")
    )
    predictions = _predict_group_incomes(materialize(groups)).select(
        F.struct("id_projeto", "sexo").alias("celula"),
        F.col("renda").cast(MONEY).alias("renda_prevista"),
    )
    return skew_safe_join(
        beneficiaries.where(F.isnotnull("conjunto")), predictions, "celula"
    ).select(
        "id_beneficiario",
        "id_projeto",
        "conjunto",
        "renda_mensal",
        "renda_prevista",
        classify_income_band(F.col("renda_prevista")).alias("faixa_prevista"),
    )


def _predict_group_incomes(groups: DataFrame) -> DataFrame:
    """Add the predicted income `renda`, clamped to the range of the training labels."""
    training = groups.where(F.col("peso") > 0)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label is None or math.isclose(min_label, max_label):
        return groups.withColumn(
            "renda", F.lit(0.0 if min_label is None else math.exp(min_label))
        )

    scaling = Scaling.fit(training, _NUMERIC_FEATURES)
    assembled = assemble_features(groups, scaling, _CATEGORICAL_FEATURES)
    regression = LinearRegression(
        weightCol="peso", solver="normal", regParam=RIDGE_PENALTY
    )
    model = regression.fit(assembled.where(F.col("peso") > 0))
    income = F.exp(clamp(F.col("prediction"), min_label, max_label))
    return predict(model, assembled).withColumn("renda", income)


def evaluate_imputation(predictions: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Return the holdout row count, median absolute error, baseline error and band accuracy.

    The baseline always predicts the median training income.
    """
    income = F.col("renda_mensal")
    baseline = (
        beneficiaries.where(F.isnull("conjunto"))
        .select(F.percentile_approx(income, 0.5))
        .scalar()
    )
    errors = predictions.where(F.col("conjunto") == TEST_SPLIT).select(
        F.abs(income - F.col("renda_prevista")).alias("erro"),
        F.abs(income - baseline).alias("erro_base"),
        (classify_income_band(income) == F.col("faixa_prevista")).alias("acerto"),
    )
    return errors.agg(
        F.count("*").alias("linhas"),
        F.percentile_approx("erro", 0.5).alias("erro_mediano"),
        F.percentile_approx("erro_base", 0.5).alias("erro_mediano_base"),
        percent(F.count_if("acerto"), F.count("*")).alias("percentual_faixa_certa"),
    )


def run_income_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing incomes and their bands, and report the error on the holdout set."""
    model_dir = output_path(spark, output_dir, "modelo_renda")
    beneficiaries = split_beneficiaries(read_table(spark, data_dir, "beneficiarios"))
    features = build_project_features(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )
    predictions = store(
        impute_incomes(beneficiaries, features), join_path(model_dir, "previsoes")
    )
    report_metrics(evaluate_imputation(predictions, beneficiaries), model_dir)
    return predictions

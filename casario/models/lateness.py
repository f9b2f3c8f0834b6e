"""Predict the probability that a project finishes late, training on completed projects.

The rule-based risk class only reacts once a due date has passed. This logistic regression uses
features available when the contract is signed.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import safe_divide
from casario.models.evaluation import TEST_SPLIT, is_holdout, report_metrics
from casario.models.features import (
    Scaling,
    valid_hdi_or_null,
    predict,
    assemble_features,
)
from casario.operators.cleaning import parse_dates
from casario.operators.keys import known_projects, join_municipalities
from casario.plans.diagnostics import MAX_SCHEDULE_DAYS
from casario.sources.storage import materialize, output_path, join_path, store
from casario.sources.tables import read_tables
from casario.vocabulary import COMPLETED

TRAIN_SPLIT = "treino"
UNLABELLED_SPLIT = "sem_rotulo"

_CATEGORICAL_FEATURES = ["programa", "modalidade", "tipologia", "uf", "ano"]
_NUMERIC_FEATURES = [
    "log_unidades",
    "log_custo",
    "log_prazo",
    "inicio",
    "idhm",
    "log_populacao",
    "carencia",
]


def build_lateness_dataset(projects: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each known project with its split, label (if available) and features."""
    columns = [
        name for name in projects.columns if name not in ("id_projeto", "nome_projeto")
    ]
    deduplicated = parse_dates(known_projects(projects, *columns))
    is_late = F.when(
        F.col("situacao") == COMPLETED,
        F.col("dt_conclusao_real") > F.col("dt_conclusao_prevista"),
    )
    schedule_days = F.datediff("dt_conclusao_prevista", "dt_inicio")
    enriched = join_municipalities(
        deduplicated, municipalities, "uf", "idhm", "populacao", "deficit_habitacional"
    )
    return enriched.select(
        "id_projeto",
        F.when(is_late.isNull(), UNLABELLED_SPLIT)
        .when(is_holdout(F.col("id_projeto")), TEST_SPLIT)
        .otherwise(TRAIN_SPLIT)
        .alias("conjunto"),
        is_late.alias("atrasou"),
        "programa",
        "modalidade",
        "tipologia",
        "uf",
        F.year("dt_inicio").alias("ano"),
        F.log("unidades_previstas").alias("log_unidades"),
        F.log(safe_divide("valor_total", "unidades_previstas")).alias("log_custo"),
        F.log(F.when(schedule_days <= MAX_SCHEDULE_DAYS, schedule_days)).alias(
            "log_prazo"
        ),
        F.unix_date("dt_inicio").alias("inicio"),
        valid_hdi_or_null(F.col("idhm")).alias("idhm"),
        F.log("populacao").alias("log_populacao"),
        safe_divide("deficit_habitacional", "populacao").alias("carencia"),
    )


def score_lateness(dataset: DataFrame) -> DataFrame:
    """Fit on the training rows from `build_lateness_dataset` and add a probability to every row."""
    training = dataset.where(F.col("conjunto") == TRAIN_SPLIT)
    train_count, late_count = training.agg(F.count("*"), F.count_if("atrasou")).first()
    if 0 < late_count < train_count:
        scaling = Scaling.fit(training, _NUMERIC_FEATURES)
        # This L2 penalty is equivalent to a standard normal prior: it stabilizes the coefficients
        # of rare categories and weakens as the training set grows.
        regression = LogisticRegression(
            regParam=1 / train_count, standardization=False, tol=1e-3
        )
        labelled = training.withColumn("label", F.col("atrasou").cast("double"))
        model = regression.fit(
            assemble_features(labelled, scaling, _CATEGORICAL_FEATURES)
        )
        dataset = predict(
            model, assemble_features(dataset, scaling, _CATEGORICAL_FEATURES)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        probability = F.lit((late_count + 1) / (train_count + 2))
    return dataset.select(
        "id_projeto", "conjunto", "atrasou", probability.alias("probabilidade")
    )


def evaluate_lateness(scores: DataFrame) -> DataFrame:
    """Return the holdout row count, ROC AUC and mean squared error (Brier score)."""
    holdout = scores.where(F.col("conjunto") == TEST_SPLIT).withColumn(
        "label", F.col("atrasou").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade").evaluate(
        holdout
    )
    return holdout.agg(
        F.count("*").alias("linhas"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_roc"),
        F.avg((F.col("probabilidade") - F.col("label")) ** 2).alias("erro_quadratico"),
    )


def run_late_completion_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each project's probability of finishing late and report holdout metrics."""
    model_dir = output_path(spark, output_dir, "modelo_atraso")
    dataset = build_lateness_dataset(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )
    scores = store(
        score_lateness(materialize(dataset)), join_path(model_dir, "previsoes")
    )
    report_metrics(evaluate_lateness(scores), model_dir)
    return scores

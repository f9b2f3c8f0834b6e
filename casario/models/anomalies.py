"""Rank instalments by anomaly score.

Each instalment has three features, compared with their median and spread per construction stage.
These statistics are robust to the outliers being detected. Each score component is a surprisal,
-2 ln of the likelihood relative to the typical case, for one of: a feature's distance from its
median, a missing feature, a missing or non-positive amount, or a rare stage label. The score is the
square root of the summed surprisals, so for mild anomalies it can be read as a number of standard
deviations.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.functions.numbers import safe_divide
from casario.operators.cleaning import parse_dates
from casario.operators.columns import with_column_no_pushdown
from casario.operators.joins import null_safe_join, skew_safe_join, union_by_name
from casario.operators.keys import known_projects
from casario.operators.sequences import OrderedGroups
from casario.sources.storage import materialize
from casario.sources.tables import read_tables

# Instalments scoring at or above this threshold warrant an audit.
ANOMALY_THRESHOLD = 4.0

# Distances are modelled with Student's t distribution. Its heavy tails make deviations in several
# features outweigh an extreme deviation in one.
DEGREES_OF_FREEDOM = 8

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the spread, so near-constant stages do not inflate small differences.
MIN_SPREAD = 0.05

# Feature names, also reported as the main reason for a score (motivo).
AMOUNT_FEATURES = ("valor_no_contrato", "valor_no_projeto")
ANOMALY_FEATURES = (*AMOUNT_FEATURES, "momento")
RARE_STAGE = "etapa_rara"

# Each invalid amount contributes a single surprisal, in place of both `AMOUNT_FEATURES`.
INVALID_AMOUNT_CONDITIONS = {
    "valor_ausente": "valor_pago IS NULL",
    "valor_nao_positivo": "valor_pago <= 0",
}


def build_payment_features(payments: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the three features to each instalment, with nulls where they cannot be computed.

    valor_no_contrato: log of the stage's share of the contract if all its instalments had this
    amount. valor_no_projeto: log of the amount relative to the project's other instalments.
    momento: the payment date's position in the project schedule, from 0 at the start to 1 when due.
    """
    log_amount = F.log("valor_pago")
    join_keys = ["id_projeto", "rotulo"]
    labelled = parse_dates(payments).withColumn(
        "rotulo", F.coalesce("etapa", F.lit(""))
    )
    # The window runs over one row per project stage, not over individual instalments.
    project_window = Window.partitionBy("id_projeto")
    contracts = known_projects(
        projects, "valor_total", "dt_inicio", "dt_conclusao_prevista"
    )
    stage_stats = (
        labelled.groupBy(*join_keys)
        .agg(F.count(log_amount).alias("na_etapa"), F.sum(log_amount).alias("soma"))
        .join(parse_dates(contracts), "id_projeto", "left")
        .select(
            *join_keys,
            "dt_inicio",
            F.datediff("dt_conclusao_prevista", "dt_inicio").alias("prazo"),
            F.log(safe_divide("valor_total", "na_etapa")).alias("log_contrato"),
            F.sum("na_etapa").over(project_window).alias("no_projeto"),
            F.sum("soma").over(project_window).alias("soma_no_projeto"),
        )
    )
    leave_one_out_mean = safe_divide(
        F.col("soma_no_projeto") - log_amount, F.col("no_projeto") - 1
    )
    planned_days = F.when(F.col("prazo") > 0, F.col("prazo"))
    return skew_safe_join(labelled, stage_stats, join_keys).select(
        *payments.columns,
        (log_amount - F.col("log_contrato")).alias("valor_no_contrato"),
        (log_amount - F.coalesce(leave_one_out_mean, log_amount)).alias(
            "valor_no_projeto"
        ),
        safe_divide(F.datediff("dt_pagamento", "dt_inicio"), planned_days).alias(
            "momento"
        ),
    )


def compute_stage_baselines(features: DataFrame) -> DataFrame:
    """Compute each stage's feature baselines and its frequency relative to the most common stage."""

    def compute_baseline(feature: str) -> Column:
        quartiles = F.percentile_approx(feature, [0.25, 0.5, 0.75], 1000)
        spread = (quartiles[2] - quartiles[0]) / NORMAL_IQR
        is_missing = F.when(_is_feature_applicable(feature), F.isnull(feature))
        return F.struct(
            quartiles[1].alias("mediana"),
            F.greatest(spread, F.lit(MIN_SPREAD)).alias("desvio"),
            F.avg(is_missing.cast("double")).alias("lacunas"),
        ).alias(f"norma_{feature}")

    invalid_counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in INVALID_AMOUNT_CONDITIONS.items()
    )
    by_stage = features.groupBy("etapa")
    baselines = materialize(
        by_stage.agg(
            F.count("*").alias("linhas"),
            *invalid_counts,
            *map(compute_baseline, ANOMALY_FEATURES),
        )
    )
    return baselines.withColumn(
        "frequencia", safe_divide("linhas", baselines.select(F.max("linhas")).scalar())
    )


def score_payments(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Replace the features with an anomaly score (pontuacao) and its top contributor (motivo)."""

    def compute_surprisal(feature: str) -> Column:
        baseline = F.col(f"norma_{feature}")
        z_score = (F.col(feature) - baseline["mediana"]) / baseline["desvio"]
        distance_term = (DEGREES_OF_FREEDOM + 1) * F.log1p(
            z_score * z_score / DEGREES_OF_FREEDOM
        )
        missing_term = -2 * F.log(baseline["lacunas"])
        return F.when(
            _is_feature_applicable(feature), F.coalesce(distance_term, missing_term)
        ).otherwise(0.0)

    surprisals = {name: compute_surprisal(name) for name in ANOMALY_FEATURES} | {
        RARE_STAGE: -2 * F.log("frequencia")
    }
    for name, condition in INVALID_AMOUNT_CONDITIONS.items():
        surprisals[name] = F.when(
            F.expr(condition), -2 * F.log(safe_divide(name, "linhas"))
        ).otherwise(0.0)
    reasons = (
        F.struct(value.alias("peso"), F.lit(name).alias("nome"))
        for name, value in surprisals.items()
    )
    with_reasons = with_column_no_pushdown(
        null_safe_join(features, baselines, ["etapa"]), "razoes", F.array(*reasons)
    )
    total_surprisal = sum(
        F.col("razoes")[index]["peso"] for index in range(len(surprisals))
    )
    return with_reasons.select(
        *features.drop(*ANOMALY_FEATURES).columns,
        F.sqrt(total_surprisal).alias("pontuacao"),
        F.array_max("razoes")["nome"].alias("motivo"),
    )


def rank_anomalies(
    scored: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add the rank (posicao): 1 for the most anomalous instalment, null below the threshold.

    Instalments tied on score and id all receive the last rank in their group.
    """
    is_anomaly = F.col("pontuacao") >= threshold
    anomalies = materialize(scored.where(is_anomaly)).withColumn(
        "ordem", -F.col("pontuacao")
    )
    ranked = OrderedGroups(anomalies, [], ["ordem", "id_pagamento"]).running_total(
        anomalies, F.lit(1), "posicao"
    )
    return union_by_name(
        [ranked.select(*scored.columns, "posicao"), scored.where(~is_anomaly)]
    )


def run_payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all instalments by amount, stage, timing and project, and rank the anomalies."""
    payments, projects = read_tables(spark, data_dir, "pagamentos", "projetos")
    features = materialize(build_payment_features(payments, projects))
    return rank_anomalies(score_payments(features, compute_stage_baselines(features)))


def _is_feature_applicable(feature: str) -> Column:
    return F.col("valor_pago") > 0 if feature in AMOUNT_FEATURES else F.lit(True)

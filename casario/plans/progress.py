"""Project progress: completion by start-year cohort, time to completion and stalled projects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.functions.numbers import safe_divide, total
from casario.operators.cleaning import parse_dates
from casario.operators.columns import with_column_drop_nulls
from casario.operators.keys import known_projects
from casario.plans.payments import filter_paid_instalments
from casario.sources.tables import read_table, read_tables
from casario.vocabulary import CANCELLED, COMPLETED, EXTRACT_DATE, IN_PROGRESS

STALLED_AFTER_DAYS = 180


def summarize_completion_cohorts(projects: DataFrame) -> DataFrame:
    """Summarize outcomes, on-time completion and median duration per programme and start year."""
    is_completed = F.col("situacao") == COMPLETED
    completion_date = F.when(is_completed, F.col("dt_conclusao_real"))
    delay_days = F.datediff(completion_date, "dt_conclusao_prevista")
    # Compute the median from a histogram of whole days, whose size is bounded by the date range.
    histogram = (
        with_column_drop_nulls(parse_dates(projects), "dt_inicio", F.col("dt_inicio"))
        .groupBy(
            "programa",
            F.year("dt_inicio").alias("ano"),
            F.datediff(completion_date, "dt_inicio").alias("dias"),
        )
        .agg(
            F.count("*").alias("projetos"),
            F.count_if(is_completed).alias("concluidos"),
            F.count_if(F.col("situacao") == CANCELLED).alias("cancelados"),
            F.count_if(delay_days <= 0).alias("no_prazo"),
            F.sum(delay_days).alias("atraso"),
            F.count(delay_days).alias("com_prazo"),
        )
    )
    return histogram.groupBy("programa", "ano").agg(
        *(
            total(name).alias(name)
            for name in ("projetos", "concluidos", "cancelados", "no_prazo")
        ),
        safe_divide(F.sum("atraso"), F.sum("com_prazo")).alias("atraso_medio"),
        F.percentile("dias", 0.5, F.col("projetos")).alias("mediana_dias"),
    )


def run_completion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare project outcomes across each programme's start-year cohorts."""
    return summarize_completion_cohorts(read_table(spark, data_dir, "projetos"))


def estimate_completion_survival(projects: DataFrame, today: date) -> DataFrame:
    """Estimate the Kaplan-Meier share of each programme's projects unfinished after `dias` days.

    Averaging only completed projects understates durations when slow projects are still in
    progress, so in-progress projects are included as right-censored at `today`.
    """
    is_completed = F.col("situacao") == COMPLETED
    observed_until = F.when(is_completed, F.col("dt_conclusao_real")).otherwise(
        F.lit(today)
    )
    # The windows run over one row per duration in days, not one row per project.
    programme_window = Window.partitionBy("programa")
    survival_probability = F.product(1 - F.col("concluidos") / F.col("em_risco"))
    return (
        parse_dates(projects.where(F.col("situacao").isin(COMPLETED, IN_PROGRESS)))
        .groupBy("programa", F.datediff(observed_until, "dt_inicio").alias("dias"))
        .agg(
            F.count("*").alias("projetos"), F.count_if(is_completed).alias("concluidos")
        )
        .withColumn(
            "em_risco", F.sum("projetos").over(programme_window.orderBy(F.desc("dias")))
        )
        .where((F.col("dias") >= 0) & (F.col("concluidos") > 0))
        .select(
            "programa",
            "dias",
            "em_risco",
            "concluidos",
            survival_probability.over(programme_window.orderBy("dias")).alias(
                "fracao_inacabada"
            ),
        )
    )


def run_completion_survival(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate time to completion per programme, including projects still in progress."""
    return estimate_completion_survival(read_table(spark, data_dir, "projetos"), today)


def find_stalled_projects(
    projects: DataFrame,
    payments: DataFrame,
    today: date,
    max_idle_days: int = STALLED_AFTER_DAYS,
) -> DataFrame:
    """Find known in-progress projects last paid (or started, if unpaid) over `max_idle_days` ago."""
    non_future_date = F.when(
        F.col("dt_pagamento") <= F.lit(today), F.col("dt_pagamento")
    )
    last_payments = (
        filter_paid_instalments(payments)
        .groupBy("id_projeto")
        .agg(F.max(non_future_date).alias("ultimo_pagamento"))
    )
    project_details = known_projects(
        projects, "nome_projeto", "valor_total", "situacao", "dt_inicio"
    )
    idle_days = F.datediff(F.lit(today), F.coalesce("ultimo_pagamento", "dt_inicio"))
    return (
        parse_dates(project_details.where(F.col("situacao") == IN_PROGRESS))
        .join(last_payments, "id_projeto", "left")
        .withColumn("dias_parado", idle_days)
        .where(F.col("dias_parado") > max_idle_days)
        .drop("situacao", "dt_inicio")
    )


def run_stalled_projects(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """List projects marked as in progress that have had no payment for six months."""
    return find_stalled_projects(
        *read_tables(spark, data_dir, "projetos", "pagamentos"), today
    )

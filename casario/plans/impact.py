"""Impact of dirty labels, ids and foreign keys on the published state indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import zero_if_null
from casario.operators.cleaning import clean_projects
from casario.operators.joins import skew_safe_join
from casario.operators.keys import get_consistent_records
from casario.plans.diagnostics import find_label_variants, canonicalize_labels
from casario.plans.indicators import deficit_coverage, delivery_efficiency, project_risk
from casario.schema import get_id_column
from casario.sources.storage import materialize
from casario.sources.tables import read_tables
from casario.vocabulary import EXTRACT_DATE, HIGH_RISK

IMPACT_METRICS = [
    "media_dias_execucao",
    "taxa_conclusao",
    "percentual_cobertura",
    "projetos_risco_alto",
]


def repair_tables(
    projects: DataFrame, municipalities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Canonicalize labels in both tables, then drop inconsistent records and orphaned projects."""
    variants = materialize(
        find_label_variants({"projetos": projects, "municipios": municipalities})
    )

    def repair_table(df: DataFrame, table_name: str) -> DataFrame:
        key = get_id_column(table_name)
        return get_consistent_records(
            canonicalize_labels(df, table_name, variants), key, df.drop(key).columns
        )

    valid_municipalities = materialize(repair_table(municipalities, "municipios"))
    valid_projects = skew_safe_join(
        repair_table(projects, "projetos"),
        valid_municipalities,
        "id_municipio",
        "left_semi",
    )
    return materialize(valid_projects), valid_municipalities


def measure_quality_impact(
    projects: DataFrame, municipalities: DataFrame, today: date
) -> DataFrame:
    """Compare each of the `IMPACT_METRICS` per state between the original and repaired tables."""
    states = municipalities.select("uf").dropna().distinct()

    def compute_metrics(
        projects_df: DataFrame, municipalities_df: DataFrame, value_column: str
    ) -> DataFrame:
        inputs = clean_projects(projects_df), municipalities_df
        high_risk_projects = project_risk(*inputs, today).where(
            F.col("risco") == HIGH_RISK
        )
        return (
            states.join(delivery_efficiency(*inputs), "uf", "left")
            .join(deficit_coverage(*inputs), "uf", "left")
            .join(high_risk_projects.groupBy("uf").count(), "uf", "left")
            .withColumn("projetos_risco_alto", zero_if_null("count").cast("double"))
            .unpivot("uf", IMPACT_METRICS, "medida", value_column)
        )

    repaired_metrics = compute_metrics(
        *repair_tables(projects, municipalities), "valor_corrigido"
    )
    return (
        compute_metrics(projects, municipalities, "valor_original")
        .join(repaired_metrics, ["uf", "medida"])
        .withColumn("diferenca", F.col("valor_corrigido") - F.col("valor_original"))
    )


def run_quality_impact(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Report how repairing labels, ids and foreign keys would change each state's indicators."""
    return measure_quality_impact(
        *read_tables(spark, data_dir, "projetos", "municipios"), today
    )

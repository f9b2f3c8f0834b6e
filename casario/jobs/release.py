"""Publish k-anonymous beneficiary counts, with groups large enough to prevent re-identification."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.income import classify_income_band
from casario.functions.numbers import total
from casario.operators.joins import skew_safe_join, union_by_name
from casario.operators.keys import known_municipalities, known_projects
from casario.sources.storage import materialize, resolve_output_folder, join_path, store
from casario.sources.tables import read_tables

logger = logging.getLogger(__name__)

MIN_GROUP_SIZE = 10

QUASI_IDENTIFIERS = ("uf", "id_municipio", "programa", "sexo", "faixa_renda")

# Columns set to null at each level, for groups that were too small at the previous level.
SUPPRESSION_LEVELS = ((), ("id_municipio",), ("uf",), QUASI_IDENTIFIERS)


def count_by_quasi_identifiers(
    beneficiaries: DataFrame, projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count distinct registrations by project and `QUASI_IDENTIFIERS`, as `beneficiarios`."""
    sex = F.when(F.col("sexo").isin("F", "M"), F.col("sexo")).alias("sexo")
    income_band = classify_income_band(F.col("renda_mensal")).alias("faixa_renda")
    counts = beneficiaries.distinct().groupBy("id_projeto", sex, income_band).count()
    locations = known_municipalities(municipalities, "uf")
    locations = locations.withColumn("conhecido", F.col("id_municipio"))
    project_locations = skew_safe_join(
        known_projects(projects, "programa", "id_municipio"), locations, "id_municipio"
    )
    return (
        skew_safe_join(counts, project_locations, "id_projeto")
        .withColumn("id_municipio", F.col("conhecido"))
        .select(*QUASI_IDENTIFIERS, F.col("count").alias("beneficiarios"))
    )


def generalize(
    counts: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the groups that reach `min_size`, each at its most detailed `nivel`, and the rest."""
    meets_min_size = F.col("beneficiarios") >= min_size
    published = []
    for level, suppressed_columns in enumerate(SUPPRESSION_LEVELS):
        null_columns = {
            name: F.lit(None).cast(counts.schema[name].dataType)
            for name in suppressed_columns
        }
        groups = counts.withColumns(null_columns).groupBy(*QUASI_IDENTIFIERS)
        groups = materialize(groups.agg(F.sum("beneficiarios").alias("beneficiarios")))
        published.append(
            groups.where(meets_min_size).select(F.lit(level).alias("nivel"), "*")
        )
        counts = groups.where(~meets_min_size)
    return union_by_name(published), counts


def run_beneficiary_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish beneficiary counts at the finest granularity that `MIN_GROUP_SIZE` allows."""
    folder = resolve_output_folder(spark, output_dir)
    tables = read_tables(spark, data_dir, "beneficiarios", "projetos", "municipios")
    release, undersized_groups = generalize(count_by_quasi_identifiers(*tables))
    if not release.where(F.col("beneficiarios") < MIN_GROUP_SIZE).isEmpty():
        raise RuntimeError(
            f"The release has a group of fewer than {MIN_GROUP_SIZE} registrations"
        )
    withheld = undersized_groups.agg(total("beneficiarios").alias("retidos"))
    withheld = store(withheld, join_path(folder, "beneficiarios_retidos"))
    logger.info("Registrations withheld: %d", withheld.first()[0])
    return store(release, join_path(folder, "beneficiarios_divulgados"))

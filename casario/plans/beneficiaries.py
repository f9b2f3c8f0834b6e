"""Beneficiary analyses: income band targeting, income distribution and distinct people served."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.functions.income import parse_income_band, classify_income_band
from casario.functions.numbers import percent
from casario.functions.people import cpf_to_person_key
from casario.operators.columns import with_column_drop_nulls
from casario.operators.joins import skew_safe_join
from casario.operators.keys import known_projects, get_projects_with_state
from casario.operators.quantiles import exact_quantiles
from casario.sources.tables import read_tables

INCOME_PERCENTILES = {
    "p10": Fraction(1, 10),
    "p50": Fraction(1, 2),
    "p90": Fraction(9, 10),
}

# 2**14 buckets keep a sketch within 16 KB and give it a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14


def summarize_band_targeting(
    beneficiaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count beneficiaries by their project's target band, declared band and computed income band.

    percentual is the share within the same programme and target band.
    """
    band_cols = ["faixa_declarada", "faixa_calculada"]
    per_project_df = beneficiaries.groupBy(
        "id_projeto",
        parse_income_band(F.col("faixa_renda")).alias("faixa_declarada"),
        classify_income_band(F.col("renda_mensal")).alias("faixa_calculada"),
    ).count()
    # Each window partition holds at most the sixteen combinations of the two bands.
    target_band_total = F.sum("beneficiarios").over(
        Window.partitionBy("programa", "modalidade")
    )
    return (
        per_project_df.join(
            known_projects(projects, "programa", "modalidade"), "id_projeto", "left"
        )
        .groupBy("programa", "modalidade", *band_cols)
        .agg(F.sum("count").alias("beneficiarios"))
        .withColumn("percentual", percent("beneficiarios", target_band_total))
    )


def run_band_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare projects' target income bands with beneficiaries' declared and computed bands."""
    return summarize_band_targeting(
        *read_tables(spark, data_dir, "beneficiarios", "projetos")
    )


def compute_income_percentiles(
    beneficiaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute exact income percentiles per programme and sex, for known projects only."""
    incomes_df = skew_safe_join(
        beneficiaries, known_projects(projects, "programa"), "id_projeto", "inner"
    )
    percentiles_df = exact_quantiles(
        incomes_df, ["programa", "sexo"], "renda_mensal", INCOME_PERCENTILES
    )
    return percentiles_df.withColumnRenamed("n", "beneficiarios")


def run_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incomes with percentiles, which are robust to outliers."""
    return compute_income_percentiles(
        *read_tables(spark, data_dir, "beneficiarios", "projetos")
    )


def approx_people_served(
    beneficiaries: DataFrame, projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count registrations and estimate distinct people per state and programme, with subtotals.

    nivel is 0 by state and programme, 1 by state, 2 by programme and 3 overall. Each estimate
    merges per-project HyperLogLog sketches, so a person in several projects is counted once.
    """
    per_project_df = (
        with_column_drop_nulls(beneficiaries, "pessoa", cpf_to_person_key(F.col("cpf")))
        .groupBy("id_projeto")
        .agg(
            F.count("*").alias("registros"),
            F.hll_sketch_agg("pessoa", SKETCH_BUCKET_BITS).alias("esboco"),
        )
    )
    return (
        per_project_df.join(
            get_projects_with_state(projects, municipalities, "programa"),
            "id_projeto",
            "left",
        )
        .groupBy("uf", "programa")
        .agg(
            F.sum("registros").alias("registros"),
            F.hll_union_agg("esboco").alias("esboco"),
        )
        .cube("uf", "programa")
        .agg(
            F.grouping_id().cast("int").alias("nivel"),
            F.sum("registros").alias("registros"),
            F.hll_sketch_estimate(F.hll_union_agg("esboco")).alias("pessoas"),
        )
        .select("nivel", "uf", "programa", "registros", "pessoas")
    )


def run_approx_people_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct people each state and programme serves."""
    tables = read_tables(spark, data_dir, "beneficiarios", "projetos", "municipios")
    return approx_people_served(*tables)

"""The programme's four indicators: delivery (A), investment (B), coverage (C) and risk (D).

They are computed from cleaned projects. Unlike the management reports, they drop null group keys,
treat null sums as 0 and leave percentages unrounded.

Indicators A to C all start from per-municipality aggregates. Each computes its own, unless `totals`
is set to the result of `compute_shared_totals` for the same projects and municipalities.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import (
    sum_money,
    zero_if_null,
    percent,
    safe_divide,
    total,
)
from casario.operators.cleaning import clean_projects, parse_dates
from casario.operators.columns import with_column_drop_nulls
from casario.operators.joins import union_by_name
from casario.operators.rating import is_active, rate_cleaned_projects
from casario.sources.tables import read_tables
from casario.vocabulary import COMPLETED, EXTRACT_DATE, IN_PROGRESS

TOP_MUNICIPALITIES = 10

CONCENTRATION_LABEL = "Percentual do valor total concentrado nos {count} municípios com maior investimento"

# The indicator tables that make up the consolidated report, with their section titles.
REPORT_SECTIONS = {
    "indicador_a_eficiencia_uf": "Indicador A",
    "indicador_b_top10_municipios": "Indicador B - Top 10 Municípios",
    "indicador_b_modalidade": "Indicador B - Modalidade",
    "indicador_c_deficit_vs_entregas": "Indicador C",
    "indicador_d_risco_projetos": "Indicador D",
}

_DELIVERY_AGGREGATES = ("concluidos", "em_execucao", "dias", "com_datas")


def compute_shared_totals(projects: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Pre-aggregate for indicators A to C in one pass, per municipality row and income band."""
    metrics = (*_DELIVERY_AGGREGATES, "valor", "entregues")
    return _join_locations(
        _aggregate_by_municipality(projects, metrics, by=["modalidade"]), municipalities
    )


def delivery_efficiency(
    projects: DataFrame, municipalities: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute completed and in-progress counts, mean duration and completion rate per state."""
    if totals is None:
        totals = _join_locations(
            _aggregate_by_municipality(projects, _DELIVERY_AGGREGATES), municipalities
        )
    completed = F.sum("concluidos")
    in_progress = F.sum("em_execucao")
    return (
        totals.where(F.isnotnull("uf"))
        .groupBy("uf")
        .agg(
            completed.alias("total_projetos_concluidos"),
            in_progress.alias("total_projetos_execucao"),
            safe_divide(F.sum("dias"), F.sum("com_datas")).alias("media_dias_execucao"),
            percent(completed, completed + in_progress).alias("taxa_conclusao"),
        )
    )


def run_delivery_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator A: project completion counts, rate and mean duration per state."""
    return delivery_efficiency(*_read_inputs(spark, data_dir))


def top_municipalities(
    projects: DataFrame,
    municipalities: DataFrame,
    count: int = TOP_MUNICIPALITIES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top municipalities by contract value, merging same-named ones within a state."""
    return (
        _sum_value_by_location(projects, municipalities, totals)
        .dropna(subset=["nome_municipio", "uf"])
        .orderBy(F.desc("valor_total"), "nome_municipio", "uf")
        .limit(count)
    )


def run_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator B: the top ten municipalities by investment."""
    return top_municipalities(*_read_inputs(spark, data_dir))


def investment_concentration(
    projects: DataFrame,
    municipalities: DataFrame,
    count: int = TOP_MUNICIPALITIES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the top municipalities' share of total contract value.

    The total includes projects with no matching municipality.
    """
    # Both totals come from the same unfiltered aggregate, so Spark computes it only once.
    has_location = F.isnotnull("nome_municipio") & F.isnotnull("uf")
    location_totals = _sum_value_by_location(projects, municipalities, totals)
    candidates = location_totals.select(
        F.when(has_location, F.col("valor_total")).alias("valor_lider")
    )
    return union_by_name(
        [location_totals, candidates.orderBy(F.desc("valor_lider")).limit(count)]
    ).select(
        F.lit(CONCENTRATION_LABEL.format(count=count)).alias("descricao"),
        zero_if_null(percent(F.sum("valor_lider"), F.sum("valor_total"))).alias(
            "valor"
        ),
    )


def run_investment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator B: the top ten municipalities' share of total investment."""
    return investment_concentration(*_read_inputs(spark, data_dir))


def investment_by_modality(
    projects: DataFrame, municipalities: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute contract value per target income band and its share of the grand total.

    The grand total matches `investment_concentration`: it includes projects with a null band, and
    counts a project once per matching municipality row.
    """
    if totals is None:
        contract_values = _aggregate_by_municipality(
            projects, ["valor"], by=["modalidade"]
        )
        totals = contract_values.join(
            municipalities.select("id_municipio"), "id_municipio", "left"
        )
    band_totals = totals.groupBy("modalidade").agg(
        sum_money("valor").alias("valor_total")
    )
    grand_total = band_totals.select(F.sum("valor_total")).scalar()
    # A plain filter would be pushed down to the scan, forcing a second scan for the grand total.
    non_null_bands = with_column_drop_nulls(
        band_totals, "modalidade", F.col("modalidade")
    )
    return non_null_bands.withColumn(
        "percentual", zero_if_null(percent("valor_total", grand_total))
    )


def run_investment_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator B: the breakdown of investment by target income band."""
    return investment_by_modality(*_read_inputs(spark, data_dir))


def deficit_coverage(
    projects: DataFrame, municipalities: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compare delivered units to the housing deficit of every state, with or without projects."""
    deficits = municipalities.select("id_municipio", "uf", "deficit_habitacional")
    if totals is None:
        # The right side is unique on the join key, so the join cannot duplicate deficit rows.
        combined = deficits.join(
            _aggregate_by_municipality(projects, ["entregues"]), "id_municipio", "left"
        )
    else:
        # Union instead of joining: the totals have one row per band and already include uf.
        combined = union_by_name([deficits, totals.select("uf", "entregues")])
    return (
        combined.dropna(subset="uf")
        .groupBy("uf")
        .agg(
            total("entregues").alias("unidades_entregues"),
            total("deficit_habitacional").alias("deficit_habitacional"),
        )
        .withColumn(
            "percentual_cobertura",
            percent("unidades_entregues", "deficit_habitacional"),
        )
    )


def run_deficit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator C: the share of each state's housing deficit covered by delivered units."""
    return deficit_coverage(*_read_inputs(spark, data_dir))


def project_risk(
    projects: DataFrame, municipalities: DataFrame, today: date
) -> DataFrame:
    """Classify active projects by risk, including those with no matching municipality."""
    return (
        rate_cleaned_projects(parse_dates(projects.where(is_active())), today)
        .drop("nome_municipio", "uf")
        .join(_select_locations(municipalities), "id_municipio", "left")
        .select(
            "id_projeto",
            "nome_projeto",
            "nome_municipio",
            "uf",
            "programa",
            "modalidade",
            "situacao",
            "valor_total",
            "valor_repassado",
            "percentual_repasse",
            "dt_conclusao_prevista",
            "atrasado",
            "risco",
        )
    )


def run_project_risk(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Compute indicator D: the risk class of active projects, based on delay, funding and size."""
    return project_risk(*_read_inputs(spark, data_dir), today)


def build_indicator_tables(
    projects: DataFrame,
    municipalities: DataFrame,
    today: date,
    totals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the six indicator tables, keyed by published table name."""
    inputs = (projects, municipalities)
    return {
        "indicador_a_eficiencia_uf": delivery_efficiency(*inputs, totals=totals),
        "indicador_b_top10_municipios": top_municipalities(*inputs, totals=totals),
        "indicador_b_modalidade": investment_by_modality(*inputs, totals=totals),
        "indicador_b_resumo": investment_concentration(*inputs, totals=totals),
        "indicador_c_deficit_vs_entregas": deficit_coverage(*inputs, totals=totals),
        "indicador_d_risco_projetos": project_risk(*inputs, today),
    }


def consolidated_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the report tables from `build_indicator_tables`, with the section title in `secao`."""
    return union_by_name(
        tables[name].withColumn("secao", F.lit(title))
        for name, title in REPORT_SECTIONS.items()
    )


def run_consolidated_report(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Build the consolidated indicator report from the raw tables without writing any output."""
    return consolidated_report(
        build_indicator_tables(*_read_inputs(spark, data_dir), today)
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    projects, municipalities = read_tables(spark, data_dir, "projetos", "municipios")
    return clean_projects(projects), municipalities


def _select_locations(municipalities: DataFrame) -> DataFrame:
    return municipalities.select("id_municipio", "nome_municipio", "uf")


def _join_locations(totals: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Left join municipality name and state; duplicate municipality ids fan out the totals."""
    return totals.join(_select_locations(municipalities), "id_municipio", "left")


def _aggregate_by_municipality(
    projects: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the given project metrics by municipality and any additional `by` columns."""
    is_completed = F.col("situacao") == COMPLETED
    duration_days = F.when(is_completed, F.datediff("dt_conclusao_real", "dt_inicio"))
    agg_exprs = {
        "concluidos": F.count_if(is_completed),
        "em_execucao": F.count_if(F.col("situacao") == IN_PROGRESS),
        "dias": F.sum(duration_days),
        "com_datas": F.count(duration_days),
        "valor": F.sum("valor_total"),
        "entregues": F.sum("unidades_entregues"),
    }
    return projects.groupBy("id_municipio", *by).agg(
        *(agg_exprs[name].alias(name) for name in metrics)
    )


def _sum_value_by_location(
    projects: DataFrame, municipalities: DataFrame, totals: DataFrame | None
) -> DataFrame:
    """Sum contract value by municipality name and state; unmatched projects get null keys."""
    if totals is None:
        totals = _join_locations(
            _aggregate_by_municipality(projects, ["valor"]), municipalities
        )
    return totals.groupBy("nome_municipio", "uf").agg(
        sum_money("valor").alias("valor_total")
    )

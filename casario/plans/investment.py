"""Investment analyses: coverage by municipality, subtotals, inequality and unit cost outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.functions.numbers import (
    sum_money,
    zero_if_null,
    percent,
    safe_divide,
    total,
)
from casario.operators.cleaning import cap_transfers, parse_dates
from casario.operators.columns import with_column_drop_nulls
from casario.operators.joins import null_safe_join
from casario.operators.keys import known_municipalities, join_municipalities
from casario.operators.quantiles import exact_quantiles
from casario.schema import MONEY
from casario.sources.storage import materialize
from casario.sources.tables import read_table, read_tables

# A cost is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
OUTLIER_IQR_MULTIPLIER = Fraction(3, 2)


def compute_municipality_coverage(
    projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute deficit coverage per known municipality, ranked in its state by remaining deficit."""
    project_totals = projects.groupBy("id_municipio").agg(
        F.count("*").alias("projetos"),
        F.sum("unidades_entregues").alias("unidades_entregues"),
        sum_money("valor_total").alias("valor_total"),
    )
    deficit = F.col("deficit_habitacional")
    delivered = zero_if_null("unidades_entregues")
    remaining_deficit = F.when(deficit < delivered, 0).otherwise(deficit - delivered)
    # Window partitions stay small: one row per municipality, regardless of project count.
    rank_window = Window.partitionBy("uf").orderBy(remaining_deficit.desc())
    is_rankable = F.isnotnull("uf") & deficit.isNotNull()
    return (
        known_municipalities(municipalities, "uf", "populacao", "deficit_habitacional")
        .join(project_totals, "id_municipio", "left")
        .select(
            "id_municipio",
            "uf",
            deficit,
            zero_if_null("projetos").alias("projetos"),
            delivered.alias("unidades_entregues"),
            zero_if_null("valor_total").alias("valor_total"),
            percent(delivered, deficit).alias("percentual_cobertura"),
            safe_divide(zero_if_null("valor_total"), "populacao").alias(
                "valor_por_habitante"
            ),
            remaining_deficit.alias("deficit_restante"),
            F.when(is_rankable, F.rank().over(rank_window)).alias("posicao"),
        )
    )


def run_municipality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the municipalities of each state by remaining housing deficit."""
    return compute_municipality_coverage(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )


def build_investment_cube(projects: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Build a cube of totals and subtotals over state, programme and income band.

    `nivel` is the grouping id: a bitmask with 4, 2 and 1 set when state, programme and band are
    rolled up, respectively. It distinguishes a subtotal from a group whose key is null.
    """
    agg_exprs = (
        total("unidades_entregues").alias("unidades_entregues"),
        sum_money("valor_total").alias("valor_total"),
        sum_money("valor_repassado").alias("valor_repassado"),
    )
    # Pre-aggregate the projects, since the cube expands each input row into eight.
    pre_aggregated = (
        cap_transfers(projects)
        .groupBy("id_municipio", "programa", "modalidade")
        .agg(F.count("*").alias("projetos"), *agg_exprs)
    )
    cube = (
        join_municipalities(pre_aggregated, municipalities, "uf")
        .cube("uf", "programa", "modalidade")
        .agg(
            F.grouping_id().cast("int").alias("nivel"),
            F.sum("projetos").alias("projetos"),
            F.count_distinct("id_municipio").alias("municipios"),
            *agg_exprs,
        )
    )
    return cube.select("nivel", *cube.drop("nivel").columns)


def run_investment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projects, units and amounts by every combination of state, programme and band."""
    return build_investment_cube(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )


def compute_municipal_investment(
    projects: DataFrame, municipalities: DataFrame, *columns: str
) -> DataFrame:
    """Sum positive contract values per known municipality as `investimento`, defaulting to 0."""
    investment_totals = (
        projects.where(F.col("valor_total") > 0)
        .groupBy("id_municipio")
        .agg(sum_money("valor_total").alias("investimento"))
    )
    return (
        known_municipalities(municipalities, *columns)
        .join(investment_totals, "id_municipio", "left")
        .withColumn("investimento", zero_if_null("investimento"))
    )


def compute_investment_inequality(
    projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute the Gini index of municipal investment per state.

    Also returns the minimum number of municipalities that account for half of the state's total.
    """
    amount = F.col("investimento")
    rank = F.col("ordem")
    count = F.count("*")
    # Window partitions stay small: one row per municipality, regardless of project count.
    cumulative_window = (
        Window.partitionBy("uf")
        .orderBy(amount.desc(), "id_municipio")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    state_total = sum_money(amount)
    # The k-th largest of n amounts is above n - k others and below k - 1, which gives the sum of
    # all pairwise differences without a self-join.
    pairwise_diff_sum = (count + 1) * state_total - 2 * F.sum(rank * amount)
    reaches_half = F.col("acumulado") >= F.col("total_uf") - F.col("acumulado")
    return (
        compute_municipal_investment(projects, municipalities, "uf")
        .dropna(subset="uf")
        .withColumns(
            {
                "ordem": F.row_number().over(cumulative_window),
                "acumulado": F.sum(amount).over(cumulative_window),
                "total_uf": F.sum(amount).over(Window.partitionBy("uf")),
            }
        )
        .groupBy("uf")
        .agg(
            count.alias("municipios"),
            state_total.alias("valor_total"),
            safe_divide(pairwise_diff_sum, count * state_total).alias("gini"),
            F.when(state_total > 0, F.count_if(~reaches_half) + 1).alias(
                "municipios_metade"
            ),
        )
    )


def run_investment_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure investment inequality across the municipalities of each state."""
    return compute_investment_inequality(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )


def filter_projects_with_cost(projects: DataFrame) -> DataFrame:
    """Keep projects with positive value and planned units and a start year, added as `ano`."""
    valid_projects = projects.where(
        (F.col("valor_total") > 0) & (F.col("unidades_previstas") > 0)
    )
    return with_column_drop_nulls(
        parse_dates(valid_projects), "ano", F.year("dt_inicio")
    )


def find_unit_cost_outliers(projects: DataFrame) -> DataFrame:
    """Find projects whose unit cost is outside the IQR fences of their peer group.

    A peer group shares the same income band, housing type and start year.
    """
    group_keys = ["modalidade", "tipologia", "ano"]
    unit_cost = F.round(F.try_divide("valor_total", "unidades_previstas"), 2).cast(
        MONEY
    )
    costs = filter_projects_with_cost(projects).select(
        "id_projeto", *group_keys, unit_cost.alias("custo_unitario")
    )
    quartiles = exact_quantiles(
        costs,
        group_keys,
        "custo_unitario",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    cost = F.col("custo_unitario")
    q1 = F.col("q1")
    q3 = F.col("q3")
    distance_outside_iqr = F.greatest(cost - q3, q1 - cost)
    return (
        null_safe_join(costs, materialize(quartiles.drop("n")), group_keys)
        .where(
            distance_outside_iqr * OUTLIER_IQR_MULTIPLIER.denominator
            > (q3 - q1) * OUTLIER_IQR_MULTIPLIER.numerator
        )
        .withColumn("lado", F.when(cost > q3, "acima").otherwise("abaixo"))
    )


def run_unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with an unusually high or low unit cost relative to comparable projects."""
    return find_unit_cost_outliers(read_table(spark, data_dir, "projetos"))

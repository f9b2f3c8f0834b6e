"""Regress cost per housing unit on municipal HDI, project size and start year."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import safe_divide
from casario.operators.keys import join_municipalities
from casario.plans.investment import filter_projects_with_cost
from casario.sources.tables import read_tables

MIN_PROJECTS = 30
BASE_YEAR = 2016

# Below these tolerances, the predictors' correlation determinant and the range of log cost are
# floating-point noise: the predictors are collinear, or the cost is constant.
COLLINEARITY_TOLERANCE = 1e-12
ZERO_VARIANCE_TOLERANCE = 1e-13

_PREDICTORS = ("idhm", "unidades", "ano")
_TARGET = "custo"


def fit_unit_cost_regression(
    projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of log unit cost for each target income band.

    The predictors are HDI, the log of planned units and the years since `BASE_YEAR`. The fits are
    derived from covariances computed for all bands in a single aggregation. Coefficients are null
    when there is no unique solution.
    """
    observations = (
        join_municipalities(filter_projects_with_cost(projects), municipalities, "idhm")
        .where(F.isnotnull("modalidade") & F.col("idhm").between(0, 1))
        .select(
            "modalidade",
            "idhm",
            F.log("unidades_previstas").alias("unidades"),
            (F.col("ano") - BASE_YEAR).cast("double").alias("ano"),
            F.log(safe_divide("valor_total", "unidades_previstas")).alias(_TARGET),
        )
    )
    variables = sorted([*_PREDICTORS, _TARGET])
    pairs = combinations_with_replacement(variables, 2)
    moments = observations.groupBy("modalidade").agg(
        F.count("*").alias("projetos"),
        F.least(*(F.max(name) - F.min(name) for name in variables)).alias(
            "menor_amplitude"
        ),
        *(F.avg(name).alias(name) for name in variables),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    return _solve_normal_equations(moments.where(F.col("projetos") >= MIN_PROJECTS))


def run_unit_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unit cost regression for each income band."""
    return fit_unit_cost_regression(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve each band's normal equations for the centred variables using Cramer's rule."""

    def covariance_determinant(columns: list[str]) -> Column:
        return _determinant(
            [[_covariance(row, name) for name in columns] for row in _PREDICTORS]
        )

    variance_product = math.prod(_covariance(name, name) for name in _PREDICTORS)
    determinant = F.col("determinante")
    is_solvable = (F.col("menor_amplitude") > ZERO_VARIANCE_TOLERANCE) & (
        determinant > COLLINEARITY_TOLERANCE * variance_product
    )

    def solve_coefficient(name: str) -> Column:
        substituted = [
            _TARGET if predictor == name else predictor for predictor in _PREDICTORS
        ]
        return F.when(is_solvable, covariance_determinant(substituted) / determinant)

    coefficients = {f"coef_{name}": solve_coefficient(name) for name in _PREDICTORS}
    mean_contribution = sum(F.col(f"coef_{name}") * F.col(name) for name in _PREDICTORS)
    explained_variance = sum(
        F.col(f"coef_{name}") * _covariance(name, _TARGET) for name in _PREDICTORS
    )
    return (
        moments.withColumn("determinante", covariance_determinant(list(_PREDICTORS)))
        .withColumns(coefficients)
        .select(
            "modalidade",
            "projetos",
            (F.col(_TARGET) - mean_contribution).alias("intercepto"),
            *coefficients,
            safe_divide(explained_variance, _covariance(_TARGET, _TARGET)).alias("r2"),
        )
    )


def _covariance(first: str, second: str) -> Column:
    return F.col("_".join(sorted([first, second])))


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

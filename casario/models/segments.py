"""Cluster municipalities into peer groups for like-for-like comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.numbers import safe_divide
from casario.models.features import Scaling, predict, assemble_features
from casario.plans.investment import compute_municipal_investment
from casario.sources.storage import materialize
from casario.sources.tables import read_tables

NUM_SEGMENTS = 5

_FEATURES = ["log_populacao", "idhm", "deficit_por_habitante", "log_investimento"]


def build_municipality_features(
    projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Build population, HDI, housing deficit and investment features for known municipalities.

    Only municipalities that have all four features are included.
    """
    return (
        compute_municipal_investment(
            projects, municipalities, "populacao", "idhm", "deficit_habitacional"
        )
        .where((F.col("populacao") > 0) & F.col("idhm").between(0, 1))
        .where(F.isnotnull("deficit_habitacional"))
        .select(
            "id_municipio",
            F.log("populacao").alias("log_populacao"),
            "idhm",
            safe_divide("deficit_habitacional", "populacao").alias(
                "deficit_por_habitante"
            ),
            F.log1p(safe_divide("investimento", "populacao")).alias("log_investimento"),
        )
    )


def segment_municipalities(
    features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each municipality's k-means segment, standardizing features to weight them equally."""
    scaling = Scaling.fit(features, _FEATURES)
    if not scaling.moments:
        return features.withColumn("segmento", F.lit(0))
    assembled = assemble_features(features, scaling, labels=[], clip=None)
    # Use one initialization step per segment so even an isolated point can become a centroid.
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=100,
        tol=5e-3,
        seed=0,
        predictionCol="segmento",
    )
    return predict(kmeans.fit(assembled), assembled).drop("features")


def run_municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five groups by population, HDI, housing deficit and investment."""
    features = build_municipality_features(
        *read_tables(spark, data_dir, "projetos", "municipios")
    )
    return segment_municipalities(materialize(features))

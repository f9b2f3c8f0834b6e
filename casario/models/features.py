"""Assemble feature vectors without dropping rows that have missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.functions.numbers import clamp, zero_if_null

# Categories are hashed, so misspelt and unseen values need no vocabulary and add no dimensions.
NUM_HASH_FEATURES = 512

# Values beyond this many standard deviations are usually data entry errors.
OUTLIER_CLIP = 4.0


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each non-constant numeric column."""

    columns: Sequence[str]
    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the column statistics in a single pass, ignoring nulls."""
        aggregations = (
            F.when(
                F.min(name) < F.max(name), F.struct(F.avg(name), F.stddev_pop(name))
            ).alias(name)
            for name in columns
        )
        column_stats = df.agg(*aggregations).first().asDict()
        return cls(
            columns,
            {name: tuple(stats) for name, stats in column_stats.items() if stats},
        )

    def scaled(self, name: str) -> Column:
        """Return the column's z-score, or 0 for null values and constant columns."""
        if name not in self.moments:
            return F.lit(0.0)
        mean, stddev = self.moments[name]
        return zero_if_null((F.col(name) - mean) / stddev)


def assemble_features(
    df: DataFrame,
    scaling: Scaling,
    labels: Sequence[str],
    clip: float | None = OUTLIER_CLIP,
) -> DataFrame:
    """Add the `features` vector: z-scores clipped to +/-`clip`, then the hashed `labels` columns."""
    scaled_cols = {f"_{name}": scaling.scaled(name) for name in scaling.columns}
    if clip:
        scaled_cols = {
            name: clamp(value, -clip, clip) for name, value in scaled_cols.items()
        }
    prepared = df.withColumns(scaled_cols)
    input_cols = list(scaled_cols)
    if labels:
        hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=labels,
            categoricalCols=labels,
            outputCol="_labels",
        )
        prepared = hasher.transform(prepared)
        input_cols = [*input_cols, "_labels"]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(prepared)
        .drop(*input_cols)
    )


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Apply a newly fitted model to a DataFrame with a `features` column."""
    # Clear the training summary so it is not sent to executors with the model. It references the
    # session, which Spark 4.1 cannot serialise once any of its jobs has used an Observation.
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model.transform(df)


def valid_hdi_or_null(idhm: Column) -> Column:
    """Return the municipal Human Development Index if it is between 0 and 1, otherwise null."""
    return F.when(idhm.between(0, 1), idhm)

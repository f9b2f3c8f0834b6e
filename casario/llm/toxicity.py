"""Score document toxicity with a subword classifier trained on a bounded labelled sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casario.llm.arrays import map_slices
from casario.llm.corpus import pack_row, sanitize_text, expand_struct
from casario.llm.subwords import SubwordClassifier, TrainingConfig, fit_classifier
from casario.sources.storage import materialize

TOXICITY_THRESHOLD = 0.5


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    bytes_per_class: int = 24 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the documents whose `toxic` value in `labels` is 0 or 1.

    Texts are deduplicated and sampled by hash, collecting at most `rows_per_class` whole texts and
    `bytes_per_class` bytes per class. Null, conflicting and unmatched labels are ignored. Classes
    are weighted by the square root of their label counts to offset class imbalance. If either
    class is missing, nothing is predicted toxic.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col("toxic").cast("long"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("highest"))
        .where(F.col("toxic") == F.col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())

    def limit_per_class(df: DataFrame, *order_by: str) -> DataFrame:
        non_toxic, toxic = (
            df.where(F.col("toxic") == label).orderBy(*order_by).limit(rows_per_class)
            for label in (0, 1)
        )
        return non_toxic.union(toxic)

    sampled_labels = limit_per_class(
        valid_labels.withColumn("draw", F.xxhash64("doc_id")), "draw", "doc_id"
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("toxic", "draw").orderBy("bytes")
    )
    texts = materialize(
        documents.select("doc_id", sanitize_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns({"draw": F.xxhash64("text"), "bytes": F.octet_length("text")})
        .where(F.col("bytes") <= bytes_per_class)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") == 1)
    )
    # One doc_id can match many texts, so apply the limits again at the text level.
    sample_keys = (
        limit_per_class(texts.select("toxic", "draw", "bytes"), "draw")
        .withColumn(
            "through", F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
        )
        .where(F.col("through") <= bytes_per_class)
    )
    sample = texts.join(F.broadcast(sample_keys), ["toxic", "draw"], "left_semi")
    sample = sample.select("draw", "toxic", "text").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    class_weights = np.sqrt([class_counts.get(0, 0), class_counts.get(1, 0)])
    return fit_classifier(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        class_weights,
        config,
    )


def score_toxicity(
    documents: DataFrame,
    model: SubwordClassifier,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 at or above the threshold, otherwise 0).

    The score depends only on the row's full text, so ids and duplicate rows do not affect it.
    Null and empty texts get the model's prior. No shuffle is required, and empty input produces
    no rows.
    """

    @F.arrow_udf("score double, predicted int")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = model.rows_by_bucket()

        def score_slice(texts: pa.Array) -> pa.Array:
            scores = model.score(texts, lookup)
            predicted = (scores >= threshold).astype(np.int32)
            return pa.StructArray.from_arrays(
                [scores, predicted], ["score", "predicted"]
            )

        for texts in batches:
            yield map_slices(score_slice, texts)

    return expand_struct(documents, score(sanitize_text()))


def drop_toxic(
    documents: DataFrame,
    model: SubwordClassifier,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Filter out documents predicted toxic, leaving all input columns unchanged."""
    scored = score_toxicity(documents.select(pack_row(), "text"), model, threshold)
    return scored.where(F.col("predicted") == 0).select("row.*")

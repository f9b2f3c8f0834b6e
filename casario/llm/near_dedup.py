"""Cluster near-duplicate documents using weighted MinHash and locality-sensitive hashing (LSH).

Each text is converted to a weighted bag of word shingles and a DartMinHash signature, and LSH
banding assigns similar texts to shared buckets. Identical bags are deduplicated first. The `links`
module then verifies candidate pairs within each bucket by exact similarity, and the connected
components of the resulting graph are the duplicate clusters.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.llm.arrays import map_slices, splitmix64
from casario.llm.corpus import document_key, select_documents, sanitize_text
from casario.llm.darts import compute_signatures
from casario.llm.links import BLOCK_WEIGHT, find_connected_components
from casario.llm.shingles import JaccardSimilarity
from casario.llm.skew import join_salted
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

# Use the longest band that still achieves this per-band recall for pairs at the threshold.
_BAND_RECALL = 0.25
_MAX_BAND_LENGTH = 8

# DartMinHash generates about a thousand darts per text, however short the text is.
_MAX_TEXTS_PER_BATCH = 256

_BAG_KEY_COLUMNS = ["bag_hash", "signature_hash"]


@dataclass(frozen=True)
class NearDedup:
    """Cluster documents that are transitively connected by text similarity.

    Every edge is verified by exact similarity, so a match is missed only when two similar texts
    share no LSH bucket. Null, empty and blank texts form one cluster. A text shorter than a shingle
    matches only texts with the same words. Exactly one row per cluster is kept, the one with the
    smallest id (nulls last), even if rows are duplicated or share an id. Empty input returns no rows.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    miss_rate: float = 1e-4
    """Probability that a pair exactly at the threshold shares no bucket. Drops quickly above it."""
    block_weight: int = BLOCK_WEIGHT
    """Roughly half the number of shingles a task compares at once. Does not affect the result."""

    def mark(self, documents_df: DataFrame) -> DataFrame:
        """Return doc_id, class_id (the retained document's id), class_size and kept for each document."""
        return self._decide(documents_df).drop("key")

    def drop_copies(self, documents_df: DataFrame) -> DataFrame:
        """Deduplicate to one document per cluster, preserving all columns."""
        kept_keys_df = self._decide(documents_df).where("kept").select("key")
        return select_documents(documents_df, kept_keys_df).select("row.*")

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and the number of hash values per band."""
        threshold = min(self.similarity.threshold, 0.999)
        band_length = min(
            max(int(math.log(_BAND_RECALL, threshold)), 1), _MAX_BAND_LENGTH
        )
        return (
            math.ceil(math.log(self.miss_rate, 1 - threshold**band_length)),
            band_length,
        )

    def _decide(self, documents_df: DataFrame) -> DataFrame:
        # Row ids distinguish duplicate rows. Materialize them so they survive executor loss.
        sketches_df = materialize(
            documents_df.select(
                document_key(), self._sketch(sanitize_text()).alias("sketch")
            ).select("key", "sketch.*", F.monotonically_increasing_id().alias("node"))
        )
        sort_key = F.struct(F.isnull("key.doc_id"), "key", "node")
        bags_df = materialize(
            sketches_df.groupBy(*_BAG_KEY_COLUMNS).agg(
                F.min(sort_key).alias("first"),
                F.count("*").alias("size"),
                *(F.first(name).alias(name) for name in ("weight", "buckets")),
            )
        )
        clusters_df = materialize(
            _find_duplicate_clusters(bags_df, self._components(documents_df, bags_df))
        )
        representative = F.coalesce("first", sort_key)
        return join_salted(
            sketches_df, clusters_df, _BAG_KEY_COLUMNS, ["node"], "left"
        ).select(
            "key",
            "key.doc_id",
            representative.key.doc_id.alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (representative.node == F.col("node")).alias("kept"),
        )

    def _components(self, documents_df: DataFrame, bags_df: DataFrame) -> DataFrame:
        """Return the `component` of each `node` with an edge. A bag's node id comes from its first row."""
        entries_df = bags_df.select(
            "first.node", "weight", F.explode("buckets").alias("bucket")
        )
        shared_buckets_df = (
            entries_df.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .where(F.col("size") > 1)
        )
        members_df = materialize(
            join_salted(
                entries_df, materialize(shared_buckets_df), ["bucket"], ["node"]
            )
        )
        candidates_df = bags_df.select("first.node", "first.key").join(
            members_df, "node", "left_semi"
        )
        texts_df = select_documents(
            documents_df.select("doc_id", "text"), candidates_df
        )
        texts_df = materialize(texts_df.select("node", sanitize_text("row.text")))
        return find_connected_components(
            members_df, texts_df, self.similarity, self.block_weight
        )

    def _sketch(self, text: Column) -> Column:
        similarity, (num_bands, band_length) = self.similarity, self.banding()

        def sketch_texts(texts: pa.Array) -> pa.Array:
            bags = similarity.bags(texts)
            buckets = (
                splitmix64(compute_signatures(bags, num_bands * band_length))
                .reshape(-1, num_bands, band_length)
                .sum(axis=2)
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
            columns = [
                bags.fingerprints().view(np.int64),
                buckets.sum(axis=1).view(np.int64),
                bags.totals(),
                pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64)),
            ]
            return pa.StructArray.from_arrays(
                columns, [*_BAG_KEY_COLUMNS, "weight", "buckets"]
            )

        def sketch_slice(texts: pa.Array) -> pa.Array:
            starts = range(0, len(texts), _MAX_TEXTS_PER_BATCH)
            batches = (texts.slice(start, _MAX_TEXTS_PER_BATCH) for start in starts)
            return pa.concat_arrays([sketch_texts(batch) for batch in batches])

        @F.arrow_udf(
            "bag_hash long, signature_hash long, weight double, buckets array<long>"
        )
        def sketch_udf(texts: pa.Array) -> pa.Array:
            return map_slices(sketch_slice, texts)

        return sketch_udf(text)


def _find_duplicate_clusters(bags_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the bags in multi-row clusters, each with its cluster's `first` row and `class_size`."""
    labelled_df = materialize(
        bags_df.select(*_BAG_KEY_COLUMNS, "first", "size", "first.node")
        .join(components_df, "node", "left")
        .where(F.isnotnull("component") | (F.col("size") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("class_size")
    )
    return skew_safe_join(
        labelled_df.drop("first", "node"), clusters_df, "component", "inner"
    ).drop("component")

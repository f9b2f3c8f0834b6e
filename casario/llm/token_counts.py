"""Count tokens per document without materializing token ids.

The first pass collects the corpus's distinct pre-tokens and encodes each once to get its piece
count. The second pass joins these counts to each document's pre-token frequencies and sums the
products. The most frequent pre-tokens would be the hot keys of that join and most of its rows, so
they are joined map-side from a fixed-size broadcast; only rare pre-tokens are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casario.llm.arrays import Tokens, iter_slices, to_numpy
from casario.llm.corpus import KEY_TYPE, document_key, sanitize_text
from casario.llm.tokenizer import load_tokenizer, read_tokenizer_definition
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

# Maximum length of a broadcast pre-token. With `common_pre_tokens`, it bounds the broadcast size.
MAX_COMMON_BYTES = 64


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    common_pre_tokens: int = 400_000,
) -> DataFrame:
    """Return one row per document with doc_id, n_bytes (UTF-8 text length) and n_tokens.

    Special tokens in the text count as one token each, and none are added. Null and empty texts
    have zero bytes and tokens. Duplicate rows and rows with a null or duplicate id each get the
    count of their own text. Other columns are ignored, and empty input produces no rows.
    `common_pre_tokens` sets the broadcast size and does not affect the result.
    """
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(read_tokenizer_definition(tokenizer_path))
    texts = documents.select(document_key(), sanitize_text())
    vocabulary = materialize(_count_pre_tokens(texts.select("text"), definition))
    common_vocabulary = sc.broadcast(
        _most_frequent_pre_tokens(vocabulary, common_pre_tokens)
    )

    partial_counts = materialize(
        _sum_frequent_tokens(texts, definition, common_vocabulary)
    )
    # Duplicate rows repeat the same rare pre-tokens, so divide the sum by the number of rows.
    rare_counts = (
        skew_safe_join(
            partial_counts.select("key", F.posexplode("rare")).select(
                "key", "pos", "col.*"
            ),
            vocabulary.select("pre_token", "pieces"),
            "pre_token",
            "inner",
        )
        .groupBy("key")
        .agg(
            F.expr("sum(frequency * pieces) div count_if(pos = 0)").alias("rare_tokens")
        )
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return skew_safe_join(partial_counts.drop("rare"), rare_counts, "key").select(
        "key.doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_tokens(texts: DataFrame, definition: Broadcast) -> DataFrame:
    """Return each distinct pre-token with its occurrence count and piece count."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens in _pre_tokenize_batches(batches, definition):
            yield pa.record_batch(
                {"pre_token": tokens.vocabulary, "seen": np.bincount(tokens.ids)}
            )

    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for pre_tokens in batches:
            tokenizer = tokenizer or load_tokenizer(definition.value)
            yield tokenizer.count(pre_tokens)

    return (
        texts.mapInArrow(count_occurrences, "pre_token string, seen long")
        .groupBy("pre_token")
        .agg(F.sum("seen").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short pre-tokens, with their piece counts.

    The cutoff comes from a frequency histogram, so no task has to sort the vocabulary.
    """
    candidates = vocabulary.where(F.octet_length("pre_token") <= MAX_COMMON_BYTES)
    frequency_bin = F.floor(8 * F.log2("occurrences"))
    cutoff_bin = -1
    for row in sorted(
        candidates.groupBy(frequency_bin.alias("grade")).count().collect(), reverse=True
    ):
        limit -= row["count"]
        if limit < 0:
            cutoff_bin = row["grade"]
            break
    return (
        candidates.where(frequency_bin > cutoff_bin)
        .select("pre_token", "pieces")
        .toArrow()
    )


def _sum_frequent_tokens(
    texts: DataFrame, definition: Broadcast, common_vocabulary: Broadcast
) -> DataFrame:
    """Per document, sum the token counts of common pre-tokens and list rare ones with frequencies."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None
        for batch, tokens in _pre_tokenize_batches(batches, definition):
            lookup = lookup or dict(
                zip(
                    *(
                        to_numpy(column).tolist()
                        for column in common_vocabulary.value.columns
                    )
                )
            )
            row_indices, ids, frequencies = tokens.frequencies()
            piece_counts = np.array(
                [lookup.get(pre_token, -1) for pre_token in to_numpy(tokens.vocabulary)]
            )[ids]
            is_rare = piece_counts < 0
            common_counts = np.bincount(
                row_indices,
                np.where(is_rare, 0, frequencies * piece_counts),
                len(batch),
            )
            rare_entries = pa.StructArray.from_arrays(
                [tokens.vocabulary.take(ids[is_rare]), pa.array(frequencies[is_rare])],
                ["pre_token", "frequency"],
            )
            offsets = np.searchsorted(row_indices[is_rare], np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": common_counts.astype(np.int64),
                    "rare": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), rare_entries
                    ),
                }
            )

    return texts.mapInArrow(
        sum_batches,
        f"key {KEY_TYPE}, n_bytes long, common_tokens long,"
        " rare array<struct<pre_token: string, frequency: long>>",
    )


def _pre_tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or load_tokenizer(definition.value)
        for rows in iter_slices(batch["text"]):
            yield batch[rows], tokenizer.split(batch["text"][rows])

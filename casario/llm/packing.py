"""Bin-pack tokenized documents into sequences with a fixed maximum length.

Spark computes a histogram of chunk lengths, which the `patterns` module uses to plan which lengths
share a sequence. Each chunk is then assigned a slot based on its rank among chunks of that length.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casario.llm.arrays import (
    expand_run_lengths,
    lengths_to_offsets,
    release_memory,
    iter_slices,
    to_numpy,
)
from casario.llm.corpus import unpack_row, pack_row, sanitize_text
from casario.llm.patterns import PackingPattern, plan_patterns
from casario.llm.sentence_pieces import SentencePieceTokenizer
from casario.llm.tokenizer import (
    PreTokenizer,
    load_tokenizer,
    read_tokenizer_definition,
)
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Packing patterns grow quadratically with the number of distinct lengths, so longer sequences are
# planned with lengths bucketed into multi-token steps.
MAX_PLANNED_LENGTHS = 1024

# Tokenization needs more memory per byte of text than other operations, so it uses smaller slices.
_SLICE_BYTES = 1 << 18


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks of up to `max_length`.

    Returns doc_id, piece (zero-based chunk index), start (token offset in the document), length and
    ids (binary, little-endian uint32). Only a document's first chunk can be shorter than
    `max_length`. A null or empty text produces one chunk containing only the EOS token. Rows are
    chunked independently regardless of id, and other columns are ignored.
    """
    definition_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer(definition_broadcast.value)
            for row_slice, ids, token_counts in _encode_slices(
                tokenizer, batch["text"], eos_token_id
            ):
                doc_indices, chunk_indices = expand_run_lengths(
                    (token_counts - 1) // max_length + 1
                )
                ends = (
                    (token_counts[doc_indices] - 1) % max_length
                    + 1
                    + chunk_indices * max_length
                )
                lengths = np.minimum(ends, max_length)
                offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(doc_indices), buffers
                        ),
                    }
                )
            release_memory()

    return documents_df.select(
        F.col("doc_id").cast("long"), sanitize_text()
    ).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks_df: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` and `offset` (contiguous from 0).

    Every row gets its own slot, including duplicates; rows of equal length are interchangeable.
    Raises ValueError if a length is null or outside the range 1 to `max_length`. Empty input
    returns no rows.
    """
    bucket_width = math.ceil(max_length / MAX_PLANNED_LENGTHS)
    capacity = max_length // bucket_width
    is_valid_length = F.col("length").between(1, max_length)
    size = F.when(
        is_valid_length,
        F.least(F.ceil(F.col("length") / bucket_width), F.lit(capacity)),
    )
    # Materialize the row numbers so that retried tasks assign every chunk the same slot.
    numbered_df = materialize(
        chunks_df.select(pack_row(), size.alias("size"))
        .sortWithinPartitions("size")
        .withColumns(
            {"shard": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    runs_df = numbered_df.groupBy("size", "shard").agg(
        F.count("*").alias("pieces"), F.min("number").alias("first")
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("size").orderBy("shard")
    ) - F.col("pieces")
    runs_df = materialize(runs_df.withColumn("shift", preceding_count - F.col("first")))

    histogram = np.zeros(capacity + 1, np.int64)
    for chunk_size, count in runs_df.groupBy("size").sum("pieces").collect():
        if chunk_size is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {max_length}"
            )
        histogram[chunk_size] = count

    ranked_df = skew_safe_join(
        numbered_df,
        runs_df.select("size", "shard", "shift"),
        ["size", "shard"],
        "inner",
    )
    placement = _compute_placement(
        plan_patterns(histogram), F.col("size"), F.col("number") + F.col("shift")
    )
    placed_df = ranked_df.select("row", placement.alias("place"))
    offset = F.col("place.offset")
    if bucket_width > 1:
        sequence_window = Window.partitionBy("place.sequence_id").orderBy(offset)
        offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    placed_df = placed_df.select("row", "place.sequence_id", offset.alias("offset"))
    return unpack_row(
        placed_df, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training rows with sequence_id, length, ids and chunk `spans`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
        ).alias("ids"),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("spans"),
    )


def _compute_placement(
    patterns: list[PackingPattern], size: Column, rank: Column
) -> Column:
    """Compute a chunk's sequence id and offset from its rank among chunks of the same size."""
    slots, first_sequence_id = [], 0
    for lengths, repeats in patterns:
        offset = 0
        for length, multiplicity in Counter(lengths).items():
            slots.append(
                (
                    length,
                    first_sequence_id,
                    offset,
                    multiplicity,
                    multiplicity * repeats,
                )
            )
            offset += length * multiplicity
        first_sequence_id += repeats
    sizes, sequence_ids, offsets, multiplicity, capacities = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    starts = lengths_to_offsets(capacities)

    @F.arrow_udf("sequence_id long, offset long")
    def placement_udf(chunk_sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        position = starts[np.searchsorted(sizes, to_numpy(chunk_sizes))] + to_numpy(
            ranks
        )
        slot = np.searchsorted(starts, position, side="right") - 1
        repeat_index, chunk_index = np.divmod(
            position - starts[slot], multiplicity[slot]
        )
        columns = [
            sequence_ids[slot] + repeat_index,
            offsets[slot] + chunk_index * sizes[slot],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return placement_udf(size, rank)


def _encode_slices(
    tokenizer: PreTokenizer | SentencePieceTokenizer, texts: pa.Array, eos_token_id: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, token ids, per-text token counts), appending `eos_token_id` to each text.

    Each distinct pre-token is encoded only once across all slices.
    """
    vocabularies, pretokenized_slices = [], []
    for row_slice in iter_slices(texts, size=_SLICE_BYTES):
        vocabulary, ids, text_indices = tokenizer.split(texts[row_slice])
        vocabularies.append(vocabulary)
        pretokenized_slices.append(
            (
                row_slice,
                ids,
                np.searchsorted(
                    text_indices, np.arange(row_slice.stop - row_slice.start + 1)
                ),
            )
        )
    release_memory()
    merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
    release_memory()
    pretokens = merged_vocab.dictionary
    encoded = pa.concat_arrays(
        [
            tokenizer.encode(pretokens[vocab_slice])
            for vocab_slice in iter_slices(pretokens, size=_SLICE_BYTES)
        ]
    )
    for (row_slice, ids, bounds), vocab_offset in zip(
        pretokenized_slices, lengths_to_offsets(list(map(len, vocabularies)))
    ):
        token_lists = encoded.take(merged_vocab.indices[vocab_offset:].take(ids))
        bounds = to_numpy(token_lists.offsets)[bounds].astype(np.int64)
        yield row_slice, np.insert(
            to_numpy(token_lists.flatten()), bounds[1:], eos_token_id
        ), np.diff(bounds) + 1

import math
import struct
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casario.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from casario.llm.patterns import (
    solve_pattern_repeats,
    enumerate_full_patterns,
    plan_patterns,
)
from casario.llm.tokenizer import read_tokenizer_definition
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        [text or "" for text in texts]
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def assert_packed_without_gaps(packed, max_length: int) -> int:
    """Assert that each sequence is contiguous and fits max_length, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= max_length
    return len(end_offsets)


@pytest.mark.parametrize("capacity", [1, 2, 3, 10, 17])
def test_enumerates_each_full_pattern_once(capacity):
    triples = combinations_with_replacement(range(capacity, -1, -1), 3)
    expected = [list(triple) for triple in triples if sum(triple) == capacity]
    assert sorted(enumerate_full_patterns(capacity).tolist()) == sorted(expected)


def test_solver_reconstructs_histogram_built_from_full_patterns():
    patterns = enumerate_full_patterns(64)
    sampled_patterns = patterns[
        np.random.default_rng(0).integers(len(patterns), size=5000)
    ]
    histogram = np.bincount(sampled_patterns.ravel(), minlength=65)
    repeats = solve_pattern_repeats(patterns, histogram)
    assert repeats.min() >= 0
    reconstructed = np.bincount(patterns.ravel(), repeats.repeat(3))
    assert reconstructed[1:] == pytest.approx(histogram[1:], abs=1)


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    # Best-fit decreasing pairs the length-40 chunks with each other and needs 3,500 sequences.
    histogram = np.bincount([40] * 3000 + [30] * 6000, minlength=101)
    assert sum(pattern.repeats for pattern in plan_patterns(histogram)) == 3000


@pytest.mark.parametrize("scale, typical", [(1, 60), (1, 300), (10**6, 300), (1, 900)])
def test_plan_covers_all_chunks_with_little_padding(scale, typical):
    lengths = (
        np.random.default_rng(1).lognormal(math.log(typical), 1, 20_000).astype(int)
    )
    histogram = np.bincount(lengths % 1024 + 1, minlength=1025) * scale
    plan = plan_patterns(histogram)
    planned_histogram = np.zeros(1025, np.int64)
    for pattern in plan:
        assert sum(pattern.lengths) <= 1024
        np.add.at(planned_histogram, list(pattern.lengths), pattern.repeats)
    assert planned_histogram.tolist() == histogram.tolist()
    assert (
        sum(pattern.repeats for pattern in plan)
        < 1.005 * (histogram @ np.arange(1025)) / 1024
    )


def test_chunks_and_packs_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, " a" * n) for n in (1022, 1023, 1024, 2047, 2048)),
    ]
    expected = []
    for (doc_id, _), token_ids in zip(rows, encode_texts([text for _, text in rows])):
        for chunk_idx, end in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            chunk_ids = token_ids[max(end - 1024, 0) : end]
            packed = struct.pack(f"<{len(chunk_ids)}I", *chunk_ids)
            expected.append(
                (doc_id, chunk_idx, end - len(chunk_ids), len(chunk_ids), packed)
            )
    packed = pack_chunks(tokenize_and_chunk(make_corpus_df(spark, rows))).toArrow()
    assert_same_rows(
        collect_tuples(packed, "doc_id", "piece", "start", "length", "ids"), expected
    )
    assert_packed_without_gaps(packed, 1024)


@pytest.mark.parametrize("max_length", [50, 2500])
def test_documents_round_trip_through_packed_sequences(spark, max_length):
    texts = [generate_text(n, 1 + n * 37 % 1100) for n in range(60)]
    chunks_df = tokenize_and_chunk(
        make_corpus_df(spark, enumerate(texts)), max_length=max_length
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_chunks(chunks_df, max_length)).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= max_length
        for span in sequence.spans:
            chunks_by_doc[span.doc_id][span.start] = token_ids[
                span.offset : span.offset + span.length
            ]
    reassembled = [
        sum((chunk_ids for _, chunk_ids in sorted(chunks_by_doc[n].items())), [])
        for n in range(len(texts))
    ]
    assert reassembled == encode_texts(texts)


def test_duplicate_chunks_get_distinct_positions_and_preserve_columns(spark):
    packed_df = pack_chunks(
        make_corpus_df(spark, [(1, "same")] * 1000).withColumn("length", F.lit(10)), 100
    )
    assert Counter(collect_tuples(packed_df, "offset")) == {
        (offset,): 100 for offset in range(0, 100, 10)
    }
    assert assert_packed_without_gaps(packed_df, 100) == 100
    assert_preserves_columns(packed_df, "offset")


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_chunks(
            spark.range(2).withColumn("length", F.lit(length).cast("long")), 100
        )

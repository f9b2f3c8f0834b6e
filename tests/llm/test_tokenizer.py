import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casario.errors import InputError
from casario.llm.packing import tokenize_and_chunk
from casario.llm.sentence_pieces import SentencePieceTokenizer
from casario.llm.token_counts import count_tokens
from casario.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    TOKENIZER_DIR_ENV_VAR,
    PreTokenizer,
    read_tokenizer_definition,
)
from tests.llm.support import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_tuples

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r'stdm1.é²",
        "  ",
        "re",
        "ll",
        "ve",
        "\xa0",
        "\x1c",
        "\x85",
        "　",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(st.one_of(FRAGMENTS, FRAGMENTS, st.characters(codec="utf-8"))).map(
    "".join
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@cache
def load_tokenizer_pair(name: str) -> tuple[PreTokenizer, Tokenizer]:
    return PreTokenizer(
        read_tokenizer_definition(get_tokenizer_path(name))
    ), Tokenizer.from_file(get_tokenizer_path(name))


@cache
def load_sentencepiece_pair() -> tuple[SentencePieceTokenizer, SentencePieceProcessor]:
    path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    return SentencePieceTokenizer(
        read_tokenizer_definition(path)
    ), SentencePieceProcessor(model_file=path)


def encode_in_two_stages(
    tokenizer: PreTokenizer | SentencePieceTokenizer, texts: list[str]
) -> list[list[int]]:
    vocabulary, pre_token_ids, text_indices = tokenizer.split(
        pa.array(texts, pa.string())
    )
    encoded_vocabulary = tokenizer.encode(vocabulary).to_pylist()
    token_ids_by_text = [[] for _ in texts]
    for pre_token_id, text_idx in zip(pre_token_ids, text_indices):
        token_ids_by_text[text_idx] += encoded_vocabulary[pre_token_id]
    return token_ids_by_text


def assert_encoding_matches_library(name: str, texts: list[str]) -> None:
    tokenizer, reference_tokenizer = load_tokenizer_pair(name)
    actual = encode_in_two_stages(tokenizer, texts)
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_two_stage_encoding_matches_huggingface_tokenizers(name, texts):
    assert_encoding_matches_library(name, texts)


def test_handles_contractions_and_whitespace_at_text_boundaries():
    texts = [
        "it's they'RE 'tis ''s we'll've",
        "a'",
        "s",
        "a'l",
        "l ",
        " b\n\n",
        "\n\nc",
        "",
        "'d",
    ]
    assert_encoding_matches_library(DEFAULT_TOKENIZER, texts)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_two_stage_encoding_matches_sentencepiece(texts):
    tokenizer, reference_tokenizer = load_sentencepiece_pair()
    assert encode_in_two_stages(tokenizer, texts) == [
        reference_tokenizer.encode(text) for text in texts
    ]


def test_counts_and_chunks_edge_case_rows_with_sentencepiece_model(spark):
    rows = [
        *make_edge_case_rows(),
        (20, " "),
        (21, "  a  b "),
        (22, "a\N{LOWER ONE EIGHTH BLOCK}b <s>"),
    ]
    documents_df = make_corpus_df(spark, rows)
    path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    encoded_docs = [
        (doc_id, load_sentencepiece_pair()[1].encode(text or ""))
        for doc_id, text in rows
    ]

    counts_df = count_tokens(documents_df, path)
    assert_same_rows(
        collect_tuples(counts_df, "doc_id", "n_tokens"),
        [(i, len(token_ids)) for i, token_ids in encoded_docs],
    )
    chunks_df = tokenize_and_chunk(documents_df, path, max_length=10**6)
    expected = [
        (i, np.array([*token_ids, 2], "<u4").tobytes()) for i, token_ids in encoded_docs
    ]
    assert_same_rows(collect_tuples(chunks_df, "doc_id", "ids"), expected)


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(InputError):
        read_tokenizer_definition(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("common", [0, 300, 1_000_000])
def test_edge_case_token_counts_are_independent_of_broadcast_size(spark, common):
    rows = [
        *make_edge_case_rows(),
        *((20 + n, generate_text(n % 3, 80)) for n in range(12)),
    ]
    reference_tokenizer = load_tokenizer_pair(DEFAULT_TOKENIZER)[1]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "").ids),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(make_corpus_df(spark, rows), common_pre_tokens=common), expected
    )

"""A text classifier using averaged subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016), with the
subwords of Bojanowski et al., "Enriching word vectors with subword information" (2017). Words are
represented by character n-grams, so an unseen misspelling still shares most of a word's embeddings.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casario.llm.arrays import (
    Tokens,
    to_code_points,
    expand_run_lengths,
    extend_hashes,
    splitmix64,
    lengths_to_offsets,
    iter_slices,
    split_words,
    to_numpy,
)

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 23

# Stripped only from the ends of words; inside a word, punctuation often masks a letter.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"

# Critical value of the likelihood-ratio test (G-test) of subword/class independence at p = 0.0001.
_MIN_ASSOCIATION_SCORE = 15.1

# A subword found in several distinct words of a text is stronger evidence, up to this cap.
_MAX_WORDS_PER_TEXT = 3

# Subword frequencies are percentages, which keeps the embeddings on the scale of Adam's step size.
_SCALE = 100

# Training expands every subword of every word, so it processes texts in smaller slices.
_FIT_BYTES = 1 << 18

_UNKNOWN_INDEX = -1


class _SparseFeatures(NamedTuple):
    """A sparse text-by-subword matrix in coordinate (COO) format."""

    texts: np.ndarray
    subwords: np.ndarray
    amounts: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    subwords: int = 20_000
    """Maximum number of subwords with their own embedding. All others map to the zero vector."""
    entries: int = 3_000_000
    """Maximum number of (training text, selected subword) pairs. Bounds the training cost."""
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    decay: float = 3e-3
    """Weight decay, before division by the square root of the number of texts."""
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier for labels 0 and 1."""

    buckets: np.ndarray
    """The hash buckets of the subwords that have an embedding."""
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def rows_by_bucket(self) -> np.ndarray:
        """Build the bucket-to-embedding-row lookup. It is large, so each task builds its own."""
        lookup = np.full(1 << BUCKET_BITS, _UNKNOWN_INDEX, np.int32)
        lookup[self.buckets] = np.arange(len(self.buckets))
        return lookup

    def score(self, texts: pa.Array, rows_by_bucket: np.ndarray) -> np.ndarray:
        """Return each text's probability of class 1. Texts without words use only the bias."""
        return self._forward(_build_features(texts, rows_by_bucket), len(texts))

    def _forward(self, features: _SparseFeatures, num_texts: int) -> np.ndarray:
        # A two-class softmax depends only on the margin between the logits. The margin is linear in
        # the mean embedding, so the embeddings are projected first and averaged as scalars.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        mean_margins = np.bincount(
            features.texts, features.amounts * margins[features.subwords], num_texts
        )
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean_margins))


def fit_classifier(
    texts: pa.Array,
    labels: np.ndarray,
    class_weights: np.ndarray,
    config: TrainingConfig,
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

    `class_weights` is the total weight of each class across all its texts. If either class is
    missing, training is skipped and the model scores every text just below 0.5.
    """
    class_counts = np.bincount(labels, minlength=2)
    buckets = _select_informative_buckets(texts, labels, config)
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    model = SubwordClassifier(buckets, embeddings, output, bias=np.array([0.1, 0]))
    if not class_counts.all():
        return model

    lookup = model.rows_by_bucket()
    chunks = [
        (_build_features(texts[rows], lookup), rows.start)
        for rows in iter_slices(texts, size=_FIT_BYTES)
    ]
    chunks = [chunk._replace(texts=chunk.texts + start) for chunk, start in chunks]
    features = _SparseFeatures(*map(np.concatenate, zip(*chunks)))
    sample_weights = (class_weights / class_weights.sum() / class_counts)[labels]

    parameters = (embeddings, output, model.bias)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, config.steps + 1):
        errors = (model._forward(features, len(texts)) - labels) * sample_weights
        margin_grads = np.bincount(
            features.subwords, features.amounts * errors[features.texts], len(buckets)
        )
        logit_grads = np.outer(margin_grads, (-1, 1))
        decay = config.decay / np.sqrt(len(texts))
        gradients = (
            logit_grads @ output.T + decay * embeddings,
            embeddings.T @ logit_grads + decay * output,
            errors.sum() * np.array((-1, 1)),
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            parameter -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _tokenize(texts: pa.Array) -> Tokens:
    vocabulary, ids, text_indices = split_words(pc.utf8_lower(texts))
    trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION).dictionary_encode()
    return Tokens(trimmed.dictionary, trimmed.indices.to_numpy()[ids], text_indices)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and hash bucket, in word order. Spaces mark word boundaries."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    word_ids = np.repeat(np.arange(len(words)), to_numpy(pc.utf8_length(padded)))
    hashes = char_hashes = splitmix64(to_code_points(padded).astype(np.uint64))
    buckets = np.full((len(char_hashes), len(NGRAM_LENGTHS)), _UNKNOWN_INDEX, np.int32)
    for offset in range(1, NGRAM_LENGTHS[-1]):
        hashes = extend_hashes(hashes[:-1], char_hashes[offset:])
        if offset + 1 in NGRAM_LENGTHS:
            column = buckets[: len(hashes), NGRAM_LENGTHS.index(offset + 1)]
            within_word = word_ids[offset:] == word_ids[: len(hashes)]
            np.copyto(
                column, hashes >> np.uint64(64 - BUCKET_BITS), "unsafe", within_word
            )
    valid_indices = np.flatnonzero(buckets != _UNKNOWN_INDEX)
    return word_ids[valid_indices // len(NGRAM_LENGTHS)], buckets.ravel()[valid_indices]


def _count_subwords(
    tokens: Tokens, word_ids: np.ndarray, subwords: np.ndarray
) -> _SparseFeatures:
    """Count subword occurrences per text, given the subwords of each vocabulary word."""
    subwords_per_word = np.bincount(word_ids, minlength=len(tokens.vocabulary))
    token_indices, positions = expand_run_lengths(subwords_per_word[tokens.ids])
    subword_ids = subwords[
        lengths_to_offsets(subwords_per_word)[tokens.ids][token_indices] + positions
    ]
    return _SparseFeatures(
        *tokens._replace(
            ids=subword_ids, owners=tokens.owners[token_indices]
        ).frequencies()
    )


def _build_features(texts: pa.Array, rows_by_bucket: np.ndarray) -> _SparseFeatures:
    """Compute each embedded subword's frequency relative to all subwords in its text."""
    tokens = _tokenize(texts)
    word_ids, buckets = _hash_subwords(tokens.vocabulary)
    subwords_per_word = np.bincount(word_ids, minlength=len(tokens.vocabulary))
    totals = np.bincount(tokens.owners, subwords_per_word[tokens.ids], len(texts))
    rows = rows_by_bucket[buckets]
    counts = _count_subwords(
        tokens, word_ids[rows != _UNKNOWN_INDEX], rows[rows != _UNKNOWN_INDEX]
    )
    return counts._replace(amounts=_SCALE * counts.amounts / totals[counts.texts])


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the subword buckets most strongly associated with the class label.

    Embedding the rest would only add noise, masking the few predictive words in a long text.
    """
    observed = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for rows in iter_slices(texts, size=_FIT_BYTES):
        tokens = _tokenize(texts[rows])
        text_indices, ids, _ = tokens.frequencies()
        distinct = tokens._replace(ids=ids, owners=text_indices)
        text_indices, buckets, word_counts = _count_subwords(
            distinct, *_hash_subwords(tokens.vocabulary)
        )
        word_counts = np.minimum(word_counts, _MAX_WORDS_PER_TEXT).astype(np.int32)
        np.add.at(
            observed.ravel(),
            labels[rows][text_indices] << BUCKET_BITS | buckets,
            word_counts,
        )
    buckets = np.flatnonzero((observed > 1).any(axis=0))
    observed = observed[:, buckets]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    g_scores = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    top_indices = np.argsort(-g_scores, kind="stable")[: config.subwords]
    within_budget = np.cumsum(observed[:, top_indices].sum(axis=0)) <= config.entries
    return buckets[
        top_indices[within_budget & (g_scores[top_indices] >= _MIN_ASSOCIATION_SCORE)]
    ]

"""Represent texts as weighted bags of word shingles and compute their exact Jaccard similarity."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casario.llm.arrays import (
    expand_run_lengths,
    splitmix64,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    to_numpy,
    hash_windows,
)

# Functions that map a shingle's frequency within a text to its weight.
WEIGHTINGS = {
    "presence": lambda counts: np.ones(len(counts)),
    "log": lambda counts: 1 + np.log(counts),
    "count": lambda counts: counts.astype(float),
}

# Prevents floating-point error in weight sums from rejecting a pair exactly at the threshold.
_TOLERANCE = 1e-9


class ShingleBags(NamedTuple):
    """The distinct shingles of a batch of texts, concatenated and sorted within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def span(self, text_index: int) -> slice:
        """Return the slice that holds one text's shingles."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def owners(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each bag's shingles and weights."""
        entry_hashes = splitmix64(
            self.shingles + (self.weights * 2**20).astype(np.uint64)
        )
        return np.add.reduceat(entry_hashes, self.offsets[:-1])

    def overlap(self, left_index: int, right_index: int) -> float:
        """Return the weighted intersection size of two texts' bags."""
        left_span = self.span(left_index)
        right_span = self.span(right_index)
        positions = (
            np.searchsorted(
                self.shingles[right_span], self.shingles[left_span], side="right"
            )
            - 1
        )
        is_shared = self.shingles[right_span][positions] == self.shingles[left_span]
        return np.minimum(
            self.weights[left_span], self.weights[right_span][positions]
        ).sum(where=is_shared)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Similarity criterion for near-duplicate detection.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingles (the sum of
    minimum weights over the sum of maximum weights) is at least `threshold`. A shingle is
    `shingle_words` consecutive lowercased words, or all words of a shorter text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "log"
    """A key of `WEIGHTINGS`. The default keeps a heavily repeated line from dominating."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and shingles not empty"
            )
        if self.weighting not in WEIGHTINGS:
            raise ValueError(f"weighting must be one of {', '.join(WEIGHTINGS)}")

    def bags(self, texts: pa.Array) -> ShingleBags:
        """Build the weighted shingle bag of each text."""
        vocabulary, word_ids, text_indices = split_words(pc.utf8_lower(texts))
        word_bytes = to_numpy(vocabulary.cast(pa.binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

        # Zero-pad each text to fill out short ones and keep shingles from spanning two texts.
        width = self.shingle_words
        padded_hashes = np.zeros(len(word_ids) + width * len(texts), np.uint64)
        padded_hashes[np.arange(len(word_ids)) + width * text_indices] = word_hashes[
            word_ids
        ]
        word_counts = np.bincount(text_indices, minlength=len(texts))
        shingle_counts = np.maximum(word_counts - width + 1, 1)
        text_indices, positions = expand_run_lengths(shingle_counts)
        shingles = splitmix64(
            hash_windows(padded_hashes, width)[
                lengths_to_offsets(word_counts + width)[text_indices] + positions
            ]
        )

        offsets = lengths_to_offsets(shingle_counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        run_starts = find_run_starts(text_indices, shingles)
        weights = WEIGHTINGS[self.weighting](np.diff(run_starts, append=len(shingles)))
        return ShingleBags(
            shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
        )

    def is_met(self, overlap, left_total, right_total):
        """Check whether bags with these weights meet the threshold. Accepts arrays or columns."""
        return overlap >= (self.threshold - _TOLERANCE) * (
            left_total + right_total - overlap
        )

    def compare_pairs(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check, row by row, whether the texts in two arrays are near-duplicates."""
        bags = self.bags(pa.concat_arrays([left_texts, right_texts]))
        overlaps = np.array(
            [bags.overlap(row, len(left_texts) + row) for row in range(len(left_texts))]
        )
        return pa.array(self.is_met(overlaps, *bags.totals().reshape(2, -1)))

"""Array helpers for code that runs inside tasks, on many texts at once."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text, so a task takes its batch in slices.
SLICE_BYTES = 1 << 20


class Tokens(NamedTuple):
    """The words, lines or other parts of some texts, in order."""

    vocabulary: pa.Array
    """Each distinct token once."""
    ids: np.ndarray
    """For each occurrence, its place in the vocabulary."""
    owners: np.ndarray
    """For each occurrence, the number of its text."""

    @classmethod
    def of(cls, tokens: pa.Array, owners: np.ndarray) -> "Tokens":
        """Encode occurrences that are given as strings."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), owners)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct token of each text as owner, id and number of occurrences."""
        pairs, counts = np.unique(self.owners << 32 | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> Tokens:
    """The runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    return Tokens.of(
        words.filter(filled), pc.list_parent_indices(lists).filter(filled).to_numpy()
    )


def iter_slices(*texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges with about `size` bytes of text. No text is ever cut."""
    ends = np.cumsum(sum(pc.binary_length(column).to_numpy() for column in texts))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(ends)]):
        yield slice(start, stop)


def map_slices(function: Callable[..., pa.Array], *texts: pa.Array) -> pa.Array:
    """Apply a function with one result per row to text columns, one of their `slices` at a time."""
    parts = [
        function(*(column[rows] for column in texts)) for rows in iter_slices(*texts)
    ]
    release_memory()
    return pa.concat_arrays(parts)


def release_memory() -> None:
    """Hand freed memory back to the machine.

    Arrow and the C library each keep what they have freed and cannot use the other's. A worker
    lives as long as its executor, so it would go on holding the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_numpy(values: pa.Array) -> np.ndarray:
    """The values as a numpy array; strings and bytes become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def to_code_points(texts: pa.Array) -> np.ndarray:
    """The characters of all texts, end to end."""
    return np.frombuffer("".join(to_numpy(texts)).encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive runs of these lengths, its run and its place in the run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any column, and the first row."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(fresh)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more item each. The items must be well mixed already."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + items


def hash_windows(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive items, in order of the first."""
    count = max(len(items) - width + 1, 0)
    hashes = items[:count]
    for step in range(1, width):
        hashes = extend_hashes(hashes, items[step : step + count])
    return hashes

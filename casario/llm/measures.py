"""Vectorized per-text counts used by the quality rules."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casario.llm.arrays import (
    Tokens,
    splitmix64,
    find_run_starts,
    split_words,
    to_numpy,
    hash_windows,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"
PHRASE_WORDS = 5


class MeasuredTexts:
    """A batch of texts with lazily computed, cached `MEASURES`, accessed as ``texts[name]``."""

    def __init__(self, values: pa.Array):
        self.values = values
        self._measures: dict[str, np.ndarray] = {}
        self._tokens: dict[Callable, Tokens] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        return self.with_measures([name])._measures[name]

    def with_measures(self, names: Iterable[str]) -> "MeasuredTexts":
        """Compute any of the named measures that are not cached yet."""
        for name in names:
            if name not in self._measures:
                self._measures[name] = MEASURES[name](self).astype(np.int64)
        return self

    def tokens(self, split_fn: Callable[[pa.Array], Tokens]) -> Tokens:
        """Split the texts into words or lines with `split_fn`, caching the result."""
        if split_fn not in self._tokens:
            self._tokens[split_fn] = split_fn(self.values)
        return self._tokens[split_fn]

    def per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the tokens in each text, or sum their `weights` if given."""
        return np.bincount(text_indices, weights, len(self.values))

    def where(self, mask: np.ndarray) -> "MeasuredTexts":
        """Filter the texts by a boolean mask, preserving cached measures and tokens."""
        subset = MeasuredTexts(self.values.filter(mask))
        subset._measures = {
            name: counts[mask] for name, counts in self._measures.items()
        }
        new_indices = np.cumsum(mask) - 1
        for split_fn, (vocabulary, ids, text_indices) in self._tokens.items():
            token_mask = mask[text_indices]
            subset._tokens[split_fn] = Tokens(
                vocabulary, ids[token_mask], new_indices[text_indices[token_mask]]
            )
        return subset


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts on line feeds, dropping blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    return Tokens.of(
        lines.filter(non_blank),
        pc.list_parent_indices(line_lists).filter(non_blank).to_numpy(),
    )


def _make_sum_measure(
    split_fn: Callable, value_fn: Callable[..., pa.Array], *args: str
) -> Callable:
    """Build a measure that sums `value_fn` per text, evaluating it once per distinct word or line."""

    def measure(texts: MeasuredTexts) -> np.ndarray:
        vocabulary, ids, text_indices = texts.tokens(split_fn)
        return texts.per_text(text_indices, to_numpy(value_fn(vocabulary, *args))[ids])

    return measure


def _count_duplicate_lines(texts: MeasuredTexts) -> np.ndarray:
    text_indices, _, occurrences = texts.tokens(split_lines).frequencies()
    return texts.per_text(text_indices, occurrences - 1)


def _count_duplicate_line_chars(texts: MeasuredTexts) -> np.ndarray:
    lines = texts.tokens(split_lines)
    text_indices, ids, occurrences = lines.frequencies()
    lengths = to_numpy(pc.utf8_length(lines.vocabulary))
    return texts.per_text(text_indices, (occurrences - 1) * lengths[ids])


def _count_consecutive_duplicate_words(texts: MeasuredTexts) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    _, ids, text_indices = texts.tokens(split_words)
    return texts.per_text(
        text_indices[1:][
            (ids[1:] == ids[:-1]) & (text_indices[1:] == text_indices[:-1])
        ]
    )


def _count_repeated_phrase_words(texts: MeasuredTexts) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text, including the first occurrence."""
    _, ids, text_indices = texts.tokens(split_words)
    word_keys = text_indices << 32 | ids
    hashes = hash_windows(splitmix64(word_keys.view(np.uint64)), PHRASE_WORDS)
    # Prefilter n-grams by hash, then compare the candidates word by word. Keys include the text
    # index, so an n-gram that crosses a text boundary never matches another.
    order = np.argsort(hashes)
    starts = order[_flag_adjacent_duplicates(hashes[order])]
    ngram_columns = [word_keys[starts + offset] for offset in range(PHRASE_WORDS)]
    order = np.lexsort(ngram_columns)
    starts = starts[
        order[_flag_adjacent_duplicates(*(column[order] for column in ngram_columns))]
    ]

    covered = np.zeros(len(ids), bool)
    for offset in range(PHRASE_WORDS):
        covered[starts + offset] = True
    return texts.per_text(text_indices[covered])


def _flag_adjacent_duplicates(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted rows that equal an adjacent row."""
    run_lengths = np.diff(find_run_starts(*columns), append=len(columns[0]))
    return np.repeat(run_lengths > 1, run_lengths)


MEASURES: dict[str, Callable[[MeasuredTexts], np.ndarray]] = {
    "n_chars": lambda texts: to_numpy(pc.utf8_length(texts.values)),
    "n_symbols": lambda texts: to_numpy(
        pc.count_substring_regex(texts.values, SYMBOL_PATTERN)
    ),
    "n_words": lambda texts: texts.per_text(texts.tokens(split_words).owners),
    "word_chars": _make_sum_measure(split_words, pc.utf8_length),
    "n_letterless_words": _make_sum_measure(
        split_words, pc.match_substring_regex, r"^\PL*$"
    ),
    "n_capital_words": _make_sum_measure(split_words, pc.utf8_is_upper),
    "n_echo_words": _count_consecutive_duplicate_words,
    "n_repeat_words": _count_repeated_phrase_words,
    "n_lines": lambda texts: texts.per_text(texts.tokens(split_lines).owners),
    "n_dup_lines": _count_duplicate_lines,
    "dup_line_chars": _count_duplicate_line_chars,
    "n_bullet_lines": _make_sum_measure(
        split_lines, pc.match_substring_regex, BULLET_PATTERN
    ),
    "n_ellipsis_lines": _make_sum_measure(
        split_lines, pc.match_substring_regex, ELLIPSIS_PATTERN
    ),
}

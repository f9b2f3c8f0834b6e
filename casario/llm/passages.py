"""Remove duplicate passages from a corpus by hashing lines or paragraphs.

Texts are split into units, and each unit is normalised, hashed and recorded with its offsets. One
global aggregation finds the earliest occurrence of every digest; all other occurrences are removed
from their documents. A duplicate need not align with unit boundaries, so word windows that span
those boundaries are hashed as well.
"""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casario.llm.arrays import (
    to_code_points,
    extend_hashes,
    map_slices,
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
    to_numpy,
    hash_windows,
)
from casario.llm.corpus import document_key, unpack_row, pack_row, sanitize_text
from casario.llm.skew import MAX_SALTED_GROUPS, MAX_SALTS, ROWS_PER_SALT
from casario.operators.columns import with_column_no_pushdown
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

_UNIT_SEPARATOR_PATTERNS = {
    "line": re.compile(r"\n\s*"),
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
}

# Split points for long units, in order of preference: after a sentence, unless it is short enough
# to match by chance; after a clause; and after a six-character word, which is arbitrary but
# independent of the passage's position.
_SUBUNIT_SEPARATOR_PATTERNS = (
    re.compile(r"[.!?](?<=[^.!?]{12}.)\s+"),
    re.compile(r"[,;:]\s+"),
    re.compile(r"\s(?<=(?<!\S)\S{6}\s)\s*"),
)

_WINDOW_WORDS = 25
_SAMPLE_FRACTION = 0.02

_WHITESPACE_PATTERN = re.compile(r"(\s+)")

# Lookup table indexed by code point, up to one past the highest whitespace character.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])

# Replaces spaces that normalisation inserts within a word. Never occurs in normalised text.
_SPACE_PLACEHOLDER = "\N{FULLWIDTH LOW LINE}"

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_UNITS_TYPE = "array<struct<digest_high: long, digest_low: long, start: int, end: int>>"
_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())]
)
_CLEANED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for splitting text into units. Matching ignores case, spacing and Unicode form."""

    kind: Literal["line", "paragraph"] = "line"
    split_over_words: int | None = 20
    """Units with more words are split further, first into sentences, so that a passage pasted into
    the middle of a unit is also detected. None keeps all units whole and disables word windows."""

    def __post_init__(self) -> None:
        if self.kind not in _UNIT_SEPARATOR_PATTERNS:
            raise ValueError(
                f"kind must be one of {', '.join(_UNIT_SEPARATOR_PATTERNS)}"
            )

    def of(self, text: str) -> list[tuple[int, int, str]]:
        """Return the start offset, end offset and normalised text of each non-blank unit."""
        normalized, offset_map = _normalize_text(text)
        separators = (
            _UNIT_SEPARATOR_PATTERNS[self.kind],
            *(_SUBUNIT_SEPARATOR_PATTERNS if self.split_over_words else ()),
        )
        segments = self._cut(normalized, 0, len(normalized), separators)
        if offset_map is None:
            return segments
        return [
            (
                offset_map[start],
                offset_map[end],
                " ".join(unit_text.replace(_SPACE_PLACEHOLDER, " ").split()),
            )
            for start, end, unit_text in segments
        ]

    def _cut(
        self, normalized: str, start: int, end: int, separators: Sequence[re.Pattern]
    ) -> list[tuple[int, int, str]]:
        """Split a span on the first separator, then recursively split long parts on the others."""
        segments, fallback_separators = [], separators[1:]
        max_words = self.split_over_words if fallback_separators else -1
        for stop in (
            *map(re.Match.end, separators[0].finditer(normalized, start, end)),
            end,
        ):
            words = normalized[start:stop].split(None, max_words)
            if fallback_separators and len(words) > max_words:
                segments += self._cut(normalized, start, stop, fallback_separators)
            elif words:
                segments.append((start, stop, " ".join(words)))
            start = stop
        return segments


def remove_repeated_passages(
    documents: DataFrame,
    units: SegmentationConfig = SegmentationConfig(),
    min_words: int = 25,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate passages in `text`, keeping the earliest occurrence of each unit.

    Occurrences are ordered by `rank` (the id by default; nulls last), then by id and text offset,
    so duplicates within a document count too. Adjacent duplicate units are merged into a passage,
    which is removed only if it has at least `min_words` words; this preserves headings and stock
    phrases. With the defaults, any run of 49 or more words that appears in full earlier in the
    corpus is removed regardless of punctuation or line wrapping, leaving at most 24 at either end.

    Adds `n_removed_chars` and `removed`, which lists each passage's offsets in the original text
    (code points, end exclusive) and the id of the document that retains its first unit. Every row
    is returned, and texts with no such passage, including nulls, are unchanged. Rows with the same
    id and text count as one document. Empty input returns no rows.
    """
    span = F.struct("start", "end", F.col("first.doc_id").alias("first_doc_id"))
    # Unlike collect_list, collect_set is bounded by document size even if the row is duplicated.
    duplicate_spans = materialize(
        _find_duplicate_occurrences(documents, units, rank)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("repeats"))
    )
    # Spark keeps the occurrences' shuffle files on disk until their plan is garbage-collected.
    documents.sparkSession._jvm.System.gc()

    joined_df = skew_safe_join(
        documents.select(document_key(), pack_row()), duplicate_spans, "key"
    )
    has_duplicates = F.isnotnull("repeats")
    text = F.when(has_duplicates, sanitize_text("row.text")).otherwise("")
    joined_df = with_column_no_pushdown(
        joined_df, "cleaned", _remove_passages_column(text, F.col("repeats"), min_words)
    )
    removed = F.col("cleaned.removed")
    return unpack_row(
        joined_df,
        {
            "text": F.when(F.size(removed) > 0, F.col("cleaned.text")).otherwise(
                F.col("row.text")
            ),
            "removed": removed,
            "n_removed_chars": F.aggregate(
                removed,
                F.lit(0).cast("long"),
                lambda acc, passage: acc + passage.end - passage.start,
            ),
        },
    )


def _find_duplicate_occurrences(
    documents: DataFrame, units: SegmentationConfig, rank: Column | None
) -> DataFrame:
    """Return the `key`, `start` and `end` of every occurrence after its digest's `first`.

    All occurrences are hashed and shuffled once. Hot digests are salted to avoid skew, and a second
    aggregation finds their earliest occurrence across salts.
    """
    rank_columns = [] if rank is None else [rank.alias("rank")]
    primary_sort_key = F.col("rank" if rank_columns else "key.doc_id")
    location_columns = ("key.doc_id", "key.fingerprint", "start", "end")
    sort_key = F.struct(
        primary_sort_key.isNull(),
        *(["rank"] if rank_columns else []),
        *location_columns,
    )
    first_key = F.struct("first.doc_id", "first.fingerprint")
    is_duplicate = (F.col("key") != first_key) | (F.col("start") >= F.col("first.end"))

    candidates = materialize(
        documents.select(
            document_key(), *rank_columns, F.inline(_hash_units(units, sanitize_text()))
        )
        .join(
            F.broadcast(_estimate_salt_counts(documents, units)),
            _DIGEST_COLUMNS,
            "left",
        )
        .withColumn("salt", F.pmod(F.xxhash64("key", "start"), F.col("salts")))
        .drop("salts")
        # Repartition explicitly: the window's own shuffle would carry `sort_key` and its inputs.
        .repartition(*_DIGEST_COLUMNS, "salt")
        .withColumn(
            "first", F.min(sort_key).over(Window.partitionBy(*_DIGEST_COLUMNS, "salt"))
        )
        .withColumn("common", F.when(F.isnotnull("salt"), F.struct(*_DIGEST_COLUMNS)))
        .where(is_duplicate | F.isnotnull("salt"))
        .select("key", "start", "end", "first", "common")
    )

    salted_df = candidates.where(F.isnotnull("common"))
    earliest_df = salted_df.groupBy("common").agg(F.min("first").alias("earliest"))
    return (
        candidates.join(F.broadcast(earliest_df), "common", "left")
        .withColumn("first", F.coalesce("earliest", "first"))
        .where(is_duplicate)
    )


def _estimate_salt_counts(documents: DataFrame, units: SegmentationConfig) -> DataFrame:
    """Estimate the number of `salts` per hot digest from a sample. Affects performance only."""
    sample = documents.select("text").sample(_SAMPLE_FRACTION, seed=0)
    n_salts = F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return materialize(
        sample.select(F.inline(_hash_units(units, sanitize_text())))
        .groupBy(*_DIGEST_COLUMNS)
        .agg((F.count("*") / _SAMPLE_FRACTION).alias("size"))
        .where(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), *_DIGEST_COLUMNS)
        .limit(MAX_SALTED_GROUPS)
        .select(*_DIGEST_COLUMNS, n_salts.alias("salts"))
    )


def _normalize_text(text: str) -> tuple[str, dict[int, int] | None]:
    """Return the lowercased NFKC text and a map from its word boundaries to the original offsets.

    The map is None if the offsets cannot have changed.
    """
    lowered = text.lower()
    if len(lowered) == len(text) and unicodedata.is_normalized("NFKC", text):
        return lowered, None
    parts = _WHITESPACE_PATTERN.split(text)
    original_offsets = list(accumulate(map(len, parts), initial=0))
    parts[::2] = [
        unicodedata.normalize("NFKC", word).lower().replace(" ", _SPACE_PLACEHOLDER)
        for word in parts[::2]
    ]
    return "".join(parts), dict(
        zip(accumulate(map(len, parts), initial=0), original_offsets)
    )


def _compute_digests(normalized_texts: Iterable[str]) -> np.ndarray:
    """Return the 128-bit digests of normalised strings as two rows of 64-bit halves."""
    digests = b"".join(
        [xxhash.xxh3_128_digest(text.encode()) for text in normalized_texts]
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def _winnow(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Select windows by winnowing and return the index of each one's first word.

    The minimum-rank window is selected from every `_WINDOW_WORDS` consecutive windows of a text.
    Selection depends only on the words in those windows, so it is position-independent, and the
    selected windows have no gaps between them.
    """
    # Rank each window by the hash of its first three words, breaking ties by index.
    ranks = hash_windows(hashes, 3)
    index_mask = np.uint64(0xFFFFFFFF)
    minima = ranks & ~index_mask | np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while step := min(width, _WINDOW_WORDS - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    last_word_offset = 2 * (_WINDOW_WORDS - 1)
    minima = minima[
        np.flatnonzero(
            text_indices[:-last_word_offset] == text_indices[last_word_offset:]
        )
    ]
    return (minima[find_run_starts(minima)] & index_mask).astype(np.int64)


def _fingerprint_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, digest and offsets of each window selected by `_winnow`."""
    words = pc.utf8_split_whitespace(texts).flatten()
    words = words.filter(pc.not_equal(pc.binary_length(words), 0)).dictionary_encode()
    normalized_words = (
        unicodedata.normalize("NFKC", word).lower()
        for word in to_numpy(words.dictionary)
    )
    hashes = _compute_digests(normalized_words).take(words.indices.to_numpy(), axis=1)

    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_space = _IS_SPACE.take(to_code_points(texts), mode="clip")
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_offsets] = True
    starts = np.flatnonzero(follows_boundary & np.append(~is_space, True))
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )

    selected = _winnow(hashes[0], text_indices)
    text_indices = text_indices[selected]
    digests = reduce(
        extend_hashes, (hashes.take(selected + n, axis=1) for n in range(_WINDOW_WORDS))
    )
    ends = np.minimum(starts[selected + _WINDOW_WORDS], text_offsets[text_indices + 1])
    return (
        text_indices,
        digests,
        (np.stack([starts[selected], ends]) - text_offsets[text_indices]).astype(
            np.int32
        ),
    )


def _hash_units(units: SegmentationConfig, text: Column) -> Column:
    """Return an array column of the 128-bit digests and offsets of a text's units and windows."""

    def hash_slice(texts: pa.Array) -> pa.Array:
        units_per_text = [units.of(text) for text in to_numpy(texts)]
        starts, ends, unit_texts = (
            [unit[n] for text_units in units_per_text for unit in text_units]
            for n in range(3)
        )
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text_units) for text_units in units_per_text]
        )
        parts = [
            (
                text_indices,
                _compute_digests(unit_texts),
                np.array([starts, ends], np.int32),
            )
        ]
        if units.split_over_words:
            parts.append(_fingerprint_windows(texts))
        text_indices, digests, spans = map(np.hstack, zip(*parts))
        hashed_units = pa.StructArray.from_arrays(
            [*digests.astype(np.int64), *spans], [*_DIGEST_COLUMNS, "start", "end"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))).astype(
                np.int32
            ),
            hashed_units.take(np.argsort(text_indices, kind="stable")),
        )

    @F.arrow_udf(_UNITS_TYPE)
    def hash_units(texts: pa.Array) -> pa.Array:
        return map_slices(hash_slice, texts)

    return hash_units(text)


def _remove_passages_column(
    text: Column, duplicate_spans: Column, min_words: int
) -> Column:
    @F.arrow_udf(from_arrow_type(_CLEANED_TEXT_TYPE))
    def remove_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = []
        for row_slice in iter_slices(texts):
            pairs = zip(to_numpy(texts[row_slice]), spans[row_slice].to_pylist())
            parts.append(
                pa.array(
                    [_remove_passages_from_text(*pair, min_words) for pair in pairs],
                    _CLEANED_TEXT_TYPE,
                )
            )
        return pa.concat_arrays(parts)

    return remove_passages(text, duplicate_spans)


def _remove_passages_from_text(
    text: str, duplicate_spans: list[dict] | None, min_words: int
) -> dict:
    """Merge adjacent or overlapping spans and remove passages of at least `min_words` words."""
    passages = []
    for span in duplicate_spans or ():
        if passages and passages[-1]["end"] >= span["start"]:
            passages[-1]["end"] = max(passages[-1]["end"], span["end"])
        else:
            passages.append(span)

    removed, retained_parts, position = [], [], 0
    for passage in passages:
        passage_text = text[passage["start"] : passage["end"]].rstrip()
        if len(passage_text.split()) >= min_words:
            retained_parts.append(text[position : passage["start"]])
            # Preserve the trailing newline if the passage starts mid-line.
            line_end = text.find(
                "\n", passage["start"] + len(passage_text), passage["end"]
            )
            if line_end >= 0 and retained_parts[-1].rpartition("\n")[2].strip():
                passage["end"] = line_end
            removed.append(passage)
            position = passage["end"]
    return {
        "text": "".join(retained_parts) + text[position:] if removed else None,
        "removed": removed,
    }

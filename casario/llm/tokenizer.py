"""Two-stage tokenization: split texts into pre-tokens, then encode the pre-tokens.

No token spans two pre-tokens, so the expensive encoding stage only needs to run once per distinct
pre-token. The combined output matches the tokenizer library's output for whole texts, without
added special tokens, truncation or padding.
"""

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Token, Tokenizer

from casario.errors import InputError
from casario.llm.arrays import Tokens, lengths_to_offsets, release_memory, to_numpy
from casario.llm.sentence_pieces import SentencePieceTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Suffixes that byte-level tokenizers split off together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _WHITE = range(5)


def read_tokenizer_definition(path: str | None = None) -> str | bytes:
    """Read a `tokenizers` .json file as text, or a SentencePiece .model file as bytes.

    Defaults to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``. The file is only needed on the driver;
    tasks receive its contents.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InputError(
                f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    if path.endswith(".model"):
        model = Path(path).read_bytes()
        if not SentencePieceTokenizer(model).keeps_words_apart():
            raise InputError(f"{path} has pieces that depend on the words around them")
        return model
    if not path.endswith(".json"):
        raise InputError(
            f"{path} is neither a .json tokenizer nor a SentencePiece .model"
        )

    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    context_flags = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        context_flags.append("normalized")
    if any(token[flag] for token in config["added_tokens"] for flag in context_flags):
        raise InputError(f"{path} has added tokens that depend on the text around them")
    return definition


def load_tokenizer(definition: str | bytes) -> "PreTokenizer | SentencePieces":
    """Load a tokenizer from `read_tokenizer_definition` output. Slow, so call it once per task."""
    return (
        SentencePieceTokenizer(definition)
        if isinstance(definition, bytes)
        else PreTokenizer(definition)
    )


class PreTokenizer:
    """Splits and encodes text using a `tokenizers` JSON definition."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        release_memory()
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().items()
        self._added = {
            token.content: [Token(token_id, token.content, (0, 0))]
            for token_id, token in added_tokens
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_byte_level = (
            self._normalizer is None
            and type(self._splitter).__name__ == "ByteLevel"
            and self._splitter.use_regex
            and not self._splitter.add_prefix_space
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        # Byte-level vocabularies map space and non-printable bytes to code points from U+0100 up.
        unprintable = (
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        )
        replacements = {byte: 0x100 + index for index, byte in enumerate(unprintable)}
        self._spelling = "".join(
            chr(replacements.get(byte, byte)) for byte in range(256)
        )

    def split(self, texts: pa.Array) -> Tokens:
        """Split texts into pre-tokens. Each added token is a single pre-token."""
        segments_by_text = [self._added_pattern.split(text) for text in to_numpy(texts)]
        segments = [segment for text in segments_by_text for segment in text]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text) for text in segments_by_text]
        )
        split_fn = (
            self._split_at_once if self._is_byte_level else self._split_one_by_one
        )
        pre_tokens, counts = split_fn(segments)
        return Tokens.of(pre_tokens, np.repeat(text_indices, counts))

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the piece count of each pre-token produced by `split`."""
        return pa.array(map(len, self._pieces(pre_tokens)), pa.int64())

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token produced by `split`."""
        ids, offsets = array("I"), [0]
        for pieces in self._pieces(pre_tokens):
            for piece in pieces:
                ids.append(piece.id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.uint32))

    def _pieces(self, pre_tokens: pa.Array) -> Iterator[list[Token]]:
        words = model_inputs = to_numpy(pre_tokens)
        if self._is_byte_level:
            model_inputs = (
                codecs.charmap_decode(word.encode(), None, self._spelling)[0]
                for word in words
            )
        return map(self._added.get, words, map(self._model.tokenize, model_inputs))

    def _split_one_by_one(self, segments: list[str]) -> tuple[pa.Array, list[int]]:
        def split_segment(segment: str) -> list[str]:
            if segment in self._added:
                return [segment]
            if self._normalizer:
                segment = self._normalizer.normalize_str(segment)
            if self._splitter:
                return [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(segment)
                ]
            return [segment]

        pre_token_lists = pa.array(
            [split_segment(segment) for segment in segments], pa.list_(pa.string())
        )
        return pre_token_lists.flatten(), to_numpy(
            pc.list_value_length(pre_token_lists)
        )

    def _split_at_once(self, segments: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Apply vectorized byte-level pre-tokenization, which is much faster than a per-text loop.

        A pre-token is a run of letters, digits or symbols with at most one leading space,
        a run of whitespace, or a contraction.
        """
        joined = "".join(segments)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lengths = np.array([len(segment) for segment in segments], np.int64)
        segment_offsets = lengths_to_offsets(lengths)
        is_segment_start = np.zeros(len(code_points) + 1, bool)
        is_segment_start[segment_offsets] = True

        char_classes = self._kinds_of(code_points)
        is_start = is_segment_start.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_whitespace = char_classes == _WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_start[1:-1]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        for index, segment in enumerate(segments):
            if segment in self._added:
                is_start[segment_offsets[index] + 1 : segment_offsets[index + 1]] = (
                    False
                )

        data = joined.encode()
        char_byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        starts = np.flatnonzero(is_start)
        offsets = pa.py_buffer(char_byte_offsets[starts].astype(np.int32))
        pre_tokens = pa.StringArray.from_buffers(
            len(starts) - 1, offsets, pa.py_buffer(data)
        )
        return pre_tokens, np.diff(np.searchsorted(starts, segment_offsets))

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters via the library, whose Unicode version may differ from Python's."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, example in (
                    (_LETTER, "a"),
                    (_DIGIT, "1"),
                    (_SYMBOL, "!"),
                )
                if len(self._splitter.pre_tokenize_str(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _WHITE)
        return self._kinds[code_points]

"""SentencePiece adapter for the two stages of `tokenizer`: pre-tokenization and encoding."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from casario.llm.arrays import Tokens, to_numpy

# Represents a space in normalised text.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*")
_CROSS_WORD_PATTERN = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}")


class SentencePieceTokenizer:
    """Tokenizer backed by a serialised model. A pre-token is a word with its leading spaces."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)

    def keeps_words_apart(self) -> bool:
        """Check that words encode independently of context, as two-stage tokenization requires."""
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        return self._model.normalize("a") == f"{_SPACE_MARKER}a" and not any(
            map(_CROSS_WORD_PATTERN.search, pieces)
        )

    def split(self, texts: pa.Array) -> Tokens:
        """Split the texts into pre-tokens."""
        words = [
            _WORD_PATTERN.findall(self._model.normalize(text))
            for text in to_numpy(texts)
        ]
        word_lists = pa.array(words, pa.list_(pa.string()))
        return Tokens.of(
            word_lists.flatten(), to_numpy(pc.list_parent_indices(word_lists))
        )

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token count of each pre-token produced by `split`."""
        return pc.list_value_length(self.encode(pre_tokens)).cast(pa.int64())

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token produced by `split`."""
        # The model prepends a space to any non-empty text, so strip the first space marker.
        space_only_ids = [self._model.piece_to_id(_SPACE_MARKER)]
        ids = [
            self._model.encode(word[1:]) or space_only_ids
            for word in to_numpy(pre_tokens)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

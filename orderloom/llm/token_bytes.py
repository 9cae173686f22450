"""A common interface to Hugging Face and SentencePiece tokenizers that maps texts to token ids and ids to bytes."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from orderloom.llm.tasks import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    expand_ranges,
    lengths_to_offsets,
)
from orderloom.llm.tokenizing import WordCache, flatten_token_ids, library_encoder

_PIECE_SPACE = "▁"
_WORDS_PER_CALL = 100
# A model that round-trips this text does not normalise or trim its input, and has a piece for every byte.
_ROUND_TRIP_TEST_TEXT = "  A\tﬁ Ａé ​\x01\U0010fffd  "


@dataclass(frozen=True)
class ByteTokenizer:
    """``encode`` tokenizes texts after adding a prefix space. ``tokens`` maps each token id to its bytes."""

    encode: Callable[[pa.Array], pa.ListArray]
    tokens: pa.Array

    def spell(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = flatten_lists(encoded)
        data, byte_offsets = flatten_bytes(self.tokens.take(ids))
        return to_binary_array(data, byte_offsets[offsets])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the token boundaries, from 0 to the total length."""
        return lengths_to_offsets(pc.binary_length(self.tokens).to_numpy()[ids])


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def _load_byte_level(definition: str) -> ByteTokenizer:
    # Visible Latin-1 characters represent their own bytes. Other bytes map, in order, to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_latin1 = dict(enumerate(remapped_bytes, start=256))
    id_to_token = {
        token_id: token
        for token, token_id in json.loads(definition)["model"]["vocab"].items()
    }
    tokens = [
        id_to_token.get(i, "").translate(to_latin1).encode("latin-1", "replace")
        for i in range(max(id_to_token) + 1)
    ]
    encode = library_encoder(definition)
    return ByteTokenizer(
        lambda texts: encode(add_prefix_space(texts)), pa.array(tokens, pa.binary())
    )


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_control(token_id) or model.is_unknown(token_id):
        return b""
    return (
        bytes.fromhex(piece[3:5])
        if model.is_byte(token_id)
        else piece.replace(_PIECE_SPACE, " ").encode()
    )


def _with_word_cache(tokenizer: ByteTokenizer) -> ByteTokenizer:
    """Add a word cache without changing the ids. Texts are split between bytes that are never adjacent in a piece."""
    data, offsets = flatten_bytes(tokenizer.tokens)
    inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
    can_split = np.ones((256, 256), bool)
    can_split[data[inner_positions - 1], data[inner_positions]] = False
    separator_candidates = np.flatnonzero(
        (can_split.all(axis=0) & can_split.all(axis=1))[:128]
    )
    can_split[:, 0x80:0xC0] = False
    if not len(separator_candidates):
        return tokenizer
    separator = bytes([separator_candidates[-1]])

    def find_split_points(text: np.ndarray, _: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[1:-1] = can_split.ravel().take(
            text[:-1].astype(np.uint16) << 8 | text[1:]
        )
        return is_boundary

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches to reduce per-call overhead, joined by a separator byte that never merges."""
        batches = [
            separator + separator.join(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = flatten_lists(tokenizer.encode(pa.array(batches, pa.string())))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(
            lengths + 1 + (np.arange(len(words)) % _WORDS_PER_CALL == 0)
        )
        token_indices, word_offsets = expand_ranges(
            *np.searchsorted(tokenizer.ends(ids), [word_ends - lengths, word_ends])
        )
        return ids[token_indices], word_offsets

    cache = WordCache(encode_words, safe_cuts=find_split_points)
    tokens = tokenizer.tokens
    return ByteTokenizer(
        lambda texts: cache(
            add_prefix_space(pc.replace_substring(texts, _PIECE_SPACE, " "))
        ),
        tokens,
    )


def _load_sentencepiece(definition: bytes) -> ByteTokenizer:
    model = SentencePieceProcessor(model_proto=definition)
    tokens = pa.array(
        [_piece_bytes(model, token_id) for token_id in range(model.vocab_size())],
        pa.binary(),
    )
    tokenizer = ByteTokenizer(
        lambda texts: to_list_array(
            *flatten_token_ids([model.encode(text) for text in texts.to_pylist()])
        ),
        tokens,
    )
    is_lossless = (
        tokenizer.spell(tokenizer.encode(pa.array([_ROUND_TRIP_TEST_TEXT])))[0].as_py()
        == f" {_ROUND_TRIP_TEST_TEXT}".encode()
    )
    return _with_word_cache(tokenizer) if is_lossless else tokenizer


def load_tokenizer(definition: bytes) -> ByteTokenizer:
    """Load the contents of a byte-level ``tokenizer.json`` or a SentencePiece model that adds its own prefix space.

    Special tokens are not added, and any in the input are treated as plain text. Texts must not be empty.
    """
    return (
        _load_byte_level(definition.decode())
        if definition.startswith(b"{")
        else _load_sentencepiece(definition)
    )

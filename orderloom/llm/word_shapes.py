"""Vectorised tokenisation, with word-shape features for each token and its context window.

A token is a run of alphanumeric characters or any other single non-whitespace character. Its shape encodes its
character classes (or which symbol it is) and whether it directly follows the previous token, without whitespace.
Each line is a separate sequence.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.tasks import flatten_bytes, lengths_to_offsets

# A word's form is a bitmask of the first four flags. Each symbol has its own form code, starting at _SIGN.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_CAPITALISED = 8
_SIGN = 16
_FORM_COUNT = _SIGN + len(string.punctuation) + 1
_SPACE, _LINE_BREAK = 64, 128
_SHAPE_COUNT = 2 * _FORM_COUNT
_LENGTH_BUCKETS = 25
# A word's key is its lowercased prefix, packed as one byte per character.
_KEY_CHARS = 8
_KEY_MASKS = np.array(
    [2 ** (8 * chars) - 1 for chars in range(_KEY_CHARS + 1)], np.uint64
)

# Relative token positions used for the shape and word features.
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-3, -2, -1, 0, 1, 2)
_CONTEXT_RADIUS = max(map(abs, _SHAPE_OFFSETS + _WORD_OFFSETS))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return _SIGN + 1 + string.punctuation.find(character)


# Code points beyond these lookup tables are clipped to the last entry, which is classified as a symbol.
_FORM_BY_CODE_POINT = np.array(
    [_classify_character(chr(point)) for point in range(2**16)], np.uint8
)
_KEY_BYTE_BY_CODE_POINT = np.array(
    [ord(chr(point).lower()[0]) % 255 + 1 for point in range(2**16)], np.uint8
)


@dataclass(frozen=True)
class Tokens:
    """Token spans as code point offsets into the concatenated texts, with ``lines`` as offsets into the tokens.

    ``sizes`` combines form and length for tokens whose length is informative: numbers, codes and initials.
    """

    text_offsets: np.ndarray
    lines: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    shapes: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise ``texts``, which must not contain nulls."""
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        code_points = np.frombuffer(
            str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        forms = _FORM_BY_CODE_POINT.take(code_points, mode="clip")
        is_word = forms < _SIGN
        is_visible = forms < _SPACE
        mid_word = np.zeros(len(code_points) + 1, bool)
        mid_word[1:-1] = is_word[:-1] & is_word[1:]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(is_visible & ~mid_word[:-1])
        stops = np.flatnonzero(is_visible & ~mid_word[1:]) + 1
        line_offsets = np.unique(
            np.searchsorted(
                starts, np.append(np.flatnonzero(forms == _LINE_BREAK), text_offsets)
            )
        )

        forms *= is_visible
        forms[starts[forms[starts] == _UPPER]] = _CAPITALISED
        forms = np.bitwise_or.reduceat(forms, starts).astype(np.int32)
        lengths = stops - starts
        is_adjacent = starts == np.roll(stops, 1)
        is_adjacent[line_offsets[:-1]] = False
        has_size = (forms < _SIGN) & ((forms & ~_CAPITALISED) != _LOWER)
        sizes = (
            forms * _LENGTH_BUCKETS
            + np.minimum(lengths, _LENGTH_BUCKETS - 1).astype(np.int32)
        ) * has_size

        key_bytes = np.pad(
            _KEY_BYTE_BY_CODE_POINT.take(code_points, mode="clip"), (0, _KEY_CHARS)
        )
        windows = np.ndarray(len(code_points), "<u8", key_bytes, strides=(1,))
        keys = windows[starts] & _KEY_MASKS[np.minimum(lengths, _KEY_CHARS)]
        return cls(
            text_offsets,
            line_offsets,
            starts,
            stops,
            2 * forms + is_adjacent,
            sizes,
            keys,
        )

    def common_words(self, max_words: int, min_count: int) -> np.ndarray:
        """Return the sorted keys of the most frequent tokens, with a leading zero for out-of-vocabulary tokens."""
        keys, counts = np.unique(self.keys, return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:max_words]
        return np.pad(
            np.sort(keys[top_indices[counts[top_indices] >= min_count]]), (1, 0)
        )

    def features(
        self, line_offsets: np.ndarray, vocab: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return feature indices (one column per token) for consecutive lines, and the size of the feature space."""
        token_slice = slice(line_offsets[0], line_offsets[-1])
        lengths = np.diff(line_offsets)
        # Zero-pad between lines so that context positions beyond a line boundary read as zero.
        positions = np.arange(lengths.sum()) + np.repeat(
            _CONTEXT_RADIUS * np.arange(1, len(line_offsets)), lengths
        )

        def gather_context(
            values: np.ndarray, offsets: tuple[int, ...]
        ) -> list[np.ndarray]:
            padded = np.zeros(
                len(positions) + _CONTEXT_RADIUS * len(line_offsets), np.int32
            )
            padded[positions] = values
            return [
                padded[_CONTEXT_RADIUS + offset :].take(positions - _CONTEXT_RADIUS)
                for offset in offsets
            ]

        vocab_ids = np.searchsorted(vocab, self.keys[token_slice], "right") - 1
        shapes = gather_context(self.shapes[token_slice], _SHAPE_OFFSETS)
        groups = [
            (shapes, _SHAPE_COUNT),
            (
                [
                    shapes[1] * _SHAPE_COUNT + shapes[2],
                    shapes[2] * _SHAPE_COUNT + shapes[3],
                ],
                _SHAPE_COUNT**2,
            ),
            (
                gather_context(self.sizes[token_slice], _SHAPE_OFFSETS),
                _SIGN * _LENGTH_BUCKETS,
            ),
            (
                gather_context(
                    vocab_ids * (vocab[vocab_ids] == self.keys[token_slice]),
                    _WORD_OFFSETS,
                ),
                len(vocab),
            ),
        ]
        base_offsets = lengths_to_offsets(
            [cardinality for rows, cardinality in groups for _ in rows]
        ).astype(np.int32)
        return np.stack([row for rows, _ in groups for row in rows]) + base_offsets[
            :-1, None
        ], int(base_offsets[-1])

    def feature_batches(
        self, vocab: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield ``features`` for all tokens in batches of ``batch_size``, regardless of line length."""
        for start in range(0, len(self.starts), batch_size):
            line_offsets = np.unique(
                self.lines.clip(
                    start - _CONTEXT_RADIUS, start + batch_size + _CONTEXT_RADIUS
                )
            )
            yield self.features(line_offsets, vocab)[0][:, start - line_offsets[0] :][
                :, :batch_size
            ]

"""Language-agnostic, document-level text features, scaled so that no value is much larger than 1."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.gram_profile import NGRAM_SIZES, NgramProfile
from orderloom.llm.tasks import flatten_bytes, lengths_to_offsets
from orderloom.llm.words import combine_hashes, hash_words

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
    *string.punctuation,
)
_WORD_BUCKETS = 128
_STATISTIC_COUNT = 7

FEATURE_COUNT = (
    len(_CHARACTER_CLASSES) + _WORD_BUCKETS + _STATISTIC_COUNT + len(NGRAM_SIZES)
)


def _text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _count_by_text(values: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return one histogram row per text, for values in ``[0, n_bins)``."""
    flat_indices = np.repeat(np.arange(len(offsets) - 1) * n_bins, np.diff(offsets))
    flat_indices += values
    return np.bincount(flat_indices, minlength=(len(offsets) - 1) * n_bins).reshape(
        -1, n_bins
    )


def _count_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, in total and for the most frequent value. First occurrences are excluded."""
    keys, counts = np.unique(
        text_indices << 32 | hashes.astype(np.uint32), return_counts=True
    )
    text_indices = keys[counts > 1] >> 32
    duplicates = counts[counts > 1] - 1
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, text_indices, duplicates)
    return np.bincount(text_indices, duplicates, n_texts), max_duplicates


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lines).to_numpy()
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    return (
        _count_duplicates(
            line_ids, _text_indices(lengths_to_offsets(counts)), len(texts)
        )[0]
        / counts
    )


def _compute_statistics(
    texts: pa.Array, words: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    text_indices = _text_indices(offsets)
    totals = np.diff(offsets) + 1
    trigrams = combine_hashes([words[:-2], words[1:-1], words[2:]])
    in_same_text = text_indices[:-2] == text_indices[2:]
    is_consecutive_duplicate = (words[1:] == words[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return [
        np.log(totals) / 10,
        np.log1p(pc.binary_length(texts).to_numpy() / totals) / 3,
        *(
            duplicates / totals
            for duplicates in _count_duplicates(words, text_indices, len(texts))
        ),
        np.bincount(text_indices[1:][is_consecutive_duplicate], minlength=len(texts))
        / totals,
        _count_duplicates(
            trigrams[in_same_text], text_indices[2:][in_same_text], len(texts)
        )[0]
        / totals,
        _duplicate_line_ratio(texts),
    ]


def extract_text_features(texts: pa.Array, profile: NgramProfile) -> np.ndarray:
    """Return a row of ``FEATURE_COUNT`` features per text, computed independently of other texts.

    The features are the relative frequencies of character classes and hashed words; word count and mean word length;
    duplicate ratios for words, the most frequent word, consecutive words, trigrams and lines; and the familiarity
    scores of the text's character n-grams under ``profile``.
    """
    (data, offsets), (words, word_offsets) = flatten_bytes(texts), hash_words(texts)
    byte_counts = _count_by_text(data, offsets, 256)
    class_counts = np.stack(
        [
            byte_counts[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_CLASSES
        ],
        axis=1,
    )
    word_counts = _count_by_text(
        (words % np.uint64(_WORD_BUCKETS)).astype(np.intp), word_offsets, _WORD_BUCKETS
    )
    # Smooth the denominators, since frequencies from very short texts are noisy.
    n_bytes = np.diff(offsets)[:, None] + 10
    n_words = np.diff(word_offsets)[:, None] + 10
    ratios = np.sqrt(class_counts / n_bytes), word_counts / n_words
    return np.column_stack(
        [
            *ratios,
            *_compute_statistics(texts, words, word_offsets),
            *profile.familiarity(texts),
        ]
    )

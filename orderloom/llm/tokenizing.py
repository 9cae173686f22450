"""Corpus tokenization with a word-level cache, and its integration with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.tasks import (
    PerWorker,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from orderloom.sources.files import Folder

# Word cache memory limit per Python worker. Eviction briefly uses nearly twice this amount.
WORD_CACHE_BYTES = 32 * 2**20

_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_CHUNK_ENTRIES = 2**15
_CACHE_RETAIN_FRACTION = 0.75
_WORDS_PER_CALL = 100

# Character classes inferred from a single UTF-8 byte. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_LETTER, _DIGIT, _SIGN, _WHITE, _OTHER_VISIBLE, _UNKNOWN = range(6)
_BYTES_BY_CLASS = {
    _LETTER: string.ascii_letters.encode(),
    _DIGIT: string.digits.encode(),
    _SIGN: string.punctuation.encode(),
    _WHITE: b" \t\r\n",
    _OTHER_VISIBLE: bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
}
_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _UNKNOWN,
    )
    for byte in range(256)
)


def vocabulary_path(name: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file on the driver. Its text is later broadcast, so executors do not need the file."""
    folder, name = os.path.split(path)
    return Folder(spark, folder or ".").read_text(name)


def flatten_token_ids(
    encoded: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into values and offsets."""
    return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
        list(map(len, encoded))
    )


def _safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions, including the end, where splitting concatenated texts preserves their ids.

    Splitting is safe where a run of ASCII letters, digits or punctuation meets another class, unless a contraction
    could begin. It is also safe before the last whitespace character preceding a visible one in the same text, and
    after it unless it is a space, which belongs to the next word.
    """
    char_classes = np.frombuffer(data.tobytes().translate(_CLASS_BY_BYTE), np.uint8)
    before = char_classes[:-1]
    after = char_classes[1:]
    follows_whitespace, is_boundary = np.zeros((2, len(data) + 1), bool)
    follows_whitespace[1:-1] = (before == _WHITE) & (
        (after < _WHITE) | (after == _OTHER_VISIBLE)
    )
    follows_whitespace[offsets] = False
    is_boundary[1:-1] = (
        (before < _WHITE)
        & (after <= _WHITE)
        & (before != after)
        & (data[:-1] != ord("'"))
    )
    is_boundary[:-1] |= follows_whitespace[1:]
    is_boundary[1:] |= follows_whitespace[1:] & (data != ord(" "))
    return is_boundary


def _split_into_words(
    texts: pa.Array, safe_cuts: Callable[..., np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    is_boundary = safe_cuts(data, offsets)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _append_rows(table: pa.Table, rows: pa.RecordBatch) -> pa.Table:
    """Return the table with ``rows`` appended. Only a small final chunk is copied, to limit fragmentation."""
    chunks = table.to_batches()
    if chunks and len(chunks[-1]) < _CHUNK_ENTRIES:
        rows = pa.concat_batches([chunks.pop(), rows])
    return pa.Table.from_batches([*chunks, rows])


class WordCache:
    """An LRU cache that encodes texts word by word, passing only cache misses to ``encode_words``.

    Texts are split only where the standard byte-level BPE regex always starts a new match, so the ids are identical
    to those of the unsplit text. ``encode_words`` takes UTF-8 words and returns the ``flatten_token_ids`` format.
    Words and ids are stored in Arrow columns, using a quarter of the memory of a dict. Above ``limit_bytes``, the
    least recently used entries are evicted. Other tokenizer types can supply their own ``safe_cuts``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        limit_bytes: int = WORD_CACHE_BYTES,
        safe_cuts: Callable[[np.ndarray, np.ndarray], np.ndarray] = _safe_cuts,
    ):
        self._safe_cuts = safe_cuts
        self._encode_words = encode_words
        self._limit_bytes = limit_bytes
        self._entries = _CACHE_SCHEMA.empty_table()
        self._idle_calls = np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _split_into_words(texts, self._safe_cuts)
        dict_encoded = words.dictionary_encode()
        packed, offsets = flatten_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(packed.view(np.int32), offsets[text_offsets] // 4)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words. The hash table is built on ``words``, as the cache is much larger."""
        word_indices = pc.index_in(self._entries["word"], words)
        is_hit = word_indices.is_valid()
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        ids, offsets = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = to_binary_array(ids, 4 * offsets)
        packed = pa.concat_arrays(
            [*self._entries["ids"].filter(is_hit).chunks, new_ids]
        )
        self._remember(
            pa.record_batch([new_words, new_ids], _CACHE_SCHEMA), is_hit.to_numpy()
        )
        return packed.cast(pa.large_binary()).take(
            np.concatenate([hit_indices, miss_indices]).argsort()
        )

    def _remember(self, new_entries: pa.RecordBatch, is_hit: np.ndarray) -> None:
        self._entries = _append_rows(self._entries, new_entries)
        self._idle_calls = np.pad(
            (self._idle_calls + 1) * ~is_hit, (0, len(new_entries))
        )
        while len(self._entries) and self._entries.nbytes > self._limit_bytes:
            keep_mask = self._idle_calls < np.quantile(
                self._idle_calls, _CACHE_RETAIN_FRACTION, method="lower"
            )
            self._entries, self._idle_calls = (
                self._entries.filter(keep_mask),
                self._idle_calls[keep_mask],
            )
            self._entries = self._entries.combine_chunks()


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and definition["model"].get("type", "BPE") == "BPE"
        and not any(
            definition["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in definition["model"]["vocab"] for char in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def library_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids, using a word cache if the tokenizer definition allows it."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flatten_token_ids(
            [
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    if not _is_plain_byte_level(json.loads(definition)):
        return lambda texts: to_list_array(*encode(texts.to_pylist()))

    token_lengths = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches to reduce per-call overhead, joining them where the regex will split them again."""
        data, offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        is_batch_start = ~_safe_cuts(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = encode(
            to_binary_array(data, offsets[is_batch_start]).view(pa.string()).to_pylist()
        )
        return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)

    return WordCache(encode_words)


class HuggingFaceTokenizer:
    """Tokenizes documents using a ``tokenizer.json`` file and the ``tokenizers`` library."""

    def __init__(self, spark: SparkSession, path: str):
        definition = read_vocabulary(spark, path)
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        self._encoder = PerWorker(spark, library_encoder, definition)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``token_ids`` by encoding ``text`` without truncation. Null and empty texts yield no tokens.

        Special tokens are not added, and any in the input are treated as plain text.
        """
        encoder = self._encoder
        return docs.withColumn(
            "token_ids", map_texts(lambda texts: encoder.get()(texts), "array<int>")
        )

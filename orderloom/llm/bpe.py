"""Byte-level BPE on DataFrames: encoding with a finite-state transducer, and streaming decoding.

Rows are processed independently, so there is no shuffle and duplicate rows give duplicate results.
The vocabulary is broadcast, and each worker lazily builds the part of the transducer that its texts need.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tasks import (
    PerWorker,
    flatten_lists,
    map_texts,
    lengths_to_offsets,
    stream_texts,
)
from orderloom.llm.tokenizing import WordCache, read_vocabulary
from orderloom.llm.transducer import MAX_TRANSITIONS, Transducer
from orderloom.llm.utf8 import Utf8StreamDecoder

# Standard BPE pre-tokenization: contractions, letters, digits, symbols and whitespace. Merges never cross a split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and digits added after Unicode 16. tiktoken splits them as symbols.
_NEWER_THAN_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EEE
    11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""
_CACHE_BYTES = 12 * 2**20
_DECODE_BATCH_SIZE = 2048


def parse_ranks(text: str) -> dict[bytes, int]:
    """Parse a rank file, in which each line holds a base64-encoded token and its rank."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, text.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class Codec:
    """In-process BPE encoder and decoder."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._transducer = Transducer(ranks, max_transitions)
        self._split = regex.compile(SPLIT_PATTERN).findall
        newer_chars = (
            "["
            + re.sub(
                r"\s*([0-9A-F]+)\s*",
                lambda match: chr(int(match[1], 16)),
                _NEWER_THAN_UNICODE_16,
            )
            + "]"
        )
        self._has_newer = re.compile(newer_chars).search
        unicode_16_pattern = re.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{newer_chars}]", SPLIT_PATTERN
        )
        self._split_as_unicode_16 = regex.compile(unicode_16_pattern, regex.V1).findall
        self._memo = WordCache(self._encode_words, _CACHE_BYTES)
        # The last entry is the fallback for out-of-vocabulary ids.
        self._tokens = np.full(
            max(ranks.values()) + 2, "\N{REPLACEMENT CHARACTER}".encode(), object
        )
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._token_bytes = np.fromiter(map(len, self._tokens), np.int32)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The two patterns differ only on characters added after Unicode 16, and the default one is faster.
        split = (
            self._split_as_unicode_16
            if self._has_newer(b"".join(words).decode())
            else self._split
        )
        ids = self._transducer.encode(
            [piece.encode() for word in words for piece in split(word.decode())]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._memo(texts)

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of ids incrementally, yielding the characters each one completes, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int32).view(np.uint32), unknown_id)
            yield decoder.feed(b"".join(self._tokens[ids].tolist()))
        yield decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode one list of token ids to text."""
        chunks = (
            ids[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )
        return "".join(self.decode_stream(chunks))

    def encode_verified(self, texts: pa.Array) -> pa.ListArray:
        """Like ``encode``, but raise ``ValueError`` if the ids do not decode to the original text."""
        encoded = self.encode(texts)
        for ids, text in zip(_to_numpy_arrays(encoded), texts):
            if self.decode(ids) != text.as_py():
                raise ValueError(
                    f"The ids of the text that starts with {text.as_py()[:40]!r} do not decode to it"
                )
        return encoded


def _to_numpy_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    ids, offsets = flatten_lists(id_lists)
    return [ids[start:end] for start, end in pairwise(offsets.tolist())]


class BytePairEncoding:
    """A DataFrame tokenizer backed by a ``.tiktoken`` rank file. It has no special tokens.

    Each method preserves all rows and columns, but overwrites its output column if present. Empty input gives empty
    output. Each worker caches about ``max_transitions`` transducer transitions. A lower limit saves memory at the
    cost of speed and does not affect results.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_transitions: int = MAX_TRANSITIONS
    ):
        self._codec = PerWorker(
            spark, Codec, parse_ranks(read_vocabulary(spark, path)), max_transitions
        )

    def encode(self, docs: DataFrame, *, verify: bool = False) -> DataFrame:
        """Add ``token_ids`` by encoding each ``text`` in full, in linear time. Null text produces no ids.

        With ``verify``, each task decodes its ids and fails if the result differs from the original text.
        """
        codec = self._codec
        encode = Codec.encode_verified if verify else Codec.encode
        return docs.withColumn(
            "token_ids",
            stream_texts(lambda texts: encode(codec.get(), texts), "array<int>"),
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``text``. Null gives an empty string; unknown ids and invalid UTF-8 give U+FFFD."""
        codec = self._codec

        def decode_lists(id_lists):
            return pa.array(
                [codec.get().decode(ids) for ids in _to_numpy_arrays(id_lists)],
                pa.string(),
            )

        return docs.withColumn(
            "text", F.arrow_udf(decode_lists, "string")(F.array_compact("token_ids"))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode each ``text``, to audit a vocabulary without moving the ids out of the task.

        Adds the struct ``round_trip``: ``n_tokens``, ``ids_sha256`` of the ids as little-endian 32-bit
        integers, and ``decoded_sha256`` of the decoded text in UTF-8. Null is treated as an empty string.
        """
        codec = self._codec

        def compute_digests(texts: pa.Array) -> pa.Array:
            encoded = _to_numpy_arrays(codec.get().encode(texts))
            decode = codec.get().decode
            rows = [
                (
                    len(ids),
                    _sha256(ids.astype("<u4").tobytes()),
                    _sha256(decode(ids).encode()),
                )
                for ids in encoded
            ]
            fields = {
                "n_tokens": pa.int64(),
                "ids_sha256": pa.string(),
                "decoded_sha256": pa.string(),
            }
            return pa.array(rows, pa.struct(fields))

        digests = map_texts(
            compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
        )
        return docs.withColumn("round_trip", digests)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()

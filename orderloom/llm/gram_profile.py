"""Score how closely a text's spelling matches a reference sample, using hashed character n-grams.

Per-n-gram weights cannot be learned for n-grams absent from the labelled data, which is exactly what gibberish
consists of. A profile scores every n-gram by its frequency in the sample, so a single weight covers them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.tasks import flatten_bytes, iter_text_slices, sanitize_text

NGRAM_SIZES = (2, 3)

_BUCKET_BITS = 13
# Frequency assumed for an n-gram missing from the sample, relative to the mean bucket count.
_FLOOR = 0.01
# Log frequencies are scaled to the range of a text's other features.
_SCALE = 0.4
# A small sample may miss entire languages, so its scores are shrunk toward 0: by half at this many n-grams.
_HALF_CONFIDENCE_NGRAMS = 2**18
# Scores are multiplied by this and rounded to integers, so each text's sum is exact.
_QUANTIZATION_SCALE = 1024
# Short texts are noisy, so every text is smoothed with this many extra n-grams of average score.
_SMOOTHING_NGRAMS = 50


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the bucket of the n-gram starting at each byte, and the texts' offsets into those.

    A to Z are lowercased. Bucket 0 is used where no complete n-gram starts, and for one extra trailing entry. It is
    also used for n-grams containing a digit, because numbers carry no spelling information.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    windows = np.ndarray(len(data) + 1, "<u4", np.pad(data, (0, 4)), strides=(1,))
    is_digit = np.pad((data >= ord("0")) & (data <= ord("9")), (0, 4))
    for length in NGRAM_SIZES:
        # Multiplicative hashing, with 2**32 divided by the golden ratio as the multiplier.
        hashes = (windows & np.uint32(256**length - 1)) * np.uint32(0x9E3779B1)
        buckets = (hashes >> (32 - _BUCKET_BITS)).astype(np.uint16) + 1
        buckets[(offsets[1:, None] - np.arange(1, length)).clip(0)] = buckets[-1] = 0
        for shift in range(length):
            buckets[is_digit[shift : shift + len(buckets)]] = 0
        yield buckets, offsets


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the n-grams of ``texts`` per hash bucket, for each n-gram size."""
    return np.stack(
        [
            np.bincount(buckets, minlength=2**_BUCKET_BITS + 1)[1:]
            for buckets, _ in _hash_ngrams(texts)
        ]
    )


class NgramProfile:
    """Per-bucket n-gram scores, built from ``count_ngrams`` of a sample. An empty sample scores all buckets equally."""

    def __init__(self, counts: np.ndarray):
        log_freqs = np.log1p(counts / (1 + _FLOOR * counts.mean(axis=1, keepdims=True)))
        total = counts.sum(axis=1, keepdims=True)
        scores = (
            _SCALE
            * (log_freqs * total - (log_freqs * counts).sum(axis=1, keepdims=True))
            / (total + _HALF_CONFIDENCE_NGRAMS)
        )
        self._ratings = np.pad(
            np.round(scores * _QUANTIZATION_SCALE).astype(np.int16), ((0, 0), (1, 0))
        )

    @classmethod
    def of(cls, docs: DataFrame) -> NgramProfile:
        """Build a profile from the ``text`` column. Each partition is pre-aggregated to one count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.ravel(
                sum(
                    count_ngrams(texts)
                    for batch in batches
                    for texts in iter_text_slices(batch["text"])
                )
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
            )

        partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
            count_partition, "cell long, grams long"
        )
        buckets, totals = (
            column.to_numpy()
            for column in partial_counts.groupBy("cell").sum("grams").toArrow().columns
        )
        return cls(
            np.bincount(buckets, totals, len(NGRAM_SIZES) << _BUCKET_BITS).reshape(
                len(NGRAM_SIZES), -1
            )
        )

    def familiarity(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's mean score per n-gram size: about 0 if it resembles the sample, lower if less similar."""
        means = []
        for scores, (buckets, offsets) in zip(self._ratings, _hash_ngrams(texts)):
            sizes = np.diff(offsets)
            sums = np.add.reduceat(scores.take(buckets), offsets, dtype=np.int64)[:-1]
            means.append(
                sums * (sizes > 0) / (_QUANTIZATION_SCALE * (sizes + _SMOOTHING_NGRAMS))
            )
        return means


EMPTY_PROFILE = NgramProfile(np.zeros((len(NGRAM_SIZES), 2**_BUCKET_BITS)))

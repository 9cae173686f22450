"""Compute shingle sets and their MinHash signatures using one-permutation hashing (Li, Owen and Zhang, 2012).

Each shingle is hashed once. The hash range is split into bins, and the signature stores the minimum hash per bin.
Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own
probe sequence. The probability that two signatures match in a bin equals the Jaccard similarity of their sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from orderloom.llm.set_tiles import bitmap_word_counts, build_bitmaps
from orderloom.llm.tasks import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    matrix_to_list_array,
)
from orderloom.llm.words import combine_hashes, hash_words, mix64


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Sets with similarity ``s`` share no band with probability about ``(1 - s**band_bins) ** bands``.

    With the defaults, this false negative rate is 4e-6 at a similarity of 0.75 and 4e-9 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 64
    band_bins: int = 6

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
        """
        (word_hashes, offsets), pad_width = hash_words(texts), self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_width), 0)
        shingles = mix64(
            combine_hashes(
                padded[i : len(padded) - pad_width + i]
                for i in range(self.shingle_words)
            )
        )
        lengths = np.diff(offsets)
        starts = offsets[:-1] + pad_width * np.arange(len(lengths))
        sets = []
        for start, stop in zip(
            starts.tolist(),
            (starts + np.maximum(lengths - pad_width, lengths > 0)).tolist(),
        ):
            sorted_hashes = np.sort(shingles[start:stop])
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``bands * band_bins`` hashes per sorted set. Empty sets get all zeros."""
        n_bins = self.bands * self.band_bins
        hashes = np.concatenate([np.empty(0, np.uint64), *sets])
        bin_indices = (
            (hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)
        ).astype(np.intp)
        bin_indices += np.repeat(np.arange(len(sets)) * n_bins, list(map(len, sets)))
        min_positions = np.flatnonzero(np.diff(bin_indices, prepend=-1))
        signatures = np.zeros(len(sets) * n_bins, np.uint64)
        is_occupied = np.zeros((len(sets), n_bins), bool)
        signatures[bin_indices[min_positions]] = hashes[min_positions]
        is_occupied.ravel()[bin_indices[min_positions]] = True

        # Each bin probes its own permutation of all bins, so it finds an occupied one even for a single-shingle set.
        probes = (
            mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=0)
        )
        row_indices, empty_bins = np.nonzero(
            ~is_occupied & is_occupied.any(axis=1)[:, None]
        )
        row_starts = row_indices * n_bins
        for probe_targets in probes:
            source_indices = row_starts + probe_targets[empty_bins]
            found = is_occupied.ravel()[source_indices]
            signatures[(row_starts + empty_bins)[found]] = signatures[
                source_indices[found]
            ]
            row_starts = row_starts[~found]
            empty_bins = empty_bins[~found]
            if not len(empty_bins):
                break
        return signatures.reshape(len(sets), n_bins)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys: one row per set, with one hash per signature band."""
        bands = self.signatures(sets).reshape(len(sets), self.bands, self.band_bins)
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        return combine_hashes([band_ids, *bands.transpose(2, 0, 1)]).view(np.int64)

    def sketch(self) -> Column:
        """Return a struct column for ``text``: ``n_shingles``, a 128-bit set ``fingerprint`` and LSH ``buckets``."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            sizes = pa.array(map(len, sets), pa.int64())
            fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            columns = [sizes, fingerprints, matrix_to_list_array(self.buckets(sets))]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "fingerprint", "buckets"]
            )

        return map_texts(
            compute_sketches, "n_shingles long, fingerprint binary, buckets array<long>"
        )

    def full_set(self) -> Column:
        """Return a struct column with all ``shingles`` of ``text`` and their ``bitmap``."""

        def compute_full_sets(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            hashes = np.concatenate(sets).view(np.int64)
            sizes = np.array(list(map(len, sets)))
            widths = bitmap_word_counts(sizes)
            columns = to_list_array(hashes, lengths_to_offsets(sizes)), to_list_array(
                build_bitmaps(hashes, sizes, widths), lengths_to_offsets(widths)
            )
            return pa.StructArray.from_arrays(columns, ["shingles", "bitmap"])

        return map_texts(compute_full_sets, "shingles array<long>, bitmap array<long>")

"""Exact set similarity verification within one task, after pruning most pairs with a cheap bound.

The bound comes from the bitmap filter (Sandes, Teodoro and Melo, 2020). Every element flips one bit of its set's
bitmap, so shared elements cancel, and the bitmaps' Hamming distance is at most the size of the symmetric difference.
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from orderloom.llm.tasks import flatten_lists, expand_ranges, lengths_to_offsets

_ELEMENTS_PER_WORD = 32
_Numbers = TypeVar("_Numbers", np.ndarray, Column)


def bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the bitmap width in 64-bit words for each set size: a power of two, giving two to four bits per element."""
    return 2 ** np.ceil(np.log2(np.maximum(sizes / _ELEMENTS_PER_WORD, 1))).astype(
        np.int64
    )


def build_bitmaps(
    hashes: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Build the bitmaps of consecutive sets as a flat word array. XORing a bitmap's halves gives the half-width bitmap."""
    offsets = lengths_to_offsets(widths)
    words = np.zeros(offsets[-1], np.int64)
    word_indices = np.repeat(offsets[:-1], sizes) + (
        hashes >> 6 & np.repeat(widths - 1, sizes)
    )
    np.bitwise_xor.at(words, word_indices, 1 << (hashes & 63))
    return words


def is_similar(total_size: _Numbers, diff_size: _Numbers, min_percent: int) -> _Numbers:
    """Check whether Jaccard similarity reaches ``min_percent``, given the summed set sizes and symmetric difference size."""
    return (100 + min_percent) * diff_size <= (100 - min_percent) * total_size


class Tile:
    """Union-find over rows of ``component_id`` and ``shingles``, merging components as similar pairs are found.

    Rows already in the same component are never compared. ``compared`` counts the pairs verified on their full sets.
    """

    def __init__(self, rows: pa.Table, min_percent: int):
        self._hashes, self._offsets = flatten_lists(rows["shingles"].combine_chunks())
        self._sizes = np.diff(self._offsets)
        self._min_percent = min_percent
        encoded = pa.array(self._hashes).dictionary_encode()
        self._elements = encoded.indices.to_numpy()
        self._is_held = np.zeros(len(encoded.dictionary), bool)
        self._names, self._component_of = np.unique(
            rows["component_id"].to_numpy(), return_inverse=True
        )
        self._roots = np.arange(len(self._names))
        self.compared = 0

    def _unconnected(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            self._roots[self._component_of[candidates]]
            != self._roots[self._component_of[row]]
        ]

    def _similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self.compared += len(candidates)
        row_elements = self._elements[self._offsets[row] : self._offsets[row + 1]]
        element_indices, offsets = expand_ranges(
            self._offsets[candidates], self._offsets[candidates + 1]
        )
        self._is_held[row_elements] = True
        overlaps = np.add.reduceat(
            self._is_held[self._elements[element_indices]], offsets[:-1], dtype=np.int64
        )
        self._is_held[row_elements] = False
        total_sizes = self._sizes[row] + self._sizes[candidates]
        return candidates[
            is_similar(total_sizes, total_sizes - 2 * overlaps, self._min_percent)
        ]

    def link(self, row: int, candidates: np.ndarray) -> None:
        """Merge the component of ``row`` with those of all similar ``candidates``."""
        batch_size = 4
        while len(candidates := self._unconnected(row, candidates)):
            if len(matches := self._similar(row, candidates[:batch_size])):
                is_merged = np.zeros(len(self._roots), bool)
                is_merged[self._roots[self._component_of[np.append(matches, row)]]] = (
                    True
                )
                self._roots[is_merged[self._roots]] = is_merged.argmax()
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size

    def link_blocks(self, left: np.ndarray, right: np.ndarray | None) -> None:
        """Connect all similar rows between two blocks, or within one. Each pair's bitmaps are compared once."""
        width = 2 * int(bitmap_word_counts(self._sizes.mean()))
        bitmaps = (
            build_bitmaps(self._hashes, self._sizes, np.full(len(self._sizes), width))
            .view(np.uint64)
            .reshape(-1, width)
        )
        for i, row in enumerate(left):
            candidates = self._unconnected(row, left[:i] if right is None else right)
            hamming_distances = np.bitwise_count(
                bitmaps.take(candidates, axis=0) ^ bitmaps[row]
            ).sum(axis=1, dtype=np.int64)
            min_diffs = np.maximum(
                hamming_distances, np.abs(self._sizes[candidates] - self._sizes[row])
            )
            self.link(
                row,
                candidates[
                    is_similar(
                        self._sizes[row] + self._sizes[candidates],
                        min_diffs,
                        self._min_percent,
                    )
                ],
            )

    def links(self) -> pa.Table:
        """Return an edge from each merged component to its root, the smallest component id in its group."""
        is_merged = self._roots != np.arange(len(self._roots))
        return pa.table(
            {
                "doc_id": self._names[is_merged],
                "centre": self._names[self._roots[is_merged]],
            }
        )

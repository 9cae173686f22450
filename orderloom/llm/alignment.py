"""Token alignment between two tokenizers, for distilling a model into one with a different vocabulary.

Shared boundaries, the byte offsets where both tokenizers end a token, split a text into groups. They are found by
divide and conquer: an interval's token ends are probed from the midpoint outwards, and each is looked up in the other
tokenization by binary search. The first shared boundary splits the interval in two, and an interval with none is a
group. The search is vectorized over all intervals at the same depth, across many texts.

The last A token and last B token of a group form a link. Counting links over a corpus yields a vocabulary mapping.
"""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.tasks import (
    PerWorker,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    stream_texts,
)
from orderloom.llm.token_bytes import add_prefix_space, load_tokenizer
from orderloom.sources.files import Folder

# A pair of token ids is packed into one integer, with the first id shifted left by this many bits.
_ID_BITS = 20
# Separator after an id in the hash input: within an id list, between A and B ids, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


def _find_shared_boundary_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the A and B indices of a shared boundary near each ``a_ends`` interval's midpoint, or zeros if none."""
    boundaries = np.zeros((2, len(low)), np.intp)
    pending = np.arange(len(low))
    n_probed = 0
    while len(pending):
        probes = np.arange(n_probed, 2 * n_probed + 1)[:, None]
        a_idx = (
            (low + high) // 2 + np.where(probes % 2, probes + 1, -probes) // 2
        ).clip(low + 1, high - 1)
        b_idx = np.searchsorted(b_ends, offsets := a_ends[a_idx])
        is_shared = b_ends[b_idx] == offsets
        has_boundary = is_shared.any(axis=0)
        resolved = np.flatnonzero(has_boundary)
        nearest = is_shared[:, resolved].argmax(axis=0) if n_probed else 0
        boundaries[0, pending[resolved]], boundaries[1, pending[resolved]] = (
            a_idx[nearest, resolved],
            b_idx[nearest, resolved],
        )
        n_probed += len(probes)
        remaining = np.flatnonzero(~has_boundary & (n_probed < high - low - 1))
        pending = pending[remaining]
        low = low[remaining]
        high = high[remaining]
    return boundaries


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_known: np.ndarray, b_known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``a_ends`` and ``b_ends`` of all shared boundaries.

    ``a_known`` and ``b_known`` index the shared boundaries already known, and must include the first and last.
    """
    is_a_boundary = np.zeros(len(a_ends), bool)
    is_b_boundary = np.zeros(len(b_ends), bool)
    is_a_boundary[a_known] = is_b_boundary[b_known] = True
    low, high = a_known[:-1], a_known[1:]
    while len(splittable := np.flatnonzero(high - low > 1)):
        low, high = low[splittable], high[splittable]
        a_idx, b_idx = _find_shared_boundary_near_midpoint(a_ends, b_ends, low, high)
        is_a_boundary[a_idx] = is_b_boundary[b_idx] = True
        splits = np.stack([low, a_idx, high], axis=1).take(
            np.flatnonzero(a_idx), axis=0
        )
        low = splits[:, :2].ravel()
        high = splits[:, 1:].ravel()
    return np.flatnonzero(is_a_boundary), np.flatnonzero(is_b_boundary)


class _TokenizedBatch(NamedTuple):
    """One tokenizer's flattened token ``ids`` for a batch. ``texts`` and ``groups`` hold offsets into ``ids``."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray


class Aligner:
    """Aligns texts within a task, using two tokenizers loaded from their serialized definitions."""

    def __init__(self, a_definition: bytes, b_definition: bytes):
        self._tokenizers = load_tokenizer(a_definition), load_tokenizer(b_definition)
        if (
            vocab_size := max(len(tokenizer.tokens) for tokenizer in self._tokenizers)
        ) > 2**_ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**_ID_BITS} tokens")
        self._written_ids = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(vocab_size)
                for sep in _SEPARATORS
            ]
        )

    def _sides(
        self, texts: pa.Array
    ) -> tuple[_TokenizedBatch, _TokenizedBatch, np.ndarray]:
        """Return both tokenizations and each text's offset into the groups."""
        non_empty_rows = np.flatnonzero(pc.binary_length(texts).to_numpy())
        encodings = [
            tokenizer.encode(texts.take(non_empty_rows))
            for tokenizer in self._tokenizers
        ]
        expected = add_prefix_space(texts.take(non_empty_rows)).cast(pa.binary())
        is_lossless = pc.and_(
            *(
                pc.equal(tokenizer.spell(ids), expected)
                for tokenizer, ids in zip(self._tokenizers, encodings)
            )
        )
        n_aligned_before = np.searchsorted(
            non_empty_rows[is_lossless.to_numpy(zero_copy_only=False)],
            np.arange(len(texts) + 1),
        )
        ids, offsets = zip(
            *(flatten_lists(encoded.filter(is_lossless)) for encoded in encodings)
        )
        boundaries = find_shared_boundaries(
            *(
                tokenizer.ends(token_ids)
                for tokenizer, token_ids in zip(self._tokenizers, ids)
            ),
            *offsets,
        )
        a, b = (
            _TokenizedBatch(token_ids, bounds[n_aligned_before], groups)
            for token_ids, bounds, groups in zip(ids, offsets, boundaries)
        )
        return a, b, np.searchsorted(a.groups, a.texts)

    def groups(self, texts: pa.Array) -> pa.Array:
        """Return each text's aligned groups as structs of ``a_ids`` and ``b_ids``."""
        a, b, group_offsets = self._sides(texts)
        groups = pa.StructArray.from_arrays(
            [to_list_array(a.ids, a.groups), to_list_array(b.ids, b.groups)],
            ["a_ids", "b_ids"],
        )
        return pa.ListArray.from_arrays(pa.array(group_offsets, pa.int32()), groups)

    def _digests(self, a: _TokenizedBatch, b: _TokenizedBatch) -> list[str]:
        is_b = np.repeat(
            np.tile([False, True], len(a.groups) - 1),
            np.diff([a.groups, b.groups]).T.ravel(),
        )
        lookup_idx = np.empty(len(is_b), np.int32)
        bounds = a.texts + b.texts
        lookup_idx[~is_b], lookup_idx[is_b] = a.ids * len(_SEPARATORS), b.ids * len(
            _SEPARATORS
        )
        lookup_idx[a.groups[1:] + b.groups[:-1] - 1] += 1
        lookup_idx[a.groups[1:] + b.groups[1:] - 1] += 2
        lookup_idx[np.unique(bounds)[1:] - 1] += 1
        serialized, byte_offsets = flatten_bytes(self._written_ids.take(lookup_idx))
        parts = (
            serialized[start:stop]
            for start, stop in pairwise(byte_offsets[bounds].tolist())
        )
        return [hashlib.sha256(part).hexdigest() if len(part) else "" for part in parts]

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Compute each text's alignment summary. See ``TokenizerPair.summarise`` for the fields."""
        a, b, group_offsets = self._sides(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(group_offsets))
        links = (rows << _ID_BITS | a.ids[a.groups[1:] - 1]) << _ID_BITS | b.ids[
            b.groups[1:] - 1
        ]
        keys, counts = np.unique(links, return_counts=True)
        offsets = np.searchsorted(keys >> 2 * _ID_BITS, np.arange(len(texts) + 1))
        fields = {
            "n_a": np.diff(a.texts),
            "n_b": np.diff(b.texts),
            "n_groups": np.diff(group_offsets),
            "groups_sha256": pa.array(self._digests(a, b), pa.string()),
            "pairs": to_list_array(keys % 2 ** (2 * _ID_BITS), offsets),
            "links": to_list_array(counts.astype(np.int32), offsets),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizerPair:
    """Applies tokenizers A and B, each a byte-level ``tokenizer.json`` or a SentencePiece model, to DataFrames.

    Each ``text`` is encoded in full, with a prefix space and no special tokens. A text yields no tokens if it is null,
    empty, or does not round-trip byte for byte through both tokenizers. All rows are preserved, including duplicates
    and null ids, and empty input yields empty output. Neither texts nor token ids are shuffled.
    """

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        definitions = (
            Folder(spark, folder or ".").read_bytes(name)
            for folder, name in map(os.path.split, (a_path, b_path))
        )
        self._aligner = PerWorker(spark, Aligner, *definitions)

    def align(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``groups``: the shortest spans of ``a_ids`` and ``b_ids`` that decode to the same bytes."""
        aligner = self._aligner
        schema = "array<struct<a_ids: array<int>, b_ids: array<int>>>"
        return docs_df.withColumn(
            "groups", stream_texts(lambda texts: aligner.get().groups(texts), schema)
        )

    def summarise(self, docs_df: DataFrame) -> DataFrame:
        """Compute per-document alignment summaries without moving token ids out of the task.

        Keeps only ``doc_id`` from the input. Adds the token counts ``n_a`` and ``n_b``, ``n_groups``, and
        ``groups_sha256``, the hash of the ids serialized as ``a1,a2|b1;a3|b2,b3`` (an empty string if there are none).
        ``pairs`` holds the distinct linked id pairs and ``links`` their counts, for ``count_links`` and ``score_links``.
        """
        aligner = self._aligner
        schema = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, links array<int>"
        summary = stream_texts(lambda texts: aligner.get().summaries(texts), schema)
        return docs_df.select("doc_id", summary.alias("summary")).select(
            "doc_id", "summary.*"
        )


def count_links(summaries_df: DataFrame) -> DataFrame:
    """Count ``links`` per ``a_id`` and ``b_id``. ``is_best`` flags each B id's most frequent pairs, including ties.

    When two tokens end at the same offset, one is a suffix of the other. The row count is therefore roughly bounded
    by the total byte length of the tokens in both vocabularies, regardless of corpus size.
    """
    exploded_df = summaries_df.select(F.inline(F.arrays_zip("pairs", "links")))
    totals_df = exploded_df.groupBy("pairs").agg(F.sum("links").alias("links"))
    counts_df = totals_df.selectExpr(
        f"int(pairs >> {_ID_BITS}) AS a_id",
        f"int(pairs % {2**_ID_BITS}) AS b_id",
        "links",
    )
    return counts_df.withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def score_links(summaries_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace each document's ``pairs`` and ``links`` with link scores.

    ``n_links`` counts its links, ``n_best`` counts those flagged ``is_best``, and ``count_sum`` sums their corpus counts.
    ``counts_df`` comes from ``count_links``, so its size is bounded and it is broadcast. Missing pairs count as 0.
    """
    a_ids, b_ids, totals, is_best = (
        counts_df.select("a_id", "b_id", "links", "is_best").toArrow().columns
    )
    pair_keys = a_ids.to_numpy().astype(np.int64) << _ID_BITS | b_ids.to_numpy()
    lookup = np.stack([pair_keys, is_best.to_numpy(), totals.to_numpy()])[
        :, pair_keys.argsort()
    ]
    lookup_bc = summaries_df.sparkSession.sparkContext.broadcast(
        np.hstack([[[-1], [0], [0]], lookup])
    )

    def score_batch(pair_lists, link_lists):
        (pairs, offsets), (links, _) = flatten_lists(pair_lists), flatten_lists(
            link_lists
        )
        idx = np.searchsorted(lookup_bc.value[0], pairs, "right") - 1
        idx *= lookup_bc.value[0, idx] == pairs
        sums = [
            np.diff(lengths_to_offsets(links * weight)[offsets])
            for weight in (1, lookup_bc.value[1, idx], lookup_bc.value[2, idx])
        ]
        return pa.StructArray.from_arrays(sums, ["n_links", "n_best", "count_sum"])

    scores = F.arrow_udf(score_batch, "n_links long, n_best long, count_sum long")(
        "pairs", "links"
    )
    return summaries_df.withColumn("rating", scores).select(
        *summaries_df.drop("pairs", "links").columns, "rating.*"
    )

"""Exact top-k lexical search with BM25 scoring in integer arithmetic.

Queries are broadcast in size-bounded blocks, so documents are never shuffled:

1. A single scan records each document's length and its term frequencies for the block's vocabulary.
2. These are aggregated into corpus statistics, so scores are comparable across partitions.
3. Each task builds impact lists from its documents, one bounded shard at a time, and searches them with the Best
   Position Algorithm. Each query's current k-th score carries over between shards.
4. Only each task's top k hits per query are shuffled, then merged in two stages.

A large corpus is searched in waves of files, each many times larger than all previous waves combined. A query's k-th
score after one wave is a lower bound on its final k-th score, so it is used as the threshold for the next. Later tasks
therefore terminate earlier and emit only documents that can still reach the top k, rather than k per query and task.

Frequent terms cause no key skew, and postings are never sent over the network.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.best_position import ImpactLists, Ranking
from orderloom.llm.tasks import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    map_texts,
    sanitize_text,
)
from orderloom.operators.joins import broadcast_join_if_fits, union_all
from orderloom.operators.ordered import with_running_aggregates, total_before
from orderloom.operators.parallelism import estimate_size_bytes
from orderloom.session import ScratchSpace, checkpoint_to_parquet

# Approximate size limit for one block's query texts and results. Each block requires a full scan of the documents.
QUERY_BLOCK_BYTES = 32 * 2**20
SHARD_ENTRIES = 2**20
# Approximate size limit for the stored term counts in the first wave, which has no score threshold.
FIRST_WAVE_BYTES = 2**30

_WAVE_GROWTH = 16
_BYTES_PER_RESULT = 16
_MERGE_FAN_IN = 1024
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Lowercase ASCII letters and map separators to zero bytes.
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + bytes(len(_SEPARATORS)),
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1_tenths`` controls term frequency saturation and ``b_percent`` length normalisation."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1000."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def dampers(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length normalisation factors for ``saturations``. Intermediate products may exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def saturations(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return all terms in order, along with the row index of each."""
    data, offsets = flatten_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_term = normalised > 0
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    terms_per_text = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    term_offsets = np.flatnonzero(np.append(is_term_start[in_term], True))
    return to_binary_array(normalised[in_term], term_offsets), np.repeat(
        np.arange(len(texts)), terms_per_text
    )


def _count_per_owner(
    group_ids: np.ndarray, terms: np.ndarray, n_groups: int
) -> tuple[np.ndarray, ...]:
    """Count terms per group (document or query). Return the distinct term ids, their counts and the group offsets."""
    keys, counts = np.unique(
        group_ids.astype(np.int64) << 32 | terms, return_counts=True
    )
    return (
        keys.astype(np.int32),
        counts.astype(np.int32),
        np.searchsorted(keys >> 32, np.arange(n_groups + 1)),
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries: their ``item_ids``, a shared ``vocabulary``, and each query's terms as indices into it."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: list[np.ndarray]

    @classmethod
    def gather(cls, queries: DataFrame) -> _QueryBlock:
        item_ids, texts = (
            column.combine_chunks()
            for column in queries.select("item_id", "text").toArrow().columns
        )
        encoded_ids, (tokens, row_indices) = item_ids.dictionary_encode(
            null_encoding="encode"
        ), _split_terms(texts)
        encoded_tokens = tokens.dictionary_encode()
        query_indices = encoded_ids.indices.to_numpy()[row_indices]
        terms, _, offsets = _count_per_owner(
            query_indices,
            encoded_tokens.indices.to_numpy(),
            len(encoded_ids.dictionary),
        )
        return cls(
            encoded_ids.dictionary,
            encoded_tokens.dictionary,
            [terms[start:stop] for start, stop in pairwise(offsets)],
        )


def _query_blocks(
    queries: DataFrame, k: int, block_bytes: int
) -> Iterator[_QueryBlock]:
    queries = queries.select("item_id", sanitize_text("text").alias("text"))
    size_bytes = F.sum(
        F.octet_length("text") + F.lit(k * _BYTES_PER_RESULT).cast("long")
    ).alias("room")
    if (queries.agg(size_bytes).first()[0] or 0) <= block_bytes:
        yield _QueryBlock.gather(queries)
        return
    query_offsets = with_running_aggregates(
        queries.groupBy("item_id").agg(size_bytes),
        order=["item_id"],
        start=total_before("room"),
    )
    assignments = checkpoint_to_parquet(
        query_offsets.selectExpr("item_id", f"start DIV {block_bytes} AS block")
    )
    for [block_id] in assignments.select("block").distinct().collect():
        yield _QueryBlock.gather(
            broadcast_join_if_fits(
                queries, assignments.where(F.col("block") == block_id), "item_id"
            )
        )


def _shards(
    batches: Iterator[pa.RecordBatch], shard_entries: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the documents into shards of approximately ``shard_entries`` postings."""
    buffer, buffered_entries = [], 0
    for batch in batches:
        cumulative_entries = buffered_entries + np.cumsum(
            pc.list_value_length(batch["terms"]).to_numpy()
        )
        split_points = [
            0,
            *(
                np.flatnonzero(np.diff(cumulative_entries // shard_entries, prepend=0))
                + 1
            ).tolist(),
        ]
        for start, stop in pairwise(split_points):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
        buffer.append(batch[split_points[-1] :])
        buffered_entries = cumulative_entries[-1] % shard_entries
    if buffer:
        yield pa.concat_batches(buffer)


def _keep_top_k(hits: DataFrame, k: int, *group_cols: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item_id", *group_cols).orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length``, the vocabulary ``terms`` it contains, and their ``counts``."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        tokens, row_indices = _split_terms(texts)
        term_ids = pc.index_in(tokens, vocabulary_bc.value)
        doc_indices = row_indices[term_ids.is_valid().to_numpy(zero_copy_only=False)]
        terms, counts, offsets = _count_per_owner(
            doc_indices, term_ids.drop_null().to_numpy(), len(texts)
        )
        columns = [
            np.bincount(row_indices, minlength=len(texts)),
            to_list_array(terms, offsets),
            to_list_array(counts, offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["length", "terms", "counts"])

    counts_col = map_texts(
        count_batch, "length long, terms array<int>, counts array<int>"
    ).alias("counted")
    return (
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), counts_col)
        .select("doc_id", "counted.*")
    )


def _split_into_waves(stored: DataFrame, first_wave_bytes: int) -> list[DataFrame]:
    """Split a stored table into geometrically growing waves. Splitting by file means the table is read only once."""
    size_bytes = estimate_size_bytes(stored)
    bounds = [0, 1]
    while size_bytes > first_wave_bytes * bounds[-1]:
        bounds.append(_WAVE_GROWTH * bounds[-1])
    file_bucket = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(bounds[-1]))
    return [
        stored.where(file_bucket.between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]


def _score_thresholds(top_k: DataFrame, item_ids: pa.Array, k: int) -> np.ndarray:
    """Return each query's k-th score, or 0 if it has fewer than ``k`` results."""
    kth_hits = top_k.where(F.col("rank") == k).select("item_id", "score").toArrow()
    return (
        kth_hits["score"]
        .take(pc.index_in(item_ids, kth_hits["item_id"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )


def _build_searcher(
    term_counts: DataFrame, block: _QueryBlock, k: int, bm25: Bm25, shard_entries: int
) -> Callable[[DataFrame, np.ndarray], DataFrame]:
    """Build a function that searches a subset of ``term_counts`` with corpus-wide statistics and score thresholds."""
    n_docs, n_terms = term_counts.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    term_stats = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(block.vocabulary), np.int64)
    doc_freqs[term_stats["term"].to_numpy()] = term_stats["count"].to_numpy()
    broadcast = term_counts.sparkSession.sparkContext.broadcast
    weights_bc = broadcast(bm25.weights(doc_freqs, n_docs))
    queries_bc = broadcast((block.item_ids, block.terms))

    def build_impact_lists(shard: pa.RecordBatch) -> ImpactLists:
        (terms, offsets), (counts, _) = flatten_lists(shard["terms"]), flatten_lists(
            shard["counts"]
        )
        row_indices = np.repeat(np.arange(len(shard)), np.diff(offsets))
        length_norms = bm25.dampers(shard["length"].to_numpy(), n_docs, n_terms)
        impacts = weights_bc.value[terms] * bm25.saturations(
            counts, length_norms[row_indices]
        )
        postings = (values[impacts > 0] for values in (row_indices, terms, impacts))
        return ImpactLists(shard["doc_id"].to_numpy(), *postings, len(weights_bc.value))

    def search_partition(
        batches: Iterator[pa.RecordBatch], thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        item_ids, term_lists = queries_bc.value
        rankings = [Ranking(floor=threshold) for threshold in thresholds.tolist()]
        for impact_lists in map(build_impact_lists, _shards(batches, shard_entries)):
            rankings = [
                impact_lists.search(terms, k, ranking)
                for terms, ranking in zip(term_lists, rankings)
            ]
        query_indices = np.repeat(
            np.arange(len(rankings)), [len(ranking.scores) for ranking in rankings]
        )
        doc_ids, scores = map(
            np.concatenate,
            zip(
                *(
                    (ranking.doc_ids, ranking.scores)
                    for ranking in [Ranking(), *rankings]
                )
            ),
        )
        yield pa.record_batch(
            {
                "item_id": item_ids.take(query_indices),
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    def search(wave: DataFrame, thresholds: np.ndarray) -> DataFrame:
        schema = from_arrow_schema(
            pa.schema(
                {"item_id": block.item_ids.type, "doc_id": "int64", "score": "int64"}
            )
        )
        thresholds_bc = broadcast(thresholds)
        hits = wave.where("size(terms) > 0").mapInArrow(
            lambda batches: search_partition(batches, thresholds_bc.value), schema
        )
        grouped_hits = hits.withColumn(
            "tasks", F.expr(f"spark_partition_id() DIV {_MERGE_FAN_IN}")
        )
        return _keep_top_k(grouped_hits, k, "tasks")

    return search


def search_documents(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    *,
    block_bytes: int = QUERY_BLOCK_BYTES,
    shard_entries: int = SHARD_ENTRIES,
    first_wave_bytes: int = FIRST_WAVE_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` needs ``item_id`` and ``text``, and ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Query terms are deduplicated. Ties are broken by ascending ``doc_id``.

    Null and empty texts have no terms and are excluded from the corpus statistics, as are documents with a null id.
    Documents with duplicate ids are separate candidates. Queries with the same id, including null, are merged into
    one query. If either input is empty, the result is empty. Block, shard and wave sizes do not affect the result.
    """
    if min(k, first_wave_bytes) < 1:
        raise ValueError("k and first_wave_bytes must be at least 1")
    results = []
    for block in _query_blocks(queries, k, block_bytes):
        with ScratchSpace(docs.sparkSession) as scratch:
            term_counts = scratch.write(_count_terms(docs, block.vocabulary))
            search = _build_searcher(term_counts, block, k, bm25, shard_entries)
            first_wave, *later_waves = _split_into_waves(term_counts, first_wave_bytes)
            top_k = _keep_top_k(
                search(first_wave, np.zeros(len(block.item_ids), np.int64)), k
            )
            for wave in later_waves:
                top_k = scratch.write(top_k)
                top_k = _keep_top_k(
                    top_k.union(
                        search(wave, _score_thresholds(top_k, block.item_ids, k))
                    ),
                    k,
                )
            results.append(checkpoint_to_parquet(top_k))
    return union_all(results)

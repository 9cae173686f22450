"""Detect and remove benchmark contamination in training documents, using only built-in Spark operators.

The benchmark is split into windows of consecutive words, and the set of their hashes is broadcast. Every
document window is probed against it without a shuffle. Only the hits continue downstream, where they are
verified by exact match and aggregated per document. A set too large to broadcast is replaced by a fixed-size
Bloom filter, whose few false positives are removed by the same verification.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text has no words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    bloom_anti_join,
    fits_broadcast,
    bloom_join,
    join_many_to_one,
    broadcast_join_if_fits,
    union_all,
)
from orderloom.session import ScratchSpace, checkpoint_to_parquet

WINDOW_WORDS = 10
# Number of 64-bit Bloom filter cells. With ten million benchmark windows, the false positive rate is about 1 in 80.
FILTER_CELLS = 2**21

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# List characters individually: Java regex uses a lookup table for those, but tests ranges sequentially.
_ANY_SEPARATOR = "".join(f"\\x{ord(char):02x}" for char in _SEPARATORS)
_WORD_PATTERN = f"[^{_ANY_SEPARATOR}]+"
# Rows are keyed by both id and text hash, so ids may be null or duplicated.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Words are never empty, so the empty string is a safe end-of-text sentinel. Its position gives the word count.
_END_MARKER = ""


def _split_words() -> Column:
    normalized = F.translate(
        "text", ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalized, " "), "")


def _window_hash(words: str) -> Column:
    return F.xxhash64(words)


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window, with its words as ``gram``, its ``hash`` and its source ``items``."""
    items = benchmark.select(
        F.expr("coalesce(CAST(item_id AS string), '') AS item"),
        _split_words().alias("words"),
    )
    return (
        items.selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) AS start",
        )
        .selectExpr("item", f"slice(words, start + 1, {window_words}) AS gram")
        .filter("size(gram) > 0")
        .groupBy("gram")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("hash", _window_hash("gram"))
    )


def _document_windows(
    docs: DataFrame, windows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``start``, words (``seen``) and ``hash`` of each document window that could match ``windows``."""
    # Spark adds an empty-array filter before a non-outer explode, which would split every text twice.
    positions = docs.selectExpr("*", "posexplode_outer(words) AS (start, word)")
    # Short items make window lengths vary. At each position, try only the lengths of windows starting with that word.
    lengths = F.collect_set(F.size("gram")).alias("lengths")
    if fits_broadcast(
        first_words := scratch.write(
            windows.groupBy(F.expr("gram[0] AS word")).agg(lengths)
        )
    ):
        positions = positions.join(F.broadcast(first_words), "word")
    else:
        positions = positions.withColumn(
            "lengths", F.lit(windows.agg(lengths).first()[0])
        )
    return (
        positions.withColumn("length", F.explode(F.col("lengths").cast("array<int>")))
        .filter("start + length <= size(words)")
        .selectExpr(
            *_DOCUMENT_KEY, "start", "length", "slice(words, start + 1, length) AS seen"
        )
        .withColumn("hash", _window_hash("seen"))
    )


def _probe(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Keep the rows whose ``hash`` is in ``hashes``, without shuffling them. May include a few false positives."""
    if fits_broadcast(hashes):
        return rows.join(F.broadcast(hashes), "hash", "left_semi")
    # The low bits of a hash select a Bloom filter cell, and its high bits select three bits in that cell.
    cell = f"pmod(hash, {FILTER_CELLS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (46, 52, 58)
    )
    bloom_filter = hashes.groupBy(F.expr(cell).alias("cell")).agg(
        F.expr(f"bit_or({mask}) AS bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{cell} = cell AND (({mask}) & ~bits) = 0"),
        "left_semi",
    )


def _verified_hits(
    docs: DataFrame, windows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    candidates = _probe(
        _document_windows(docs, windows, scratch), scratch.write(windows.select("hash"))
    )
    ngrams = windows.selectExpr("hash", "gram AS seen", "items")
    if fits_broadcast(ngrams):
        return candidates.join(F.broadcast(ngrams), ["hash", "seen"])
    # A passage can repeat across documents and within one, so the row id combines document key and position.
    materialized = scratch.write(
        candidates.withColumn("place", F.xxhash64(*_DOCUMENT_KEY, "start"))
    )
    return join_many_to_one(materialized, ngrams, ["hash", "seen"], row_id="place")


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits (``start``, ``length``, ``items``) into ``n_hit``, ``spans`` and ``items`` per document."""
    hit_positions = F.collect_set(F.expr("sequence(start, start + length - 1)"))
    grouped = hits.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )
    span_starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans = f"zip_with({span_starts}, {span_ends}, (a, b) -> named_struct('first', a, 'last', b)) AS spans"
    return grouped.selectExpr(
        *_DOCUMENT_KEY, "CAST(size(hit) AS long) AS n_hit", spans, "items"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per document containing a window of the benchmark's ``text``, so it can be dropped or cleaned.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Each row has
    ``n_hit``, the number of words covered by any match; their ``spans``, as 0-based ``first`` and ``last`` word
    positions; and the matched ``items``, sorted as strings. A null ``item_id`` becomes the empty string, and items
    that share an id count once. If the benchmark is too large to broadcast, hits are verified with a salted join.
    If either input is empty, the result is empty.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.write(_benchmark_windows(benchmark, window_words))
        hits = _verified_hits(
            docs.select(*_document_key_columns(), _split_words().alias("words")),
            windows,
            scratch,
        )
        return checkpoint_to_parquet(_aggregate_hits(hits))


def report_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``find_contamination`` results for every row of ``docs``.

    Clean rows get an ``n_hit`` of 0 and empty arrays. Each text is read once, regardless of length. Null ids and
    duplicate rows are kept, other columns are ignored, and empty input gives empty output. With an empty benchmark,
    all rows are clean.
    """
    spark = docs.sparkSession
    end_window = (
        spark.range(1)
        .select(F.array(F.lit(_END_MARKER)).alias("gram"))
        .withColumn("hash", _window_hash("gram"))
    )
    tokenized = docs.select(
        *_document_key_columns(),
        F.array_append(F.coalesce(_split_words(), F.array()), _END_MARKER).alias(
            "words"
        ),
    )
    with ScratchSpace(spark) as scratch:
        windows = scratch.write(
            union_all([_benchmark_windows(benchmark, window_words), end_window])
        )
        hits = checkpoint_to_parquet(
            _verified_hits(tokenized, windows, scratch).select(
                *_DOCUMENT_KEY, "start", "length", "items"
            )
        )
    found = checkpoint_to_parquet(_aggregate_hits(hits.filter("items IS NOT NULL")))
    return broadcast_join_if_fits(
        hits.filter("items IS NULL").drop("items"), found, _DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "CAST(start AS long) AS n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Return the rows with no hits, preserving duplicates and all columns regardless of their names."""
    packed = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    return bloom_anti_join(packed, found, _DOCUMENT_KEY).select("row.*")


def cut_contaminated_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, preserving all rows and other content."""
    packed = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    joined = bloom_join(
        packed, found.select(*_DOCUMENT_KEY, "spans"), _DOCUMENT_KEY, "left"
    )
    pieces = F.regexp_extract_all(
        "row.text", F.lit(f"{_WORD_PATTERN}[{_ANY_SEPARATOR}]*"), 0
    )
    clean_parts = F.expr(
        """zip_with(
            concat(array(-1), spans.last), concat(spans.first, array(size(pieces))),
            (before, after) -> array_join(slice(pieces, before + 2, after - before - 1), ''))"""
    )
    clean_text = F.concat(
        F.regexp_extract("row.text", f"^[{_ANY_SEPARATOR}]*", 0),
        F.array_join(clean_parts, ""),
    )
    tokenized = joined.withColumn("pieces", F.when(F.col("spans").isNotNull(), pieces))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(clean_text)
    return tokenized.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )

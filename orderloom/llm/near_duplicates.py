"""Near-duplicate document clustering with MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. Each bucket member is paired with the bucket's centre, so ``n`` members produce ``n - 1`` candidates. A bitmap
   filter prunes most dissimilar pairs. The rest become edges if their full sets meet the similarity threshold.
3. Two members can be similar even if neither is similar to the centre. Members of buckets that still span several
   components are rebucketed by their rarest shingles (prefix filtering). Similar sets are guaranteed to share one of
   those (Xiao, Wang, Lin and Yu, 2008), while texts that only share boilerplate share none. These documents are
   packed into blocks, and two blocks are compared if a bucket has an unconnected pair that spans them.

Full shingle sets are never shuffled per pair. They are sent once to each bounded-size tile that needs them, and tiles
emit only edges. Bucket sizes are not capped, and no pair that shares a bucket is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import label_components
from orderloom.llm.minhash import MinHash
from orderloom.llm.row_masks import anti_join_with_masks, semi_join_with_masks
from orderloom.llm.set_tiles import Tile, is_similar
from orderloom.llm.tasks import flatten_lists, expand_ranges
from orderloom.operators.joins import (
    ForeignKey,
    bloom_join,
    join_many_to_one,
    broadcast_join_if_fits,
)
from orderloom.operators.ordered import with_running_aggregates, total_before
from orderloom.operators.parallelism import shuffle_partitions
from orderloom.session import ScratchSpace, checkpoint_to_parquet

MIN_PERCENT = 75
# Approximate maximum number of shingles per block. A tile holds one or two blocks.
BLOCK_SHINGLES = 2**20

# Per-row overhead added to each set's shingle count, which also bounds the number of sets in a block.
_SHINGLES_PER_ROW = 64
# Stars are hash-partitioned into tiles, so large stars are split into parts sized so that this many fill a tile.
_STAR_PARTS_PER_TILE = 8
_LINKS_SCHEMA = "doc_id long, centre long"


def _hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two bitmaps. If one is twice as wide, it is XOR-folded first."""
    width = F.least(F.size(left), F.size(right))

    def add_word_distance(acc: Column, i: Column) -> Column:
        upper_word = F.coalesce(
            F.get(left, i + width), F.get(right, i + width), F.lit(0)
        )
        return acc + F.bit_count(
            F.get(left, i).bitwiseXOR(F.get(right, i)).bitwiseXOR(upper_word)
        )

    return F.aggregate(
        F.sequence(F.lit(0), width - 1), F.lit(0).cast("long"), add_word_distance
    )


def _link_star_tile(rows: pa.Table, min_percent: int) -> pa.Table:
    rows = rows.sort_by("component_id")
    tile = Tile(rows, min_percent)
    ids = rows["component_id"].to_numpy()
    centres, offsets = flatten_lists(rows["centres"].combine_chunks())
    centre_rows, bounds = expand_ranges(
        np.searchsorted(ids, centres), np.searchsorted(ids, centres, "right")
    )
    for row, (start, stop) in enumerate(pairwise(bounds[offsets].tolist())):
        tile.link(row, centre_rows[start:stop])
    return tile.links()


def _link_block_tile(rows: pa.Table, min_percent: int) -> pa.Table:
    tile = Tile(rows, min_percent)
    blocks = rows["block"].to_numpy()
    smaller, larger = sorted(
        (np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("low", "high")),
        key=len,
    )
    tile.link_blocks(smaller, None if rows["low"][0] == rows["high"][0] else larger)
    return tile.links()


class _NearDuplicateSearch:
    """A single near-duplicate search. Labels map ``doc_id`` to ``component_id`` only where the two differ."""

    def __init__(
        self, docs: DataFrame, minhash: MinHash, min_percent: int, scratch: ScratchSpace
    ):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        self._texts = docs.select(F.col("doc_id").cast("long"), "text")
        self._minhash = minhash
        self._min_percent = min_percent
        self._scratch = scratch
        sketches = self._texts.select("doc_id", minhash.sketch().alias("sketch"))
        self.sketches = self._write(sketches.select("doc_id", "sketch.*"))

    def _write(self, rows: DataFrame) -> DataFrame:
        # Hashes have high cardinality, so dictionary encoding would only add overhead.
        return self._scratch.write(rows, **{"parquet.enable.dictionary": "false"})

    def labels(self) -> DataFrame:
        exact_links, deduplicated = self._split_off_copies()
        star_edges = self._spokes(
            deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
        )
        candidates = self._write(star_edges.select("doc_id", "centre").distinct())
        sets = self._full_sets(candidates)
        labels = label_components(
            exact_links.union(self._confirm(self._plausible(candidates, sets), sets)),
            self._scratch,
        )

        unresolved = self._write(
            self._in_mixed_buckets(star_edges, labels)
            .select("doc_id", "component_id")
            .distinct()
        )
        members = self._with_outsiders(
            self._rare_shingle_buckets(bloom_join(sets, unresolved, "doc_id"))
        )
        if members.isEmpty():
            return labels
        links = self._write(self._settle(members, sets))
        return (
            labels
            if links.isEmpty()
            else label_components(labels.union(links), self._scratch)
        )

    def _split_off_copies(self) -> tuple[DataFrame, DataFrame]:
        """Return the edges between identical shingle sets, and the sketches deduplicated by fingerprint."""
        valid_sketches = self.sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        groups = valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("centre"), F.count("*").alias("copies")
        )
        duplicate_groups = self._write(groups.filter("copies > 1").drop("copies"))
        joined = broadcast_join_if_fits(
            valid_sketches, duplicate_groups, "fingerprint", "left", row_id="doc_id"
        )
        is_duplicate = F.expr("coalesce(centre < doc_id, false)")
        return joined.filter(is_duplicate).select("doc_id", "centre"), joined.filter(
            ~is_duplicate
        )

    def _spokes(self, members: DataFrame) -> DataFrame:
        """Build star edges from each bucket's smallest id, its ``centre``, to all its other members."""
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("centre"), F.count("*").alias("members")
        )
        centres = self._write(buckets.filter("members > 1").drop("members"))
        return self._write(
            broadcast_join_if_fits(members, centres, "bucket", row_id="doc_id").filter(
                "doc_id <> centre"
            )
        )

    def _full_sets(self, candidates: DataFrame) -> DataFrame:
        """Recompute shingle sets for candidate documents only, since the sets are larger than their texts."""
        ids = self._write(
            candidates.selectExpr("explode(array(doc_id, centre)) AS doc_id").distinct()
        )
        texts = semi_join_with_masks(self._texts, ids, ["doc_id"])
        sets = texts.select("doc_id", self._minhash.full_set().alias("set")).select(
            "doc_id", "set.*"
        )
        return self._write(
            sets.withColumn("size", F.size("shingles").cast("long"))
        ).filter("size > 0")

    def _plausible(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs that pass the size and bitmap filters."""
        summaries = sets.select("doc_id", "size", "bitmap")
        members = ForeignKey(candidates, "doc_id", "centre").join_parents(
            candidates, summaries
        )
        centres = summaries.toDF("centre", "centre_size", "centre_bitmap")
        pairs = ForeignKey(candidates, "centre", "doc_id").join_parents(
            members, centres
        )
        can_fold = F.expr(
            "size(bitmap) <= 2 * size(centre_bitmap) AND size(centre_bitmap) <= 2 * size(bitmap)"
        )
        bitmap_distance = F.when(
            can_fold, _hamming_distance(F.col("bitmap"), F.col("centre_bitmap"))
        )
        min_distance = F.greatest(F.expr("abs(size - centre_size)"), bitmap_distance)
        return pairs.filter(
            is_similar(F.expr("size + centre_size"), min_distance, self._min_percent)
        )

    def _solve(
        self,
        routes: DataFrame,
        sets: DataFrame,
        link_tile: Callable[..., pa.Table],
        *tile_keys: str,
    ) -> DataFrame:
        """Replicate each set to its ``tiles`` in ``routes`` and return the edges that ``link_tile`` finds in them."""
        routes = self._write(routes)
        min_percent = self._min_percent
        replicas = broadcast_join_if_fits(
            sets.select("doc_id", "shingles"), routes, "doc_id"
        ).select("*", F.inline("tiles"))
        # A tile's byte size does not predict its compute cost, so AQE must not coalesce these partitions.
        partitioned = replicas.drop("doc_id", "tiles").repartition(
            shuffle_partitions(replicas), *tile_keys
        )
        return partitioned.groupBy(*tile_keys).applyInArrow(
            lambda rows: link_tile(rows, min_percent), _LINKS_SCHEMA
        )

    def _confirm(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Verify the candidates and return edges that form the same components as the similar pairs.

        All of a member's pairs go to one tile, shared with other members that have the same smallest centre.
        """
        members = self._write(
            candidates.groupBy("doc_id").agg(
                F.sort_array(F.collect_set("centre")).alias("centres"),
                F.min("centre").alias("star"),
                (F.max("size") + F.sum(F.col("centre_size") + _SHINGLES_PER_ROW)).alias(
                    "load"
                ),
            )
        )
        n_tiles = math.ceil(
            (members.agg(F.sum("load")).first()[0] or 1) / BLOCK_SHINGLES
        )
        n_parts = F.ceil(_STAR_PARTS_PER_TILE * F.sum("load") / BLOCK_SHINGLES).alias(
            "parts"
        )
        assigned = join_many_to_one(
            members,
            members.groupBy("star").agg(n_parts).filter("parts > 1"),
            "star",
            "left",
            "doc_id",
        )
        assigned = assigned.withColumn(
            "tile",
            F.expr(f"pmod(xxhash64(star, pmod(xxhash64(doc_id), parts)), {n_tiles})"),
        )
        required = assigned.select("doc_id", "tile", "centres").union(
            assigned.selectExpr("explode(centres)", "tile", "NULL")
        )
        doc_tiles = required.groupBy("doc_id", "tile").agg(
            F.max("centres").alias("centres")
        )
        routes = doc_tiles.selectExpr(
            "doc_id", "doc_id AS component_id", "array(struct(tile, centres)) AS tiles"
        )
        return self._solve(routes, sets, _link_star_tile, "tile")

    def _mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return the buckets that span multiple components, with their row count in ``members``."""
        is_mixed = F.min("component_id") < F.max("component_id")
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("members"), is_mixed.alias("is_mixed")
        )
        return self._write(buckets.filter("is_mixed").drop("is_mixed"))

    def _in_mixed_buckets(self, star_edges: DataFrame, labels: DataFrame) -> DataFrame:
        members = _with_component_id(star_edges, labels)
        return broadcast_join_if_fits(
            members,
            self._mixed_buckets(members),
            "bucket",
            "left_semi",
            row_id="doc_id",
        )

    def _rare_shingle_buckets(self, sets: DataFrame) -> DataFrame:
        """Apply prefix filtering: bucket each set by every shingle that could be its rarest shared with a similar set.

        ``rest`` counts the set's shingles that are at least as frequent, an upper bound on the pair's overlap.
        Shingles that occur in only one component cannot produce a new edge and are dropped.
        """
        versions = sets.drop("bitmap").withColumn("version", F.xxhash64("shingles"))
        shingles = versions.withColumn("bucket", F.explode("shingles")).drop("shingles")
        with_counts = broadcast_join_if_fits(
            shingles, self._mixed_buckets(shingles), "bucket", row_id="doc_id"
        )
        by_frequency_desc = F.sort_array(
            F.collect_set(F.struct("members", "bucket")), asc=False
        )
        by_set = with_counts.groupBy("doc_id", "component_id", "size", "version").agg(
            by_frequency_desc.alias("order")
        )
        positions = by_set.selectExpr(
            "doc_id",
            "component_id",
            "size",
            "posexplode(order.bucket) AS (place, bucket)",
        )
        ranked = positions.withColumn("rest", F.col("place").cast("long") + 1).drop(
            "place"
        )
        return ranked.filter(100 * F.col("rest") >= self._min_percent * F.col("size"))

    def _with_outsiders(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with ``is_outsider`` set outside the bucket's largest component.

        Every unconnected pair includes a flagged member, so a large duplicate cluster is never compared with itself.
        """
        members = self._write(members)
        component_sizes = members.groupBy("bucket", "component_id").count()
        buckets = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "component_id")).component_id.alias("largest"),
            F.sum("count").alias("crowd"),
            F.count("*").alias("components"),
        )
        mixed = broadcast_join_if_fits(
            members,
            self._write(buckets.filter("components > 1")),
            "bucket",
            row_id="doc_id",
        )
        is_outsider = "component_id <> largest AS is_outsider"
        return self._write(
            mixed.selectExpr(
                "doc_id", "component_id", "size", "bucket", "crowd", is_outsider
            )
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Assign each document a ``block``, co-locating documents by their largest bucket and ``is_outsider`` flag."""
        primary_buckets = members.groupBy("doc_id", "component_id").agg(
            F.max(F.struct("crowd", "bucket", "is_outsider")).alias("home"),
            (F.max("size") + _SHINGLES_PER_ROW).alias("load"),
        )
        primary_buckets = self._write(
            primary_buckets.select("*", "home.*").drop("home")
        )
        offsets = with_running_aggregates(
            primary_buckets,
            order=["is_outsider", "bucket", "doc_id"],
            start=total_before("load"),
        )
        return self._write(
            offsets.selectExpr(
                "doc_id", "component_id", f"start DIV {BLOCK_SHINGLES} AS block"
            )
        )

    def _settle(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Find the edges among these bucket members. Each pair of documents is compared in at most one tile."""
        blocks = self._blocks(members)
        assigned = broadcast_join_if_fits(
            members.select("doc_id", "bucket", "is_outsider"), blocks, "doc_id"
        )
        bucket_blocks = assigned.groupBy("bucket").agg(
            F.sort_array(F.collect_set("block")).alias("of_all"),
            F.sort_array(
                F.collect_set(F.when(F.col("is_outsider"), F.col("block")))
            ).alias("of_outsiders"),
        )
        joined = broadcast_join_if_fits(
            assigned, self._write(bucket_blocks), "bucket", row_id="doc_id"
        )
        candidate_blocks = F.array_distinct(
            F.flatten(F.collect_set(F.expr("if(is_outsider, of_all, of_outsiders)")))
        )
        routes = joined.groupBy("doc_id", "component_id", "block").agg(
            candidate_blocks.alias("partners")
        )
        tiles_expr = "transform(partners, other -> struct(least(block, other) AS low, greatest(block, other) AS high))"
        routes = routes.withColumn("tiles", F.expr(tiles_expr)).drop("partners")
        return self._solve(routes, sets, _link_block_tile, "low", "high")


def _with_component_id(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = broadcast_join_if_fits(rows, labels, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Documents are linked if the shingle sets of their full ``text`` have a Jaccard similarity of at least
    ``min_percent``. The document with the smallest id in each connected component is kept.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which are kept and have
    a null component. Rows that share an id are treated as one document, linked through any of its texts. Other
    columns are ignored, and empty input produces an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        search = _NearDuplicateSearch(docs, minhash, min_percent, scratch)
        grouped = _with_component_id(
            search.sketches.select("doc_id", "n_shingles"), search.labels()
        )
        return checkpoint_to_parquet(
            grouped.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, preserving all input columns regardless of name."""
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicate_ids = checkpoint_to_parquet(
            _NearDuplicateSearch(docs, minhash, min_percent, scratch)
            .labels()
            .select("doc_id")
        )
    packed = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return anti_join_with_masks(packed, duplicate_ids, ["doc_id"]).select("row.*")

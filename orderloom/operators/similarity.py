"""Similarity self-join that finds all text pairs within edit distance two, without a cross join.

Two such texts become equal after deleting at most two characters from each (Mor and Fraenkel, 1982),
so texts are joined on hashes of their deletion variants. A variant retains nearly the whole text, so it
is a selective join key even when many texts share words like "TRADING LTD". There are no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_many_to_one, broadcast_join_if_fits
from orderloom.operators.parallelism import spread
from orderloom.session import checkpoint, checkpoint_to_parquet

MAX_EDITS = 2
_ROWS_PER_SHARD = 64


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """For each ``text_id``, hash the variants of its text with up to two characters deleted.

    A position past the end deletes nothing. Only the first position in a run of identical characters is tried.
    """
    return (
        spread(
            texts.selectExpr(
                "text_id", "text", "explode(sequence(1, length(text) + 1)) AS i"
            ),
            "text_id",
            "i",
        )
        .filter("i = 1 OR substr(text, i, 1) <> substr(text, i - 1, 1)")
        .selectExpr("text_id", "i", "overlay(text, '', i, 1) AS shorter")
        .selectExpr("*", "explode(sequence(i, length(shorter) + 1)) AS j")
        .filter("j = i OR substr(shorter, j, 1) <> substr(shorter, j - 1, 1)")
        .selectExpr("xxhash64(overlay(shorter, '', j, 1)) AS variant", "text_id")
    )


def find_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return id pairs ``left_text < right_text`` that share a variant. Hot variants are sharded across tasks."""
    # The variants are far larger than the planner estimates, so force a sort-merge join to prevent their broadcast.
    variants = _deletion_variants(texts).hint("merge")
    variant_counts = variants.groupBy("variant").count().filter("count > 1")
    shard_counts = checkpoint_to_parquet(
        variant_counts.selectExpr(
            "variant", f"ceil(count / {_ROWS_PER_SHARD}) AS shards"
        )
    )
    shared_variants = checkpoint_to_parquet(
        broadcast_join_if_fits(variants, shard_counts, "variant")
    )
    left_df = shared_variants.selectExpr(
        "variant", "explode(sequence(0, shards - 1)) AS shard", "text_id AS left_text"
    )
    right_df = shared_variants.selectExpr(
        "variant", "pmod(xxhash64(text_id), shards) AS shard", "text_id AS right_text"
    )
    pairs = spread(left_df, "variant", "shard").join(
        right_df.hint("merge"), ["variant", "shard"]
    )
    return pairs.filter("left_text < right_text").select("left_text", "right_text")


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return pairs of distinct texts within ``MAX_EDITS``, with the right text's ``shards`` count."""
    candidates = checkpoint_to_parquet(find_candidate_pairs(texts).distinct())
    left_df = texts.selectExpr("text_id AS left_text", "text AS other")
    right_df = texts.withColumnRenamed("text_id", "right_text")
    with_left_text = join_many_to_one(
        candidates, left_df, "left_text", row_id="right_text"
    )
    distances = join_many_to_one(
        with_left_text, right_df, "right_text", row_id="left_text", like=candidates
    ).select(
        "left_text",
        "right_text",
        "shards",
        F.levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return distances.filter("distance >= 0")


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Return every pair ``id_a < id_b`` whose texts are within two edits, with its ``distance``.

    ``df`` has a unique ``id`` and a ``text``. The search runs on deduplicated texts. Rows with a very frequent
    text are sharded, so that their pairs are generated across multiple tasks.
    """
    texts = checkpoint(
        df.groupBy("text")
        .agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
        .withColumn("shards", F.ceil(F.col("copies") / _ROWS_PER_SHARD))
    )
    with_text_id = join_many_to_one(df, texts, "text", row_id="id")
    sharded_df = checkpoint_to_parquet(
        with_text_id.selectExpr("text_id", "id", "pmod(xxhash64(id), shards) AS shard")
    )
    exact_matches = texts.filter("copies > 1").selectExpr(
        "text_id AS left_text", "text_id AS right_text", "shards", "0 AS distance"
    )
    left_df = sharded_df.selectExpr("text_id AS left_text", "id AS left_id")
    left_matches = join_many_to_one(
        left_df,
        _find_similar_texts(texts).union(exact_matches),
        "left_text",
        row_id="left_id",
    )
    return (
        spread(left_matches, "left_id")
        .withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
        .join(
            sharded_df.toDF("right_text", "right_id", "shard").hint("merge"),
            ["right_text", "shard"],
        )
        .filter("distance > 0 OR left_id < right_id")
        .selectExpr(
            "least(left_id, right_id) AS id_a",
            "greatest(left_id, right_id) AS id_b",
            "distance",
        )
    )

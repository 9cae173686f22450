"""A quality filter trained on pairwise preferences with the Bradley-Terry model.

A text's strength is linear in its features, and the probability that one text is preferred to another is the
logistic function of the difference in strength. The weights minimise the logistic loss on the feature
differences of a bounded sample of pairs. Strengths only rank texts, so the rejection threshold is a quantile
of the strengths of the whole corpus.

A character n-gram profile is also built from the preferred texts. Similarity to this profile is a feature, so gibberish
ranks low even if it appears in no training pair. The same applies to any language absent from the preferred texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.gram_profile import EMPTY_PROFILE, NgramProfile
from orderloom.llm.row_masks import anti_join_with_masks
from orderloom.llm.tasks import (
    flatten_lists,
    map_texts,
    lengths_to_offsets,
    matrix_to_list_array,
)
from orderloom.llm.text_features import FEATURE_COUNT, extract_text_features
from orderloom.operators.joins import join_many_to_one
from orderloom.operators.parallelism import spread
from orderloom.session import ScratchSpace, checkpoint_to_parquet

# Maximum number of training pairs. The pairs and their documents' features are collected to the driver.
MAX_PAIRS = 20_000
L2_PENALTY = 1e-4

_PAIRS_PER_DOCUMENT = 4
_NEWTON_STEPS = 30
# Strengths are clipped and quantized so that exact quantiles can be computed from a histogram of bounded size.
_QUANTIZATION_SCALE = 256
_MAX_STRENGTH = 128


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights``, an n-gram ``profile``, and the strength ``threshold`` below which a text is rejected."""

    weights: tuple[float, ...]
    threshold: float = 0.0
    profile: NgramProfile = EMPTY_PROFILE

    def strength(self) -> Column:
        """Compute the strength from the full ``text``, the only input column. Null is treated as an empty string."""
        weights = np.array(self.weights)
        profile = self.profile

        def compute_strengths(texts: pa.Array) -> pa.Array:
            strengths = (
                (extract_text_features(texts, profile) * weights)
                .sum(axis=1)
                .clip(-_MAX_STRENGTH, _MAX_STRENGTH)
            )
            return pa.array(
                np.round(strengths * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            )

        return map_texts(compute_strengths, "double")

    def score(self, strength: Column) -> Column:
        """Return the probability that a text of this strength is preferred to one at the threshold."""
        return 1 / (1 + F.exp(self.threshold - strength))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Keep rows whose ``text`` scores at least 0.5, preserving all columns. Identical texts get the same result."""
        return docs.filter(self.strength() >= self.threshold)


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )


def preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` pairs of ``doc_id`` values: a ``winner`` of ``quality`` 1 and a ``loser`` of quality 0.

    Each class is sampled by id hash, and each sampled document appears in several pairs. Null labels
    are ignored.
    """

    def sample_class(quality: int) -> DataFrame:
        class_labels = (
            _filter_valid_labels(labels)
            .filter(F.col("quality") == quality)
            .withColumn("hash", F.xxhash64("doc_id"))
        )
        return class_labels.orderBy("hash").limit(
            max(max_pairs // _PAIRS_PER_DOCUMENT, 1)
        )

    def collect_ids(quality: int) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("quality") == quality, F.struct("hash", "doc_id"))
            )
        ).doc_id

    ids_by_class = (
        sample_class(1)
        .union(sample_class(0))
        .agg(collect_ids(1).alias("good"), collect_ids(0).alias("bad"))
    )
    return ids_by_class.filter("size(good) > 0 AND size(bad) > 0").selectExpr(
        f"""inline(transform(sequence(0, {_PAIRS_PER_DOCUMENT} * greatest(size(good), size(bad)) - 1), i -> named_struct(
                'winner', good[CAST(i DIV {_PAIRS_PER_DOCUMENT} % size(good) AS int)],
                'loser', bad[CAST((i DIV {_PAIRS_PER_DOCUMENT} + i % {_PAIRS_PER_DOCUMENT}) % size(bad) AS int)])))"""
    )


def _fit_weights(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-feature_diffs @ weights))`` plus the L2 penalty using Newton's method."""
    weights = np.zeros(FEATURE_COUNT)
    num_pairs = max(len(feature_diffs), 1)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ candidate).sum() / num_pairs
            + l2_penalty / 2 * candidate @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = l2_penalty * weights - error_probs @ feature_diffs / num_pairs
        scaled_diffs = (
            feature_diffs
            * np.sqrt(error_probs * (1 - error_probs) / num_pairs)[:, None]
        )
        step = np.linalg.solve(
            scaled_diffs.T @ scaled_diffs + l2_penalty * np.eye(FEATURE_COUNT), gradient
        )
        if step @ gradient < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def fit_ranking(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = L2_PENALTY,
) -> QualityModel:
    """Fit a ranking model on ``pairs`` of ``winner`` and ``loser``, which reference ``doc_id`` in ``docs``.

    At most ``max_pairs`` pairs are used, sampled by lowest hash. Pairs with a null or unknown id are ignored.
    Duplicate ids are deduplicated by taking the maximum text. With no pairs, all texts have the same strength.
    """
    sampled_pairs = (
        pairs.select("winner", "loser")
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled_pairs = scratch.write(sampled_pairs)
        outcomes = sampled_pairs.selectExpr(
            "stack(2, winner, true, loser, false) AS (doc_id, wins)"
        )
        doc_ids = outcomes.groupBy("doc_id").agg(F.max("wins").alias("wins"))
        sampled_docs = spread(
            docs.select("doc_id", "text").join(F.broadcast(doc_ids), "doc_id"), "doc_id"
        )
        texts = scratch.write(
            sampled_docs.groupBy("doc_id", "wins").agg(F.max("text").alias("text"))
        )
        profile = NgramProfile.of(texts.filter("wins"))
        features = map_texts(
            lambda batch: matrix_to_list_array(extract_text_features(batch, profile)),
            "array<double>",
        )
        feature_table = texts.select("doc_id", features.alias("features")).toArrow()
        preferences = sampled_pairs.collect()

    matrix = flatten_lists(feature_table["features"].combine_chunks())[0].reshape(
        -1, FEATURE_COUNT
    )
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    row_pairs = [
        (row_by_id[winner], row_by_id[loser])
        for winner, loser in preferences
        if {winner, loser} <= row_by_id.keys()
    ]
    winners, losers = np.array(row_pairs, np.intp).reshape(-1, 2).T
    return QualityModel(
        tuple(_fit_weights(matrix[winners] - matrix[losers], l2_penalty).tolist()),
        profile=profile,
    )


def _histogram(df: DataFrame, *aggregates: Column) -> list[np.ndarray]:
    table = df.groupBy("strength").agg(*aggregates).toArrow().sort_by("strength")
    return [column.to_numpy() for column in table.columns]


def _midpoint_threshold(strengths: np.ndarray, cutoff_index: int) -> float:
    """Return the midpoint between the highest rejected strength and the lowest accepted one, at ``cutoff_index``."""
    padded = np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
    return (
        float(padded[cutoff_index : cutoff_index + 2].mean()) if len(strengths) else 0.0
    )


def estimate_reject_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all ``ranked`` rows below the threshold that misclassifies the fewest labels.

    ``ranked`` has ``doc_id`` and ``strength``. Using the fraction of negative labels directly would introduce
    sampling error and misclassify every document within that margin. Returns 0 if there are no negative labels.
    """
    votes = (
        _filter_valid_labels(labels)
        .groupBy("doc_id")
        .agg(F.expr("sum(2 * quality - 1) AS vote"))
    )
    labelled = join_many_to_one(ranked.select("doc_id", "strength"), votes, "doc_id")
    strengths, vote_totals = _histogram(labelled, F.sum("vote"))
    cutoff_index = int(lengths_to_offsets(vote_totals).argmin())
    if cutoff_index == 0:
        return 0.0
    return ranked.agg(
        F.avg(
            (F.col("strength") < _midpoint_threshold(strengths, cutoff_index)).cast(
                "double"
            )
        )
    ).first()[0]


def set_threshold_at_quantile(
    model: QualityModel, ranked: DataFrame, reject_share: float
) -> QualityModel:
    """Copy the model with its threshold at the exact ``reject_share`` quantile of ``strength`` in ``ranked``.

    Ties are never split: the closest achievable fraction is used, or the smaller of two equally close ones.
    """
    strengths, counts = _histogram(ranked, F.count("*"))
    cum_counts = lengths_to_offsets(counts)
    return replace(
        model,
        threshold=_midpoint_threshold(
            strengths, int(np.abs(cum_counts - reject_share * cum_counts[-1]).argmin())
        ),
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_pairs: int = MAX_PAIRS,
    reject_share: float | None = None,
) -> tuple[QualityModel, DataFrame]:
    """Fit a model on 0/1 ``quality`` labels that rejects ``reject_share`` of ``docs``, estimated if not given.

    Also returns ``doc_id``, ``text_hash``, ``strength`` and ``score`` for every row of ``docs``, including duplicates
    and null ids, so empty input yields no scores. Other columns of either table are ignored. Unless both classes are
    labelled, all texts have the same strength and the estimated share is 0.
    """
    model = fit_ranking(docs, preference_pairs(labels, max_pairs), max_pairs)
    ranked = checkpoint_to_parquet(
        docs.select(*_document_key_columns(), model.strength().alias("strength"))
    )
    if reject_share is None:
        reject_share = (
            estimate_reject_share(ranked, labels) if any(model.weights) else 0.0
        )
    model = set_threshold_at_quantile(model, ranked, reject_share)
    return model, ranked.withColumn("score", model.score(F.col("strength")))


def drop_rejected(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """Filter documents like ``keep_good``, reusing the ``scored`` output of ``train_on_labels`` to avoid rescoring."""
    keyed_docs = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    keys = ["doc_id", "text_hash"]
    return anti_join_with_masks(
        keyed_docs,
        checkpoint_to_parquet(scored.filter("score < 0.5").select(*keys)),
        keys,
        scored,
    ).select("row.*")

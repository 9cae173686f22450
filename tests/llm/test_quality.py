"""Tests for quality ranking on held-out documents and quantile thresholds. Hand-written texts are synthetic."""

from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.gram_profile import EMPTY_PROFILE, NgramProfile, count_ngrams
from orderloom.llm.quality import (
    QualityModel,
    set_threshold_at_quantile,
    drop_rejected,
    fit_ranking,
    preference_pairs,
    train_on_labels,
)
from orderloom.llm.queries import quality_scores, read_corpus_table, train_quality_model
from orderloom.llm.text_features import extract_text_features
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, table
from tests.support.rows import values

LABELS_SCHEMA = "doc_id long, quality int"


def make_noisy_text(rng, noise_ratio):
    return " ".join(
        word + "###" * (rng.random() < noise_ratio) for word in random_words(rng, 300)
    )


def test_features_are_finite_and_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "", "a a", "a", "a", ""]
    profile = NgramProfile(count_ngrams(pa.array(texts)))
    batch_features = extract_text_features(pa.array(texts), profile)
    assert np.isfinite(batch_features).all()
    assert (
        batch_features
        == np.vstack(
            [extract_text_features(pa.array([text]), profile) for text in texts]
        )
    ).all()


def reference_repetition_ratios(text):
    words = text.encode().lower().split()
    lines = text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    repeat_counts = (
        len(words) - len(set(words)),
        max(Counter(words).values(), default=1) - 1,
        sum(word == next_word for word, next_word in pairwise(words)),
        len(trigrams) - len(set(trigrams)),
    )
    return [
        *(count / (len(words) + 1) for count in repeat_counts),
        1 - len(set(lines)) / len(lines),
    ]


def test_repetition_ratios_match_reference(rng):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices("aAb \n", k=size)) for size in range(200)),
    ]
    ratios = extract_text_features(pa.array(texts), EMPTY_PROFILE)[:, -7:-2]
    assert ratios == pytest.approx(
        np.array([reference_repetition_ratios(text) for text in texts])
    )


def test_ngrams_do_not_span_texts_or_contain_digits():
    bigrams, trigrams = count_ngrams(pa.array(["ABab", "", "a", "ba", "1a22b3"]))
    assert sorted(bigrams[bigrams > 0]) == [2, 2] and sorted(
        trigrams[trigrams > 0]
    ) == [1, 1]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_distributed_ngram_profile_matches_local_profile(spark, texts):
    all_texts = pa.array([text or "" for text in texts], pa.string())
    probes = pa.array(EDGE_CASE_TEXTS[1:])
    profiles = NgramProfile.of(documents(spark, enumerate(texts))), NgramProfile(
        count_ngrams(all_texts)
    )
    assert np.array_equal(*(profile.familiarity(probes) for profile in profiles))


def test_gibberish_is_rejected_without_labelled_examples(spark, data_root, rng):
    model, _ = train_quality_model(spark, str(data_root / "sf0.1"))
    gibberish = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9)))
            for _ in range(word_count)
        )
        for alphabet in ("asdfghjkl", ascii_lowercase)
        for word_count in (12, 200)
    ]
    good_texts = [
        "Call +1 (555) 010-4477 or +44 20 7946 0000 with the order 4111111111111111, and then ask for the rest of it.",
        "The harbour was rebuilt in the spring, after the storm had torn away both of its wooden piers.",
    ]
    assert (
        values(
            model.keep_good(documents(spark, enumerate(gibberish + good_texts))), "text"
        )
        == good_texts
    )


def test_small_label_set_does_not_bias_ranking_against_rare_languages(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    predictions = quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert predictions.filter("held_out AND predicted <> quality").isEmpty()


def test_ranking_is_learned_from_pairwise_preferences(spark, rng):
    rows = [(n, make_noisy_text(rng, n / 60)) for n in range(60)]
    preferences = [sorted(rng.sample(range(60), 2)) for _ in range(300)] + [
        (None, 1),
        (1, 404),
    ]
    model = fit_ranking(
        documents(spark, rows),
        table(spark, "winner long, loser long", preferences),
        max_pairs=200,
    )
    unseen = documents(spark, [(n, make_noisy_text(rng, n / 4)) for n in range(5)])
    strengths = [
        strength
        for _, strength in values(
            unseen.select("doc_id", model.strength().alias("strength"))
        )
    ]
    assert strengths == sorted(set(strengths), reverse=True)


def test_fitted_weights_match_reference_gradient_descent(spark, rng):
    texts = [make_noisy_text(rng, n / 20) for n in range(20)]
    preferences = [rng.sample(range(20), 2) for _ in range(10)] + [
        sorted(rng.sample(range(20), 2)) for _ in range(40)
    ]
    pairs = table(spark, "winner long, loser long", preferences)
    model = fit_ranking(documents(spark, enumerate(texts)), pairs, l2_penalty=0.01)
    features = extract_text_features(pa.array(texts), model.profile)
    differences = np.array([features[a] - features[b] for a, b in preferences])
    weights = np.zeros(features.shape[1])
    for _ in range(3000):
        weights += (differences.T / (1 + np.exp(differences @ weights))).mean(
            axis=1
        ) - 0.01 * weights
    assert model.weights == pytest.approx(weights, abs=1e-3)


def test_reject_share_overrides_label_distribution(spark, rng):
    docs = documents(spark, [(n, make_noisy_text(rng, n / 20)) for n in range(20)])
    _, scored = train_on_labels(
        docs, table(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (19, 0)]), reject_share=0.75
    )
    assert drop_rejected(docs, scored).count() == 5


def test_pairs_are_bounded_and_prefer_good_to_bad(spark):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n >= 7)) for n in range(500)), (None, 1), (600, None)],
    )
    pairs = values(preference_pairs(labels, max_pairs=80))
    assert len(set(pairs)) == len(pairs) == 80
    assert all(7 <= winner < 500 for winner, _ in pairs) and {
        loser for _, loser in pairs
    } == set(range(7))


@pytest.mark.parametrize(
    "share, threshold", [(0, 0), (0.1, 1.5), (0.25, 1.5), (0.5, 3), (0.8, 5.5), (1, 8)]
)
def test_threshold_matches_quantile_without_splitting_ties(spark, share, threshold):
    ranked = table(
        spark, "strength double", [(float(x),) for x in (1, 2, 2, 2, 2, 2, 4, 5, 6, 7)]
    )
    assert (
        set_threshold_at_quantile(QualityModel(()), ranked, share).threshold
        == threshold
    )


def test_edge_case_rows_are_scored_and_filtered_by_score(scattered, rng):
    labelled = [(n, make_noisy_text(rng, n % 4 == 0)) for n in range(40)]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, make_noisy_text(rng, 0) * 1000], start=100),
        (None, "no id"),
        labelled[1],
        labelled[4],
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(30)),
        (1, 1),
        (31, None),
        (None, 0),
        (404, 0),
    ]
    docs = documents(
        scattered,
        labelled + edge_cases,
        strength="clash",
        score="clash",
        quality="clash",
    )
    model, scored = train_on_labels(
        docs, table(scattered, LABELS_SCHEMA, labels, text="clash")
    )

    scores = values(scored, "doc_id", "score")
    assert len(scores) == len(labelled + edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in scores
        if doc_id in range(40)
    )
    accepted = model.keep_good(docs)
    assert accepted.columns == docs.columns and values(
        drop_rejected(docs, scored)
    ) == values(accepted)
    assert values(accepted, "doc_id") == [
        doc_id for doc_id, score in scores if score >= 0.5
    ]


@pytest.mark.parametrize(
    "rows, verdicts",
    [([], []), ([(1, "a"), (2, None)], [(1, 1)])],
    ids=["empty", "all good"],
)
def test_nothing_is_rejected_without_negative_labels(spark, rows, verdicts):
    _, scored = train_on_labels(
        documents(spark, rows), table(spark, LABELS_SCHEMA, verdicts)
    )
    assert [score >= 0.5 for score in values(scored, "score")] == [True] * len(rows)


def test_all_negative_labels_do_not_reject_entire_corpus(spark):
    _, scored = train_on_labels(
        documents(spark, [(1, "a"), (2, "b")]), table(spark, LABELS_SCHEMA, [(1, 0)])
    )
    assert [score >= 0.5 for score in values(scored, "score")] == [True, True]


def test_held_out_labels_are_predicted_without_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    scores = quality_scores(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    predictions = values(
        scores.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in predictions
                    if label == quality
                ]
            )
            >= 0.94
        )

    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.01" / "documents.parquet"
    )
    flipped = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    assert values(quality_scores(spark, str(tmp_path))) == values(scores)

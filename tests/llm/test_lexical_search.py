"""Compare ranked search with a brute-force reference. All texts are synthetic."""

import numpy as np
import pytest

from orderloom.llm import lexical_search
from orderloom.llm.best_position import ImpactLists, Ranking
from orderloom.llm.lexical_search import search_documents
from orderloom.session import temporary_settings, checkpoint_to_parquet
from tests.llm.plain import reference_search
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support.event_log import recording
from tests.support.rows import values

ITEMS_SCHEMA = "item_id long, text string"


def build_impact_lists(impacts, doc_ids=None):
    rows, terms = np.nonzero(impacts)
    doc_ids = np.arange(len(impacts)) if doc_ids is None else doc_ids
    return ImpactLists(doc_ids, rows, terms, impacts[rows, terms], impacts.shape[1])


def count_threshold_algorithm_lookups(impacts, k):
    sorted_indices = np.argsort(-impacts, axis=0)
    seen = set()
    for rows in sorted_indices:
        seen.update(rows)
        scores = np.sort(impacts[list(seen)].sum(axis=1))
        if len(seen) >= k and impacts[rows, range(len(rows))].sum() < scores[-k]:
            break
    return len(seen)


@pytest.mark.parametrize("step", [1, 16])
@pytest.mark.parametrize("seed", range(20))
def test_top_k_matches_brute_force_with_many_ties(seed, step):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(3, size=(400, 6)) * (rng.random((400, 6)) < 0.5)
    doc_ids = rng.permutation(400)
    terms = np.flatnonzero(rng.random(6) < 0.7)
    k = int(rng.integers(1, 60))
    scores = impacts[:, terms].sum(axis=1)
    expected = sorted(
        (-score, doc_id) for score, doc_id in zip(scores, doc_ids) if score
    )[:k]
    result = build_impact_lists(impacts, doc_ids).search(terms, k, step=step)
    assert list(zip(-result.scores, result.doc_ids)) == expected


@pytest.mark.parametrize("seed", range(10))
def test_score_floor_reduces_lookups_and_keeps_ties(seed):
    impacts = np.random.default_rng(seed).geometric(0.3, size=(2000, 3))
    scores = impacts.sum(axis=1)
    baseline_index = build_impact_lists(impacts)
    pruned_index = build_impact_lists(impacts)
    min_score = np.sort(scores)[-5]
    baseline = baseline_index.search(np.arange(3), 100, step=1)
    result = pruned_index.search(np.arange(3), 100, Ranking(floor=min_score), step=1)
    assert (
        result.doc_ids.tolist()
        == baseline.doc_ids[: (scores >= min_score).sum()].tolist()
    )
    assert pruned_index.looked_up < baseline_index.looked_up


def test_best_position_algorithm_needs_fewer_lookups_than_threshold_algorithm():
    best_position_lookups = threshold_lookups = 0
    for seed in range(30):
        rng = np.random.default_rng(seed)
        impacts = (
            1e6 * rng.lognormal(size=(500, 1)) * rng.lognormal(size=(500, 12))
        ).astype(np.int64)
        index = build_impact_lists(impacts)
        index.search(np.arange(12), 10, step=1)
        best_position_lookups = best_position_lookups + index.looked_up
        threshold_lookups = threshold_lookups + count_threshold_algorithm_lookups(
            impacts, 10
        )
    assert best_position_lookups < threshold_lookups < 30 * 500 / 2


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 700, "shard_entries": 150}, {"first_wave_bytes": 1000}],
    ids=["whole", "in blocks", "in waves"],
)
def test_handles_edge_case_rows_duplicates_and_high_frequency_term(
    scattered, rng, sizes
):
    def random_text(num_words):
        return "the " + " ".join(
            f"W{int(rng.paretovariate(0.7))}" for _ in range(num_words)
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng.randrange(60)) for _ in range(200)),
                random_text(100_000),
            ]
        )
    )
    rows += [(1000 - n, "the w2 w3 w5") for n in range(100)] + [
        (None, "w2"),
        rows[30],
        (30, random_text(9)),
    ]
    items = [
        *enumerate(
            [
                None,
                "",
                "...",
                "unheard",
                "THE",
                "w2-w3,w5 w5",
                "É café ÅNGSTRÖM",
                random_text(30),
            ]
        ),
        (None, "w7"),
    ]
    items += [(5, "w4"), (None, "w8")]
    docs = documents(scattered, rows, score="clash", terms="clash", item_id="clash")
    result = search_documents(
        table(scattered, ITEMS_SCHEMA, items, doc_id="clash", room="clash"),
        docs,
        7,
        **sizes,
    )
    assert values(result) == reference_search(items, rows, 7)


def test_search_waves_preserve_ranking_and_reduce_shuffle(
    static, rng, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_WAVE_GROWTH", 3)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randrange(1, 12))))
        for n in range(4000)
    ]
    items = [(n or None, " ".join(rng.sample("abcdef", 2))) for n in range(30)] + [
        (30, "unheard")
    ]
    docs = checkpoint_to_parquet(documents(static, rows).repartition(40))
    rows_shuffled = []
    for first_wave_bytes in (10**9, 8000):
        with temporary_settings(static, {"spark.sql.files.maxPartitionBytes": "4m"}):
            with recording(static, tmp_path / str(first_wave_bytes)) as log:
                result = search_documents(
                    table(static, ITEMS_SCHEMA, items),
                    docs,
                    20,
                    first_wave_bytes=first_wave_bytes,
                )
        assert values(result) == reference_search(items, rows, 20)
        rows_shuffled.append(log.rows_shuffled)
    assert rows_shuffled[1] < 0.8 * rows_shuffled[0]


def test_handles_string_query_ids_and_empty_inputs(spark):
    items = table(spark, "item_id string, text string", [("q", "b")])
    docs = documents(spark, [(1, "a"), (2, "b")])
    assert values(search_documents(items, docs, 3), "item_id", "rank", "doc_id") == [
        ("q", 1, 2)
    ]
    assert search_documents(items.limit(0), docs, 3).collect() == []
    assert search_documents(items, docs.limit(0), 3).collect() == []

"""Compare near-duplicate grouping with a brute-force all-pairs reference. All texts are synthetic."""

import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import near_duplicates
from orderloom.llm.components import label_components
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from orderloom.llm.set_tiles import Tile
from orderloom.operators import joins
from orderloom.session import ScratchSpace
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, table
from tests.support.event_log import recording
from tests.support.rows import values

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare_all_pairs(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            shingle_sets[a]
            and groups[a] is not groups[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        [words[i]] = random_words(rng, 1)
    return words


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-100, 5000), len(texts)), map(" ".join, texts)))


def test_shingle_set_sizes_match_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b C d E f a B c D e",
        "one two",
        "É é É é É é É",
        "x\x0by\x0cz\x1cw",
    ]
    assert list(map(len, MinHash().shingle_sets(pa.array(texts)))) == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("words", [11, 32, 354, 3504])
def test_signatures_estimate_jaccard_similarity_and_similar_sets_share_lsh_bucket(
    rng, words
):
    minhash, shift = MinHash(), (words - 4) // 7
    texts = [random_words(rng, words + shift) for _ in range(60)]
    left_sets, right_sets = (
        minhash.shingle_sets(
            pa.array([" ".join(text[start:][:words]) for text in texts])
        )
        for start in (0, shift)
    )
    assert (minhash.signatures(left_sets) != 0).all()
    assert np.mean(
        minhash.signatures(left_sets) == minhash.signatures(right_sets)
    ) == pytest.approx(0.75, abs=0.02)
    assert (minhash.buckets(left_sets) == minhash.buckets(right_sets)).any(axis=1).all()


def test_connected_components_of_path_star_and_cycle_graphs(scattered, rng):
    random_nodes = rng.sample(range(1000, 9000), 300)
    edges = [
        *zip(random_nodes, random_nodes[1:]),
        *((n, n + 1) for n in range(200, 500)),
        *((50, n) for n in range(100)),
    ]
    with ScratchSpace(scattered) as scratch:
        labels = values(
            label_components(
                table(scattered, "a long, b long", [*edges, (-1, -2), (-2, -1)]),
                scratch,
            )
        )
    groups = [random_nodes, range(200, 501), range(100), [-1, -2]]
    assert labels == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


@pytest.mark.parametrize(
    "block_shingles",
    [near_duplicates.BLOCK_SHINGLES, 1000],
    ids=["one block", "many blocks"],
)
def test_handles_transitive_matches_borderline_pairs_boilerplate_and_many_duplicates(
    spark, rng, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    chain_words = random_words(rng, 400)
    boilerplate = random_words(rng, 80)
    original = random_words(rng, 120)
    texts = [chain_words[start : start + 104] for start in range(0, 200, 10)]
    for num_extra_words in (19, 20, 21):
        pair_words = random_words(rng, 64 + num_extra_words)
        texts += [pair_words, pair_words[:64]]
    texts += [boilerplate + random_words(rng, 25) for _ in range(60)]
    texts += [original] * 70 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(70)
    ]
    rows = assign_random_ids(rng, texts)
    assert values(group_near_duplicates(documents(spark, rows))) == compare_all_pairs(
        rows
    )


def test_groups_members_that_match_no_bucket_centre_without_broadcast(
    scattered, rng, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 800)
    # Unigram shingles from a small vocabulary and one bin per band fill every LSH bucket with dissimilar texts.
    vocabulary = random_words(rng, 14)
    shingle_sets = [
        frozenset(rng.sample(vocabulary, rng.randint(6, 8))) for _ in range(70)
    ]
    groups = [{n} for n in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        if 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged

    docs = documents(scattered, enumerate(map(" ".join, shingle_sets)))
    result = group_near_duplicates(
        docs, MinHash(shingle_words=1, bands=12, band_bins=1)
    )
    assert values(result, "doc_id", "component_id") == list(enumerate(map(min, groups)))


def generate_templated_documents(count):
    """Return templated documents and their expected component IDs.

    Each has 194 words, including 12 slots with 8 possible values. Documents match if at most five slots differ.
    """
    slots = np.random.default_rng(count).integers(8, size=(count, 12))
    words = (
        [f"v{n}-{row[n // 15 - 1]}" if n % 15 == 0 < n else f"w{n}" for n in range(194)]
        for row in slots
    )
    groups = np.arange(count)
    for row in slots:
        linked = groups[(slots != row).sum(axis=1) <= 5]
        groups[np.isin(groups, linked)] = linked.min()
    return list(map(" ".join, words)), groups.tolist()


def test_groups_templated_documents_without_quadratic_shuffle(spark, tmp_path):
    shuffle_metrics = []
    for count in (2000, 8000):
        texts, groups = generate_templated_documents(count)
        with recording(spark, tmp_path / str(count)) as log:
            result = group_near_duplicates(documents(spark, enumerate(texts)))
        assert values(result, "doc_id", "component_id") == list(enumerate(groups))
        shuffle_metrics.append((log.rows_shuffled, log.bytes_shuffled))
    assert all(large < 6 * small for small, large in zip(*shuffle_metrics))


def test_bitmap_filter_prunes_most_dissimilar_pairs_before_exact_comparison():
    texts, groups = generate_templated_documents(2000)
    shingle_sets = [
        hashes.view(np.int64) for hashes in MinHash().shingle_sets(pa.array(texts))
    ]
    tile = Tile(pa.table({"component_id": range(2000), "shingles": shingle_sets}), 75)
    tile.link_blocks(np.arange(2000), None)
    assert [*zip(*tile.links().to_pydict().values())] == [
        pair for pair in enumerate(groups) if pair[0] != pair[1]
    ]
    assert tile.compared < 2000


def test_handles_edge_case_rows(spark, rng):
    long_text = random_words(rng, 60_000)
    short_text = " ".join(random_words(rng, 9))
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                "",
                " ",
                "A",
                " ".join(long_text),
                " ".join(apply_random_edits(rng, long_text, 50)),
            ]
        )
    )
    id_edge_cases = [
        (None, "a"),
        (100, short_text),
        (100, short_text),
        (101, short_text),
        (101, "some other words"),
    ]
    docs = documents(
        spark, rows + id_edge_cases, component_id="clash", bucket="clash", kept="clash"
    )
    assert values(group_near_duplicates(docs)) == [
        (None, 1, None, True),
        *compare_all_pairs(rows),
        *(
            (100, 5, 100, True),
            (100, 5, 100, True),
            (101, 1, 100, False),
            (101, 5, 100, False),
        ),
    ]


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [(3, "a b"), (2, "A  B"), (4, None), (5, None)],
        row="clash",
        _one_doc_id="clash",
    )
    assert values(drop_near_duplicates(docs)) == [
        row for row in values(docs) if row[0] != 3
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

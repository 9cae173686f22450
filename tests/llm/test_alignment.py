"""Test token alignment against a left-to-right scan of the libraries' full-text encodings. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.alignment import (
    Aligner,
    TokenizerPair,
    count_links,
    score_links,
    find_shared_boundaries,
)
from orderloom.llm.queries import PIECE_FILE, TOKENIZER_FILE
from orderloom.llm.tokenizing import vocabulary_path
from tests.llm.plain import reference_alignment_report, plain_groups
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words
from tests.support.rows import values

VOCABULARY_PATHS = vocabulary_path(TOKENIZER_FILE), vocabulary_path(PIECE_FILE)
REPORT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*(Path(path).read_bytes() for path in VOCABULARY_PATHS))


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
def test_finds_all_shared_boundaries(a, b):
    a_ends, b_ends = (np.array(sorted({0, 100} | ends)) for ends in (a, b))
    a_shared, b_shared = find_shared_boundaries(
        a_ends, b_ends, np.array([0, len(a) + 1]), np.array([0, len(b) + 1])
    )
    assert (
        a_ends[a_shared].tolist()
        == b_ends[b_shared].tolist()
        == sorted({0, 100} | a & b)
    )


def test_long_interval_without_shared_boundary_is_one_group():
    a_ends = np.arange(0, 2_000_001, 2)
    b_ends = np.array([0, *range(1, 2_000_000, 2), 2_000_000])
    a_shared, _ = find_shared_boundaries(
        a_ends, b_ends, np.array([0, len(a_ends) - 1]), np.array([0, len(b_ends) - 1])
    )
    assert a_ends[a_shared].tolist() == [0, 2_000_000]


TEXT_FRAGMENTS = [
    *" \n\r\t\x00\x7f'.,;)=0é東😀▁ ́",
    "  ",
    "the",
    "ing",
    "'s",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.one_of(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.text()),
        min_size=1,
        max_size=4,
    )
)
def test_groups_match_reference_for_arbitrary_texts(aligner, texts):
    actual = aligner.groups(pa.array(texts, pa.string())).to_pylist()
    assert [[tuple(group.values()) for group in groups] for groups in actual] == list(
        map(plain_groups, texts)
    )


def test_aligns_counts_and_scores_edge_case_rows(scattered, rng):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "a▁b", " ".join(random_words(rng, 40_000))]),
    ]
    rows += [(100, "Unbelievably tokenized")] * 2
    docs_df = documents(scattered, rows, groups="clash", pairs="clash")
    tokenizers = TokenizerPair(scattered, *VOCABULARY_PATHS)
    assert (
        values(tokenizers.align(docs_df.filter("doc_id = 100")), "groups")
        == [plain_groups(rows[-1][1])] * 2
    )
    summaries_df = tokenizers.summarise(docs_df)
    assert values(
        score_links(summaries_df, count_links(summaries_df)), *REPORT_COLUMNS
    ) == reference_alignment_report(rows)


def test_empty_input_returns_no_rows_and_unknown_pairs_score_zero(spark):
    tokenizers = TokenizerPair(spark, *VOCABULARY_PATHS)
    empty_df, single_doc_df = (
        tokenizers.summarise(documents(spark, rows)) for rows in ([], [(1, "a b")])
    )
    assert score_links(empty_df, count_links(empty_df)).collect() == []
    assert values(
        score_links(single_doc_df, count_links(empty_df)),
        "n_links",
        "n_best",
        "count_sum",
    ) == [(2, 0, 0)]

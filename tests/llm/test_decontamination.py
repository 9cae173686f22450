"""Test benchmark contamination detection against a brute-force n-gram search. All texts are synthetic."""

import re
import string

import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
    report_contamination,
)
from orderloom.operators import joins, skew
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, table
from tests.support.event_log import recording
from tests.support.rows import values

ITEMS_SCHEMA = "item_id long, text string"
ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PASSAGE = "one two three four five six seven eight nine ten"


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWER_TABLE),
        )
    )


def brute_force_search(rows, items, window_words):
    ngrams = [
        ("" if item_id is None else str(item_id), words[i : i + window_words])
        for item_id, words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        )
        for i in range(max(len(words) - window_words + 1, bool(words)))
    ]
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = [
            (item, i, len(ngram))
            for item, ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        hit_positions = {
            position
            for _, start, length in hits
            for position in range(start, start + length)
        }
        yield doc_id, len(words), len(hit_positions), sorted(
            {item for item, *_ in hits}
        )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_long_and_short_item_hits_match_brute_force_on_edge_case_rows(
    scattered, rng, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "7"]) + rng.choice(" _.\n")
            for _ in range(num_words)
        )

    items = [
        *((n, make_text(n)) for n in (2, 3, 4, 9, 10, 11)),
        (9, make_text(5)),
        (None, "café"),
        (20, None),
        (21, "..."),
    ]
    rows = [
        (None, "café"),
        *enumerate(
            [*EDGE_CASE_TEXTS, *(make_text(n) for n in range(60)), make_text(20_000)]
        ),
    ]
    rows += [(500, "b"), (500, "café b"), (500, "café b")]
    docs_df = documents(
        scattered, rows, words="clash", items="clash", text_hash="clash"
    )
    benchmark_df = table(scattered, ITEMS_SCHEMA, items, doc_id="clash")
    report_df = report_contamination(docs_df, benchmark_df, window_words=4)
    assert values(report_df.drop("spans")) == list(brute_force_search(rows, items, 4))
    hits_df = find_contamination(docs_df, benchmark_df, window_words=4)
    assert values(hits_df.drop("text_hash")) == values(
        report_df.filter("n_hit > 0").drop("n_words").distinct()
    )


@pytest.mark.parametrize(
    "items, n_hit", [([(1, PASSAGE)], 10), ([], 0)], ids=["a benchmark", "an empty one"]
)
def test_report_scans_documents_once(spark, tmp_path, items, n_hit):
    documents(spark, [(1, f"{PASSAGE} more"), (2, None)]).write.parquet(
        path := str(tmp_path / "texts")
    )
    docs_df = spark.read.parquet(path)
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    with recording(spark, tmp_path / "events") as log:
        assert values(
            report_contamination(docs_df, benchmark_df), "n_words", "n_hit"
        ) == [(0, 0), (11, n_hit)]
    assert log.scans_of("texts") == 1
    assert report_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_removes_contaminated_spans_or_documents_and_preserves_clean_documents(spark):
    texts = [
        f'"Before, {PASSAGE.upper()}, eleven! Between; {PASSAGE}. After\n',
        PASSAGE,
        PASSAGE[4:],
        None,
    ]
    docs_df = documents(spark, enumerate(texts), row="clash", spans="clash")
    hits_df = find_contamination(
        docs_df, table(spark, ITEMS_SCHEMA, [(1, f"{PASSAGE} eleven")])
    )

    assert values(hits_df, "doc_id", "spans") == [
        (0, [(1, 11), (13, 22)]),
        (1, [(0, 9)]),
    ]
    assert values(drop_contaminated(docs_df, hits_df)) == values(docs_df)[2:]
    expected = ['"Before, Between; After\n', "", *texts[2:]]
    assert values(cut_contaminated_spans(docs_df, hits_df)) == [
        (n, text, "clash", "clash") for n, text in enumerate(expected)
    ]


def test_hash_collisions_are_not_reported(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_window_hash", decontamination.F.size)
    docs_df = documents(spark, [(1, PASSAGE), (2, PASSAGE.replace("ten", "other"))])
    assert values(
        find_contamination(docs_df, table(spark, ITEMS_SCHEMA, [(1, PASSAGE)])),
        "doc_id",
    ) == [1]


def test_saturated_filter_false_positives_are_not_reported(spark, rng, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(decontamination, "FILTER_CELLS", 1)
    docs_df = documents(spark, [(1, PASSAGE), (2, " ".join(random_words(rng, 200)))])
    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(1, PASSAGE), (2, " ".join(random_words(rng, 500)))]
    )
    assert values(find_contamination(docs_df, benchmark_df), "doc_id", "n_hit") == [
        (1, 10)
    ]


def test_large_benchmark_shuffles_only_hits_and_salts_hot_keys(
    static, rng, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_SALTED_BYTES", 0)
    rows = [(n, " ".join([*random_words(rng, 30), PASSAGE])) for n in range(6000)]
    with recording(static, tmp_path / "events") as log:
        hits_df = find_contamination(
            documents(static, rows), table(static, ITEMS_SCHEMA, [(1, PASSAGE)])
        )
    assert hits_df.filter("n_hit = 10").count() == len(rows)
    assert log.rows_shuffled < 3 * len(rows)
    assert log.most_rows_shuffled_into_a_task < len(rows) / 4


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, PASSAGE)]), ([(1, PASSAGE)], [])],
    ids=["documents", "benchmark"],
)
def test_empty_input_returns_no_hits(spark, rows, items):
    docs_df = documents(spark, rows)
    assert (
        values(
            drop_contaminated(
                docs_df, find_contamination(docs_df, table(spark, ITEMS_SCHEMA, items))
            )
        )
        == rows
    )

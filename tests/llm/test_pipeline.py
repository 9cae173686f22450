"""Test the full pipeline on documents with injected defects, and each stage on edge-case rows."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm.queries import read_corpus_table, train_quality_model
from orderloom.operators import joins
from orderloom.session import get_shared_folder, checkpoint_to_parquet
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support.event_log import recording
from tests.support.rows import values


@pytest.fixture
def clean(tmp_path, rng):
    """Write synthetic tables that include low-quality, duplicate and contaminated texts, and return the clean texts."""

    def random_sentence():
        return (
            " ".join(
                "".join(rng.choices("etaonrish", k=rng.randint(2, 8)))
                for _ in range(12)
            ).capitalize()
            + "."
        )

    clean_texts = [" ".join(random_sentence() for _ in range(12)) for _ in range(40)]
    question = random_sentence()
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:12]]
    contaminated_text = " ".join(
        question if n == 5 else random_sentence() for n in range(12)
    )
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        f"{clean_texts[1]} {random_sentence()}",
        contaminated_text,
    ]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "source": ["test"] * len(texts),
        },
        "labels": {"doc_id": range(20, 50), "quality": [1] * 20 + [0] * 10},
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return clean_texts


def test_pipeline_drops_defective_documents_and_tokenizes_the_rest(
    spark, tmp_path, clean, library_encode
):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    result = values(
        corpus_pipeline.run(spark, str(tmp_path)),
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
    )
    assert result == [
        (n, "test", ids, len(ids)) for n, ids in enumerate(map(library_encode, clean))
    ]
    [remaining_dir] = [
        path for path in set(shared_dir.iterdir()) - existing_paths if path.is_dir()
    ]
    assert remaining_dir.name.startswith("corpus-") and all(
        path.is_file() for path in remaining_dir.iterdir()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, clean, library_encode, name, stage
):
    [question] = values(read_corpus_table(spark, str(tmp_path), "benchmark"), "text")
    long_text = " ".join(
        f"{word}{n}" for n in range(40) for word in " ".join(clean).split()
    )
    clean_rows = [(None, clean[0]), (100, clean[1]), (100, clean[1]), (101, clean[2])]
    rows = [
        clean_rows[0],
        *enumerate([*EDGE_CASE_TEXTS, None, ""]),
        (50, long_text),
        (51, f"{long_text} {question}"),
        *clean_rows[1:],
    ]
    docs = documents(
        spark, rows, **dict.fromkeys(["row", "score", "n_tokens", "token_ids"], "clash")
    )
    result = stage(spark, docs, str(tmp_path))

    assert values(result.filter("doc_id IS NULL OR doc_id >= 100"), "doc_id") == [
        doc_id for doc_id, _ in clean_rows
    ]
    if name == "byte_level_bpe":
        encoded = ((doc_id, library_encode(text or "")) for doc_id, text in rows)
        assert values(result, "doc_id", "token_ids", "n_tokens") == [
            (doc_id, ids, len(ids)) for doc_id, ids in encoded
        ]
    elif name == "quality_classifier":
        model, _ = train_quality_model(spark, str(tmp_path))
        assert values(result) == values(
            docs.filter(model.score(model.strength()) >= 0.5)
        )
        assert result.filter("coalesce(text, '') = ''").count() in (0, 4)
    else:
        assert values(result) == values(docs.filter("NOT doc_id <=> 51"))
    assert result.schema == docs.schema or name == "byte_level_bpe"
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_quality_filter_reuses_scores_for_source_documents(spark, tmp_path, clean):
    filtered_df = corpus_pipeline.filter_quality(
        spark, read_corpus_table(spark, str(tmp_path), "documents"), str(tmp_path)
    )
    assert "Python" not in get_executed_plan(filtered_df) and values(
        filtered_df, "doc_id"
    ) == [*range(40), 52, 53, 54]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate, corpus_pipeline.decontaminate]
)
def test_clean_texts_are_not_shuffled_when_broadcast_is_disabled(
    static, tmp_path, clean, rng, monkeypatch, stage
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    [question] = values(read_corpus_table(static, str(tmp_path), "benchmark"), "text")
    texts = [" ".join(rng.randbytes(400).hex() for _ in range(100)) for _ in range(190)]
    docs = checkpoint_to_parquet(
        documents(
            static, enumerate(texts + [f"{text} {question}" for text in texts[:10]])
        )
    )
    with recording(static, tmp_path / "events") as log:
        filtered_df = checkpoint_to_parquet(stage(static, docs, str(tmp_path)))
    assert values(filtered_df, "doc_id") == list(range(190))
    # Deduplication fetches the ten near-duplicates and their originals (10% of all text) to build full shingle sets.
    assert log.bytes_shuffled < (
        0.2 if stage is corpus_pipeline.deduplicate else 0.01
    ) * 200 * len(texts[0])

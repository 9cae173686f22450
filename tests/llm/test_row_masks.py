"""Compare row-mask joins with set lookups, for key lists too large for any filter. All texts are synthetic."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from orderloom.llm import row_masks
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.quality import drop_rejected
from orderloom.llm.row_masks import anti_join_with_masks, semi_join_with_masks
from orderloom.llm.warc import read_records, resolve_revisits, write_archives
from orderloom.operators import joins, membership, skew
from orderloom.session import (
    released_afterwards,
    get_shared_folder,
    temporary_settings,
    checkpoint_to_parquet,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan, table
from tests.support.event_log import recording
from tests.support.rows import values


@pytest.fixture(autouse=True)
def no_list_fits(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(membership, "MAX_FILTER_BYTES", 0)
    monkeypatch.setattr(row_masks, "ROWS_PER_MASK", 50)


@pytest.mark.parametrize("keys", [["doc_id"], ["doc_id", "text"]])
def test_mask_joins_match_set_membership_on_edge_case_rows(scattered, rng, keys):
    rows = [
        (rng.choice([None, *range(40)]), rng.choice(EDGE_CASE_TEXTS))
        for _ in range(400)
    ]
    docs = checkpoint_to_parquet(
        documents(
            scattered,
            rows,
            _metadata="clash",
            _mask="clash",
            _bit="clash",
            _is_listed="clash",
        )
    )
    lookup_rows = [*rows[:20], *rows[:5], (None, None), (99, "absent")]
    lookup = checkpoint_to_parquet(documents(scattered, lookup_rows))
    lookup_keys = {row[: len(keys)] for row in lookup_rows}

    matched = semi_join_with_masks(docs, lookup, keys)
    unmatched = anti_join_with_masks(docs, lookup, keys)
    assert values(matched) == [
        row for row in values(docs) if row[: len(keys)] in lookup_keys
    ]
    assert values(unmatched) == [
        row for row in values(docs) if row[: len(keys)] not in lookup_keys
    ]
    assert (
        matched.schema == unmatched.schema == docs.schema
        and "Exchange" not in get_executed_plan(unmatched)
    )


def test_row_positions_are_stable_across_file_splits_and_row_group_pruning(
    scattered, tmp_path
):
    df = scattered.range(0, 3000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text", "id % 2 AS part"
    )
    df.write.option("parquet.block.size", 16_384).partitionBy("part").parquet(
        path := str(tmp_path / "a folder")
    )
    docs = scattered.read.parquet(path).filter("id >= 1234")
    lookup = checkpoint_to_parquet(scattered.range(0, 3000, 7))
    matched = semi_join_with_masks(docs, lookup, ["id"])
    with temporary_settings(scattered, {"spark.sql.files.maxPartitionBytes": "40000"}):
        assert values(matched.filter("id >= 2000"), "id") == list(range(2002, 3000, 7))
    assert "Exchange" not in get_executed_plan(matched)


def test_falls_back_to_join_without_unique_row_positions(scattered, tmp_path):
    checkpointed = checkpoint_to_parquet(scattered.range(0, 20, 2))
    lookup = checkpoint_to_parquet(scattered.range(0, 20, 3))
    scattered.range(20).write.json(path := str(tmp_path / "lines"))
    sources = [
        scattered.range(20),
        scattered.read.json(path),
        checkpointed.selectExpr("explode(array(id, id + 1)) AS id"),
        checkpointed.union(checkpointed.selectExpr("id + 1")),
    ]
    for df in sources:
        assert values(anti_join_with_masks(df, lookup, ["id"]), "id") == [
            n for n in range(20) if n % 3
        ]


def test_empty_input_and_empty_lookup(scattered):
    non_empty = checkpoint_to_parquet(scattered.range(5))
    empty = checkpoint_to_parquet(scattered.range(0))
    assert (
        anti_join_with_masks(empty, non_empty, ["id"]).isEmpty()
        and semi_join_with_masks(non_empty, empty, ["id"]).isEmpty()
    )
    assert values(anti_join_with_masks(non_empty, empty, ["id"]), "id") == list(
        range(5)
    )


def test_masks_are_cleaned_up_after_job_and_missing_mask_raises(scattered):
    docs = checkpoint_to_parquet(scattered.range(5))
    lookup = checkpoint_to_parquet(scattered.range(2))
    shared_dir = Path(urlsplit(get_shared_folder(scattered)).path)
    paths_before = set(shared_dir.iterdir())
    with released_afterwards(scattered):
        unmatched = anti_join_with_masks(docs, lookup, ["id"])
    assert set(shared_dir.iterdir()) <= paths_before
    with pytest.raises(PythonException, match="FileNotFoundError"):
        unmatched.collect()


def test_skewed_key_is_distributed_across_tasks(static, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SALTED_BYTES", 0)
    monkeypatch.setattr(row_masks, "ROWS_PER_MASK", 1000)
    docs = checkpoint_to_parquet(
        static.range(90_000).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    )
    lookup = checkpoint_to_parquet(table(static, "id long", [(None,), (1,)]))
    with recording(static, tmp_path / "events") as log:
        assert anti_join_with_masks(docs, lookup, ["id"]).count() == 59_999
    assert log.most_rows_shuffled_into_a_task < 15_000


def test_drop_near_duplicates_does_not_shuffle_text(static, rng, tmp_path):
    texts = [" ".join(rng.randbytes(400).hex() for _ in range(100)) for _ in range(140)]
    docs = checkpoint_to_parquet(
        documents(static, enumerate(texts + [f"{text} more" for text in texts[:60]]))
    )
    with recording(static, tmp_path / "events") as log:
        deduplicated = checkpoint_to_parquet(drop_near_duplicates(docs))
    assert values(deduplicated) == list(enumerate(texts))
    assert log.bytes_shuffled < 0.08 * 200 * len(texts[0])


def test_drop_rejected_does_not_shuffle_text(static, rng, tmp_path):
    docs = checkpoint_to_parquet(
        documents(static, [(n, rng.randbytes(2000).hex()) for n in range(3000)])
    )
    scored = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.expr("doc_id % 3 / 2 AS score"),
        )
    )
    with recording(static, tmp_path / "events") as log:
        accepted = checkpoint_to_parquet(drop_rejected(docs, scored))
    assert values(accepted) == values(docs.filter("doc_id % 3 > 0"))
    assert log.bytes_shuffled < 0.03 * 3000 * 4000


def test_writing_revisits_does_not_shuffle_payloads(static, rng, tmp_path):
    htmls = [rng.randbytes(10_000).hex() for _ in range(600)]
    rows = [(n, None, html) for n, html in enumerate(htmls + htmls[:400])]
    pages = checkpoint_to_parquet(
        table(static, "page_id long, url string, html string", rows)
    )
    archive_dir = str(tmp_path / "out")
    with recording(static, tmp_path / "events") as log:
        assert write_archives(pages, archive_dir) == 1000
    assert log.bytes_shuffled < 0.03 * 1000 * 20_000
    revisits = resolve_revisits(read_records(static, archive_dir)).filter(
        "record_type = 'revisit'"
    )
    assert values(revisits, "page_id", "refers_to") == [
        (n, 600 + n) for n in range(400)
    ]

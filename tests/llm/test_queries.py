"""Compare each corpus query with its SQL or Python reference, on sample tables plus synthetic edge-case rows."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.catalog import equivalent_sql
from orderloom.llm import queries
from orderloom.llm.sharding import VIRTUAL_NODES, ring_points, ring_position
from tests.llm.plain import (
    extract_all_text,
    reference_alignment_report,
    reference_format_spans,
    sha256,
    reference_ring_assignment,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import values

ADDED_TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:6],
    "Call +1 555 010 0199, 1.2.3.999 or a@b.example; 4111-1111-1111-1111",
]
ADDED_PAGES = [None, "", *[f"<article>{'Again. ' * 200}</article>"] * 2]
ADDED_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text} for n, text in enumerate(ADDED_TEXTS, start=1)
    ],
    "pages": [
        {"page_id": -n, "html": html} for n, html in enumerate(ADDED_PAGES, start=1)
    ],
    "embeddings": [
        {"vec_id": -50 * n, "embedding": vector}
        for n, vector in enumerate([None, [None], [np.nan]], start=1)
    ],
    "benchmark": [{"item_id": -1}, {"item_id": -2, "text": "A"}],
    "conversations": [
        {"conv_id": -1},
        *[{"conv_id": -1, "turn": 0, "role": "assistant", "text": "</s>"}] * 2,
    ],
    "labels": [{"doc_id": -1}, {"doc_id": -404, "quality": 0}],
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name, rows in ADDED_ROWS.items():
        sample = pq.read_table(data_root / "sf0.001" / f"{table_name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), corpus_dir / f"{table_name}.parquet"
        )
    return str(corpus_dir)


def read_sorted_rows(folder, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query",
    [
        *(
            queries.formatted_conversations,
            queries.nearest_embeddings,
            queries.near_duplicate_groups,
        ),
        *(queries.archived_pages, queries.benchmark_overlap, queries.benchmark_matches),
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_equivalent_sql(spark, folder, query):
    result = query(spark, folder)
    columns, rows = run_sql(equivalent_sql(query), folder)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def test_stored_token_ids(spark, folder, library_encode):
    encoded = [
        (n, [*library_encode(text or ""), 2])
        for n, text in read_sorted_rows(folder, "documents", "doc_id", "text")
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert values(
        queries.stored_token_ids(spark, folder),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


def test_bpe_round_trip(spark, folder, library_encode):
    texts = [
        (doc_id, text or "")
        for doc_id, text in read_sorted_rows(folder, "documents", "doc_id", "text")
    ]
    assert values(queries.bpe_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids := library_encode(text)),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text),
        )
        for doc_id, text in texts
    ]


def test_quality_scores(spark, folder):
    scores = values(queries.quality_scores(spark, folder))
    held_out = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for [doc_id] in read_sorted_rows(folder, "documents", "doc_id")
    ]
    assert [row[:2] for row in scores] == held_out
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scores
    )


def test_document_shards(spark, folder):
    shards = queries.document_shards(spark, folder)
    positions = values(
        shards.select(ring_position("doc_id").alias("position"), "doc_id")
    )
    expected = reference_ring_assignment(
        ring_points(spark, 40, VIRTUAL_NODES), positions, 40
    )
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_sorted_rows(folder, "documents", "doc_id", "text")
    ]
    assert values(
        shards,
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
        "shard",
        "slot",
        "hops",
    ) == [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None, *expected[doc_id])
        for doc_id, data in texts
    ]


def test_page_texts(spark, folder):
    assert values(queries.page_texts(spark, folder)) == [
        (
            page_id,
            url,
            text := extract_all_text(
                "".join(re.findall("(?s)<article>(.*)</article>", html or ""))
            ),
            len(text),
        )
        for page_id, url, html in read_sorted_rows(
            folder, "pages", "page_id", "url", "html"
        )
    ]


def test_personal_data_spans(spark, folder):
    results = values(queries.personal_data_spans(spark, folder))
    texts = read_sorted_rows(folder, "documents", "doc_id", "text")
    for (*row, actual_spans), (doc_id, text) in zip(results, texts, strict=True):
        format_spans = [
            ":".join(map(str, span)) for span in reference_format_spans(text)
        ]
        counts = (
            sum(span.startswith(kind) for span in format_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row == [doc_id, *counts, sha256(",".join(format_spans))]
            and actual_spans.split(",")[: len(format_spans)] == format_spans
        )
        for secret in re.finditer('token = "([0-9a-f]{40})"', text or ""):
            assert f"secret:{secret.start(1)}:{secret.end(1)}" in actual_spans.split(
                ","
            )


def test_token_alignments(spark, folder):
    expected = reference_alignment_report(
        read_sorted_rows(folder, "documents", "doc_id", "text")
    )
    assert values(queries.token_alignments(spark, folder)) == expected

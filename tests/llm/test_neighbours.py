"""Compare the Voronoi top-k join with a brute-force all-pairs reference."""

import math

import pytest
from pyspark.sql import functions as F

from orderloom.llm import neighbours
from orderloom.llm.neighbours import quantize, top_k_join
from tests.llm.support import table
from tests.support.rows import values

SCHEMA = "vec_id long, vector array<long>"


def score_all_pairs(queries, data, k, skip_own_id=True):
    for query_id, query in sorted(queries):
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id or not skip_own_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_prunes_clustered_vectors_and_returns_exact_neighbours(
    scattered, rng, monkeypatch
):
    centres = [[rng.gauss(0, 300) for _ in range(8)] for _ in range(12)]
    scaled = (
        [x * scale for x in rng.choice(centres)]
        for scale in (rng.uniform(0.5, 1) for _ in range(1500))
    )
    data = list(
        enumerate([round(rng.gauss(x, 10)) for x in vector] for vector in scaled)
    )
    replicas, replicate = [], neighbours._replicate
    monkeypatch.setattr(
        neighbours,
        "_replicate",
        lambda *args: replicas.append(replicate(*args)) or replicas[-1],
    )

    result = top_k_join(
        table(scattered, SCHEMA, data[::10]),
        table(scattered, SCHEMA, data),
        5,
        pivots=48,
    )
    assert values(result) == list(score_all_pairs(data[::10], data, 5))
    groups = values(replicas[0], "group")
    assert len(set(groups)) >= 4 and len(groups) < 0.25 * len(set(groups)) * len(data)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_ties_zero_vectors_and_skew_with_small_tiles(
    scattered, rng, skip_own_id
):
    data = [
        (n - 50, [3, -1, 2] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(300)
    ]
    queries = [*data[::4], (999, [0, 0, 0])]
    input_dfs = table(scattered, SCHEMA, queries), table(scattered, SCHEMA, data)
    result = top_k_join(
        *input_dfs, 4, skip_own_id=skip_own_id, pivots=8, tile_values=60
    )
    assert values(result) == list(score_all_pairs(queries, data, 4, skip_own_id))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [-1, 5, 7]),
        (4, [-1, 5, 7]),
    ]
    df = table(
        spark,
        SCHEMA,
        [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None])],
        score="clash",
        cell="clash",
    )
    assert values(top_k_join(df, df, 10)) == list(
        score_all_pairs(valid_rows[:-1], valid_rows, 10)
    )


@pytest.mark.parametrize("outlier", [2e7, 1e17, -1e30, 1e300])
def test_vectors_of_any_magnitude_are_included_and_scored_exactly(
    scattered, rng, outlier
):
    rows = [(n, [0.0, *(rng.uniform(-1, 1) for _ in range(3))]) for n in range(60)]
    rows += [
        (60, [outlier, 3.0, 3.0, 3.0]),
        (61, [0.0, 2.0**45, 0.0, 1 / 256]),
        (62, [0.0, 2.0**45, 0.0, 2 / 256]),
    ]
    embeddings = table(scattered, "vec_id long, embedding array<double>", rows)
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    data = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    result = top_k_join(
        vectors.filter("vec_id % 5 = 0"), vectors, 4, pivots=6, tile_values=80
    )
    assert values(result) == list(score_all_pairs(data[::5], data, 4))


def test_raises_only_when_returned_score_overflows_int64(spark):
    queries = table(spark, SCHEMA, [(0, [4, 1])])
    data = [(1, [-(2**62), 0]), (2, [2**61 - 1, 3]), (3, [-(2**61), 0])]
    assert values(
        top_k_join(queries, table(spark, SCHEMA, data), 2, tile_values=2), "score"
    ) == [-(2**63), 2**63 - 1]
    with pytest.raises(Exception, match="rows 0 and 1 exceeds 64 bits"):
        top_k_join(queries, table(spark, SCHEMA, data), 3).collect()


def test_empty_input_returns_no_rows(spark):
    df = table(spark, SCHEMA, [(1, [1])])
    empty_df = table(spark, SCHEMA, [])
    without_queries = top_k_join(empty_df, df, 3)
    without_data = top_k_join(df, empty_df, 3)
    assert without_queries.dtypes == without_data.dtypes
    assert without_queries.collect() == without_data.collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [2.0**100],
    ]
    df = table(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    quantized = [row[0] for row in df.select(quantize(F.col("embedding"))).collect()]
    assert quantized == [[128, -1, 255], [], *[None] * 4, [2**108]]

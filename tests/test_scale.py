"""Test query plan properties that matter at scale: skew handling, scan pruning and broadcast size limits."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.analytics.spend import second_highest_by_supplier
from orderloom.catalog import all_queries, equivalent_sql
from orderloom.operators import joins, skew
from orderloom.operators.joins import join_many_to_one, resolve_natural_key
from orderloom.operators.ordered import BLOCK_COLUMN, range_partition
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.operators.pruning import in_ranges, compute_key_ranges
from orderloom.plans.feed import clean_headers, clean_lines
from orderloom.plans.migration import migrate
from orderloom.quality.rejects import supplier_rejects
from orderloom.reports.suppliers import supplier_order_info
from orderloom.schema import FEED, LINE
from orderloom.session import (
    run_concurrently,
    new_temp_path,
    released_afterwards,
    get_shared_folder,
    checkpoint_to_parquet,
)
from orderloom.sources.files import Folder
from orderloom.sources.tables import read_table, table_path
from orderloom.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.event_log import recording
from tests.support.rows import values

ROW_COUNT = 120_000


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with size thresholds scaled down to the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame in which a third of the rows share one key."""
    return cluster.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS id"
    )


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    min_ids = skewed.groupBy("key").agg(F.min("id").alias("first"))
    counts = (
        join_many_to_one(skewed, min_ids, "key")
        .groupBy("key")
        .agg(F.expr("count_if(id > first) AS later"))
    )
    assert "skew=true" in get_executed_plan(counts.filter("later > 0"))


def test_skew_join_applies_to_natural_key_lookup(cluster, skewed):
    parents = cluster.range(ROW_COUNT).selectExpr("id AS key", "id AS parent_id")
    assert "skew=true" in get_executed_plan(
        resolve_natural_key(skewed, parents, "key", "parent_id").agg(
            F.max("id"), F.max("parent_id")
        )
    )


def test_range_partition_splits_hot_key_across_blocks(skewed):
    max_block_rows = (
        range_partition(skewed, "key", "id")
        .groupBy(BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_rows < ROW_COUNT / 10


@pytest.mark.parametrize(
    "limit_bytes, is_broadcast", [(1_000_000, True), (50_000, False)]
)
def test_join_to_small_prunes_large_table_and_respects_broadcast_limit(
    cluster, data_root, monkeypatch, limit_bytes, is_broadcast
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    lines = read_table(cluster, str(data_root / "sf0.01"), LINE)
    wide_df = cluster.range(20, 120).selectExpr(
        "id AS order_id", "repeat('x', 1000) AS text"
    )
    joined = joins.join_to_small(lines, wide_df, "order_id")

    plan = get_executed_plan(joined)
    broadcast_keys = set(
        re.findall(r"BroadcastHashJoin \[.*?\], \[(?:coalesce\()?(\w+)", plan)
    )
    assert broadcast_keys == {"_one_order_id" if is_broadcast else "_filter_block"}
    assert "GreaterThanOrEqual(order_id,20), LessThanOrEqual(order_id,119)" in plan
    assert joined.count() == lines.join(wide_df, "order_id").count()


@pytest.mark.parametrize(
    "small_bytes, limit_bytes", [(10**9, 10**9), (0, 10**9), (0, 0)]
)
@pytest.mark.parametrize(
    "keys, expected", [("1, NULL", [None, 1]), ("int(NULL)", [None]), ("9", [])]
)
def test_join_to_small_is_consistent_across_strategies(
    spark, monkeypatch, small_bytes, limit_bytes, keys, expected
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", small_bytes)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    df = spark.sql("SELECT explode(array(1, 2, NULL)) AS key, 'stored' AS side")
    small_df = spark.sql(f"SELECT 7 AS id, explode(array({keys})) AS key")
    assert values(joins.join_to_small(df, small_df, "key", few_row_id="id")) == [
        (key, "stored", 7) for key in expected
    ]


@pytest.mark.parametrize(
    "key",
    ["id", "concat('PO', id)", "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 MINUTE"],
)
def test_outlier_key_does_not_defeat_range_pruning(spark, key):
    table = spark.range(100_000, 200_000).selectExpr("id", f"{key} AS key")
    batch = table.filter("id = 100007 OR id > 199000 AND id % 3 = 0")
    pruned_df = table.filter(in_ranges("key", compute_key_ranges(batch, "key")))
    assert batch.exceptAll(pruned_df).isEmpty() and pruned_df.count() <= 1001


@pytest.mark.parametrize(
    "name", ["run_all", "migrate_with_quarantine", "stream_line_header_match"]
)
def test_results_match_sql_with_large_table_join_strategy(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    write_edge_case_tables(tmp_path, seed=5)
    query = all_queries()[name]
    assert_same_rows(
        query(spark, str(tmp_path)).collect(),
        run_sql(equivalent_sql(query), tmp_path)[1],
    )


def test_only_medium_single_file_input_is_repartitioned(spark, data_root, tmp_path):
    tiny, medium = (
        read_table(spark, str(data_root / size), FEED) for size in ("sf0.001", "sf0.1")
    )
    medium.repartition(4).write.parquet(table_path(str(tmp_path), FEED))
    multi_file = read_table(spark, str(tmp_path), FEED)
    assert [
        ensure_parallelism(feed, "src_seq") is feed
        for feed in (tiny, medium, multi_file)
    ] == [True, False, True]


def test_single_file_with_enough_row_groups_is_not_shuffled(spark, data_root, tmp_path):
    arrow_table = pq.read_table(table_path(str(data_root / "sf0.1"), FEED))
    pq.write_table(arrow_table, table_path(str(tmp_path), FEED), row_group_size=5000)
    feed = read_table(spark, str(tmp_path), FEED)
    assert ensure_parallelism(feed, "src_seq") is feed


@pytest.mark.parametrize(
    "name", ["export_order_invoice_summary", "duplicate_billing", "order_register"]
)
def test_result_is_unchanged_after_shuffle_output_loss(cluster, data_root, name):
    result = all_queries()[name](cluster, str(data_root / "sf0.001"))
    expected = result.collect()
    spark_env = cluster.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), expected)


def test_period_filter_is_pushed_down_to_scan(cluster, data_root):
    plan = get_executed_plan(supplier_order_info(cluster, str(data_root / "sf0.001")))
    assert (
        "GreaterThanOrEqual(order_date,2022-01-01), LessThanOrEqual(order_date,2022-08-31)"
        in plan
    )
    assert "order_description" not in plan


def test_cleaning_prunes_unused_columns(cluster, data_root):
    plan = get_executed_plan(supplier_rejects(cluster, str(data_root / "sf0.001")))
    assert "Not(StringContains(order_ref,-))" in plan
    assert "order_date" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("clean", [clean_headers, clean_lines])
def test_cleaning_uses_single_codegen_stage_within_jit_size_limit(
    spark, data_root, clean
):
    execution = clean(
        read_table(spark, str(data_root / "sf0.001"), FEED)
    )._jdf.queryExecution()
    assert execution.executedPlan().toString().startswith("*(1) Project")
    assert execution.debug().codegenToSeq().head()._3().maxMethodCodeSize() < 8000


def test_load_scans_feed_twice(cluster, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SALTED_BYTES", 0)
    feed = read_table(cluster, str(data_root / "sf0.001"), FEED)
    with recording(cluster, tmp_path / "events") as log:
        assert migrate(Warehouse(cluster, str(tmp_path / "warehouse")), feed).succeeded
    assert log.scans_of("po_feed.parquet") == 2


def test_job_deletes_only_its_own_checkpoints(spark):
    earlier = checkpoint_to_parquet(spark.range(3))
    with released_afterwards(spark):
        scoped_dfs = [
            checkpoint_to_parquet(spark.range(1)),
            *run_concurrently(spark, lambda: checkpoint_to_parquet(spark.range(2))),
        ]
    later = checkpoint_to_parquet(spark.range(4))
    assert not [
        path
        for df in scoped_dfs
        for path in df.inputFiles()
        if Folder(spark, path).exists()
    ]
    assert (earlier.count(), later.count()) == (3, 4)


def test_top_two_per_group_is_limited_before_the_shuffle(cluster, data_root):
    assert "2, Partial" in get_executed_plan(
        second_highest_by_supplier(cluster, str(data_root / "sf0.001"))
    )


def test_temp_paths_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "anything")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]

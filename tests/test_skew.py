"""Salting spreads a hot key across tasks without adaptive query execution and never changes results."""

from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.goods import find_price_outliers
from orderloom.catalog import all_queries, equivalent_sql
from orderloom.models.anomalies import score_anomalies
from orderloom.models.corrections import suggest_dates
from orderloom.operators import joins, skew
from orderloom.operators.baskets import frequent_pairs, generate_item_pairs
from orderloom.operators.joins import (
    ForeignKey,
    join_many_to_one,
    resolve_natural_key,
    union_all,
)
from orderloom.operators.parallelism import task_count
from orderloom.operators.ranking import with_rank
from orderloom.operators.similarity import find_candidate_pairs
from orderloom.operators.skew import find_hot_keys
from orderloom.operators.time_range import min_in_range
from orderloom.plans.maintenance import find_invoice_state_changes
from orderloom.quality.supplier_details import list_supplier_variants
from orderloom.reports.orders import get_ranked_order_details
from orderloom.schema import FEED, INVOICE, INVOICE_LINE, LINE, ORDER, SUPPLIER
from orderloom.sources.tables import Ledger, read_paths
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.loading import find_changed_orders
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.event_log import recording
from tests.support.rows import feed, invoiced, ledger

ROW_COUNT = 300_000
JOB_ROW_COUNT = 30_000
# Matches the shuffle partition count of the static session.
PARTITION_COUNT = 16


def make_skewed_df(session, hot_key="0", rows=ROW_COUNT):
    """Build a DataFrame in which a third of the rows share the same key."""
    return session.range(rows).selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS key", "id")


def make_parent_df(session):
    return session.range(ROW_COUNT).selectExpr("id AS key", "-id AS parent_id")


def largest_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def fingerprint(rows):
    return rows.agg(F.count("*"), F.sum(F.hash(*sorted(rows.columns)))).first()


def test_key_is_hot_only_if_it_would_fill_a_partition(static):
    assert len(find_hot_keys(make_skewed_df(static), ["key"], "id").salts) == 1
    assert (
        find_hot_keys(make_skewed_df(static, hot_key="id % 50"), ["key"], "id") is None
    )


def test_hot_key_detection_does_not_scan_small_tables(static):
    assert (
        find_hot_keys(
            static.range(100).selectExpr("id", "int(raise_error('read')) AS key"),
            ["key"],
            "id",
        )
        is None
    )


def test_lookup_spreads_hot_key_across_partitions(static):
    def run_lookup(row_id):
        return resolve_natural_key(
            make_skewed_df(static), make_parent_df(static), "key", "parent_id", row_id
        ).filter("match_count < 2")

    assert largest_partition_fraction(run_lookup(None)) > 1 / 3
    assert largest_partition_fraction(run_lookup("id")) < 2 / PARTITION_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", ["0", "1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salted_join_matches_broadcast_join(static, how, hot_key):
    skewed_df = make_skewed_df(static, hot_key)
    lookup_df = static.range(-2, 1000, 2).selectExpr(
        "int(nullif(id, -2)) AS key", "id AS value"
    )
    salted_df = join_many_to_one(skewed_df, lookup_df, "key", how, row_id="id")
    assert (
        skew.SALT_COLUMN in salted_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert fingerprint(salted_df) == fingerprint(
        join_many_to_one(skewed_df, F.broadcast(lookup_df), "key", how)
    )


def test_join_parents_spreads_hot_key_across_partitions(static):
    child_df = make_skewed_df(static)
    joined_df = ForeignKey(child_df, "key", "id").join_parents(
        child_df, make_parent_df(static)
    )
    assert largest_partition_fraction(joined_df) < 2 / PARTITION_COUNT
    assert fingerprint(joined_df) == fingerprint(
        child_df.join(make_parent_df(static), "key")
    )


def test_join_children_spreads_hot_key_and_keeps_unmatched_parents(static):
    child_df = make_skewed_df(static)
    joined_df = ForeignKey(child_df, "key", "id").join_children(
        make_parent_df(static), child_df
    )
    assert largest_partition_fraction(joined_df) < 2 / PARTITION_COUNT
    assert fingerprint(joined_df) == fingerprint(
        make_parent_df(static).join(child_df, "key", "left")
    )


def orders_of_a_hot_supplier(session, folder):
    warehouse = Warehouse(session, str(folder))
    previous_snapshot = warehouse.current
    skewed_df = make_skewed_df(session, rows=JOB_ROW_COUNT)
    keys_by_table = {
        ORDER: skewed_df.toDF("supplier_id", "order_id"),
        SUPPLIER: skewed_df.selectExpr("id AS supplier_id"),
    }
    with warehouse.change() as draft:
        draft.append(
            {
                table: union_all([keys_df, draft.read(table)])
                for table, keys_df in keys_by_table.items()
            }
        )
    return find_changed_orders(previous_snapshot, warehouse.current)


def dates_of_one_shape(session, folder):
    feed_df = make_skewed_df(session, rows=JOB_ROW_COUNT).selectExpr(
        "id AS src_seq",
        "concat('PO', key) AS order_ref",
        "concat('Supplier ', key) AS supplier_name",
        "concat('03-06-', 1000 + key % 9000) AS order_date",
    )
    return suggest_dates(
        union_all([feed_df, read_paths(session, FEED, [])]), ledger(session, {})
    )


def amounts_of_hot_goods(session, folder):
    amount_expr = "CAST(id * id AS decimal(18,2)) AS order_line_amount"
    description_expr = "string(key) AS order_line_description"
    return find_price_outliers(
        make_skewed_df(session, rows=JOB_ROW_COUNT).selectExpr(
            "id AS order_line_id", description_expr, amount_expr
        )
    )


def ranks_of_a_common_value(session, folder):
    return with_rank(
        make_skewed_df(session, rows=JOB_ROW_COUNT),
        "key",
        "rank",
        dense=True,
        row_id="id",
    )


def spellings_of_a_hot_supplier(session, folder):
    feed_df = make_skewed_df(session, rows=JOB_ROW_COUNT).selectExpr(
        "id AS src_seq",
        "'PO1' AS order_ref",
        "string(key) AS supplier_name",
        "string(id) AS supp_email",
    )
    return list_supplier_variants(
        union_all([feed_df, read_paths(session, FEED, [])]),
        ledger(session, {}).suppliers,
    )


def events_of_a_hot_key(session, folder):
    skewed_df = make_skewed_df(session, rows=JOB_ROW_COUNT).selectExpr(
        "*", "id AS time"
    )
    return min_in_range(
        skewed_df, skewed_df.withColumnRenamed("id", "event"), before=5, after=5
    )


def baskets_with_a_hot_item(session, folder):
    baskets_df = make_skewed_df(session, rows=JOB_ROW_COUNT).selectExpr(
        "id AS basket", "string(key) AS item"
    )
    return frequent_pairs(baskets_df, Fraction(1, 100))


def make_skewed_ledger(session, hot_table):
    """Build tables linked one-to-one, except that a third of the rows in ``hot_table`` share the same parent."""
    amount_expr = f"CAST(if(id < {JOB_ROW_COUNT - 1}, 1000, 2000) AS decimal(18,2))"
    exprs_by_table = {
        SUPPLIER: ["string(id) AS name"],
        ORDER: [
            *(
                "key AS supplier_id",
                "concat('PO', id) AS order_ref",
                "string(id) AS order_description",
            ),
            *(
                f"{amount_expr} AS order_total_amount",
                "DATE '2022-01-01' AS order_date",
            ),
        ],
        LINE: [
            *(
                "key AS order_id",
                "1 AS order_line_number",
                "'Pens' AS order_line_description",
            ),
            f"{amount_expr} AS order_line_amount",
        ],
        INVOICE: ["'INV1' AS invoice_reference", "DATE '2022-02-01' AS invoice_date"],
        INVOICE_LINE: ["id AS invoice_id", "key AS order_line_id"],
    }

    def read_table(table):
        df = make_skewed_df(session, "0" if table == hot_table else "id", JOB_ROW_COUNT)
        return union_all(
            [
                df.selectExpr(f"id AS {table.key}", *exprs_by_table[table]),
                read_paths(session, table, []),
            ]
        )

    return Ledger(read_table)


def invoices_of_a_hot_line(session, folder):
    return find_invoice_state_changes(
        feed(session, invoiced("PO0-1")), make_skewed_ledger(session, INVOICE_LINE)
    )


def purchases_of_a_hot_supplier(session, folder):
    return score_anomalies(make_skewed_ledger(session, ORDER))


def tied_orders_of_a_hot_supplier(session, folder):
    return get_ranked_order_details(make_skewed_ledger(session, ORDER))


@pytest.mark.parametrize(
    "job",
    [
        orders_of_a_hot_supplier,
        dates_of_one_shape,
        amounts_of_hot_goods,
        ranks_of_a_common_value,
        spellings_of_a_hot_supplier,
        events_of_a_hot_key,
        baskets_with_a_hot_item,
        invoices_of_a_hot_line,
        purchases_of_a_hot_supplier,
        tied_orders_of_a_hot_supplier,
    ],
)
def test_job_does_not_shuffle_hot_key_into_single_task(
    static, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(skew, "MIN_SALTED_BYTES", 0)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with recording(static, tmp_path / "events") as event_log:
        job(static, tmp_path).write.format("noop").mode("append").save()
    assert 0 < event_log.most_rows_shuffled_into_a_task < JOB_ROW_COUNT / 4


def test_item_pairs_for_large_basket_are_spread_across_tasks(static):
    basket_df = static.range(1).selectExpr("sequence(1, 1500) AS items", "1 AS copies")
    pairs_df = generate_item_pairs(basket_df)
    assert pairs_df.count() == 1500 * 1499 // 2
    assert largest_partition_fraction(pairs_df) < 2 / task_count(basket_df)


def test_candidate_pairs_for_hot_variant_are_spread_across_tasks(static):
    texts_df = static.createDataFrame(
        [(n, "LTD" + 2 * chr(0x4E00 + n)) for n in range(2000)],
        "text_id long, text string",
    )
    pairs_df = find_candidate_pairs(texts_df)
    assert pairs_df.count() == 2000 * 1999 // 2
    assert largest_partition_fraction(pairs_df) < 1 / 4


def test_aggressive_salting_preserves_query_results(scattered, tmp_path, monkeypatch):
    for name, value in {
        "MIN_SALTED_BYTES": 0,
        "SAMPLED_SHARE": 0.4,
        "MIN_SIGHTINGS": 1,
    }.items():
        monkeypatch.setattr(skew, name, value)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda rows: 1000)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    write_edge_case_tables(tmp_path, seed=6)
    queries = all_queries()

    def assert_matches_sql(query_name):
        query = queries[query_name]
        assert_same_rows(
            query(scattered, str(tmp_path)).collect(),
            run_sql(equivalent_sql(query), tmp_path)[1],
        )

    query_names = [
        "run_all",
        "migrate_with_quarantine",
        "constrained_insert",
        "load_preview",
        "check_foreign_key",
    ]
    query_names += [
        "order_register",
        "duplicate_billing",
        "invoice_lag_percentiles",
        "line_amount_outliers",
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(assert_matches_sql, query_names))

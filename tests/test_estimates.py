"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict
from decimal import Decimal

import pytest

from orderloom.analytics import estimates
from orderloom.schema import INVOICE, INVOICE_LINE
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import run_sql
from tests.support.rows import feed, ledger, values

KEYS_SQL = """
    SELECT sent_at, nullif(trim(supplier_name, ' '), '') AS supplier,
        regexp_extract_all(order_ref, '[^-]+')[1] AS "order",
        nullif(invoice_reference, '') AS invoice, nullif(order_description, '') AS description
    FROM po_feed
"""


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "large":
        return str(data_root / "sf0.1")
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir, seed=4, main_feed_loads=False)
    return str(edge_case_dir)


def test_cardinality(spark, data_dir):
    sql = f"""
        SELECT coalesce(sent_month, 'all'), count(*),
            count(DISTINCT supplier), count(DISTINCT "order"), count(DISTINCT invoice)
        FROM (SELECT *, coalesce(strftime(sent_at, '%Y-%m'), 'unknown') AS sent_month FROM ({KEYS_SQL}))
        GROUP BY ROLLUP (sent_month) ORDER BY 1
    """
    expected = [
        (
            month,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for month, row_count, *distinct_counts in run_sql(sql, data_dir)[1]
    ]
    assert values(estimates.approx_feed_cardinality(spark, data_dir)) == expected


def test_heavy_keys_rejects_share_below_sketch_precision(spark):
    with pytest.raises(ValueError, match="share"):
        estimates.find_heavy_keys(feed(spark), share=0.0001)


def test_heavy_keys(spark, data_dir):
    sql = f"""
        SELECT kind, key, count(*)
        FROM ({KEYS_SQL}) UNPIVOT (key FOR kind IN (supplier, "order", description)) GROUP BY ALL
    """
    exact = {(kind, key): count for kind, key, count in run_sql(sql, data_dir)[1]}
    [(row_count,)] = run_sql("SELECT count(*) FROM po_feed", data_dir)[1]
    approx = {
        (kind, key): estimate
        for kind, key, estimate in estimates.approx_heavy_keys(
            spark, data_dir
        ).collect()
    }

    assert {
        key for key, count in exact.items() if count >= 0.01 * row_count
    } <= approx.keys()
    for key, estimate in approx.items():
        assert (
            exact[key] >= 0.005 * row_count
            and abs(estimate - exact[key]) <= 0.002 * row_count + 1
        )


def assert_near_rank(estimate, amounts, quantile):
    ranks = [
        rank
        for rank, amount in enumerate(sorted(amounts), start=1)
        if amount == estimate
    ]
    assert any(
        abs(rank - quantile * len(amounts)) <= 0.002 * len(amounts) + 1
        for rank in ranks
    )


def test_quantiles(spark, data_dir):
    sql = """
        SELECT date_trunc('month', invoice_date)::DATE, invoice_status, invoice_amount
        FROM po_invoice JOIN po_invoice_line USING (invoice_id)
    """
    groups = defaultdict(list)
    for period, status, amount in run_sql(sql, data_dir)[1]:
        groups[period, status].append(amount)
    rows = estimates.approx_invoice_quantiles(spark, data_dir).collect()

    assert {(row.period, row.invoice_status): row.line_count for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        for name, quantile in estimates.QUANTILES.items():
            assert_near_rank(
                row[name], groups[row.period, row.invoice_status], quantile
            )


def test_quantiles_of_many_large_amounts_preserve_decimal_precision(spark):
    amounts = [Decimal("9000000000000000.01") + 7 * step for step in range(60_000)]
    tables = ledger(
        spark,
        {
            INVOICE: [{}],
            INVOICE_LINE: [{"invoice_amount": amount} for amount in amounts],
        },
    )
    row = estimates.estimate_invoice_quantiles(tables).first()
    for name, quantile in estimates.QUANTILES.items():
        assert_near_rank(row[name], amounts, quantile)

"""Test the lookup of stored lines duplicated by a feed, when few or nearly all lines match."""

import pytest

from orderloom.operators import joins
from orderloom.plans.repeats import join_line_invoices
from orderloom.schema import INVOICE, INVOICE_LINE, LINE
from tests.support.event_log import recording
from tests.support.rows import ledger, values


@pytest.mark.parametrize("wanted, is_searched", [(3, True), (25, False)])
def test_filters_are_built_only_for_selective_lookups(
    static, tmp_path, monkeypatch, wanted, is_searched
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    links = [(2, 5), (2, 99), *((n, n) for n in range(2, 31))]
    tables = ledger(
        static,
        {
            LINE: [{}] * 30,
            INVOICE: [{"invoice_reference": f"INV{n}"} for n in range(1, 31)],
            INVOICE_LINE: [
                {LINE.key: line, INVOICE.key: invoice} for line, invoice in links
            ],
        },
    )
    with recording(static, tmp_path / "events") as log:
        joined = join_line_invoices(
            tables, tables.lines.filter(f"order_line_id <= {wanted}")
        )
    expected = sorted(
        (line, f"INV{invoice}")
        for line, invoice in links
        if line <= wanted and invoice <= 30
    )
    assert values(joined, LINE.key, "invoice_reference") == expected
    assert (log.rows_written > 0) == is_searched

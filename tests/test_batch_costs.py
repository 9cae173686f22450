"""Tests for the shuffle volume of a batch whose orders exceed the broadcast limit."""

import pytest

from orderloom.operators import joins
from orderloom.plans.batches import BATCH_LOG, load_batch
from orderloom.plans.quarantine import PARKED_LINES, QUARANTINE
from orderloom.schema import ORDER
from orderloom.session import checkpoint_to_parquet
from orderloom.sources.warehouse import Warehouse
from tests.support.event_log import recording
from tests.support.rows import (
    feed,
    header,
    invoiced,
    incompressible_text,
    seed_warehouse,
    values,
)


@pytest.mark.parametrize("limit_bytes", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_raw_text_is_pruned_for_valid_lines_and_kept_for_quarantined_and_parked_lines(
    static, tmp_path, monkeypatch, limit_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    warehouse = Warehouse(static, str(tmp_path / "warehouse"))
    seed_warehouse(warehouse, {ORDER: [{"order_ref": "PO2"}] * 2})
    valid_lines = [
        invoiced(f"PO1-{n}", supp_address=incompressible_text(n, 2000))
        for n in range(1000)
    ]
    unresolved_lines = invoiced("PO2-1", supp_address="two orders"), invoiced(
        "PO3-1", supp_address="no order"
    )
    feed_df = checkpoint_to_parquet(
        feed(static, header(), *valid_lines, *unresolved_lines)
    )
    with recording(static, tmp_path / "events") as log:
        load_batch(warehouse, feed_df, 1)
    assert values(warehouse.read(BATCH_LOG)) == [(1, 1003, 1, 1, 1000, 1000, 1, 1)]
    assert values(warehouse.read(QUARANTINE), "supp_address", "problems") == [
        ("two orders", "order_ref:ambiguous")
    ]
    assert values(warehouse.read(PARKED_LINES), "supp_address") == ["no order"]
    assert log.bytes_shuffled < 1000 * 2000 / 4

"""Test the shuffle volume of a strict load that resumes after its header stages."""

from orderloom.plans.migration import Stage, migrate
from orderloom.quality.integrity import count_violations
from orderloom.schema import INVOICE_LINE, LINE, ORDER
from orderloom.session import checkpoint_to_parquet
from orderloom.sources.warehouse import Warehouse
from tests.support.event_log import recording
from tests.support.rows import feed, header, invoiced, incompressible_text, values


def test_invoice_values_are_shuffled_only_once(static, tmp_path):
    warehouse = Warehouse(static, str(tmp_path / "warehouse"))
    lines = [
        invoiced(f"PO1-{n}", invoice_description=incompressible_text(n, 200))
        for n in range(5000)
    ]
    df = checkpoint_to_parquet(feed(static, header(), *lines))
    migrate(warehouse, df, [Stage.SUPPLIERS, Stage.ORDERS])
    with recording(static, tmp_path / "events") as log:
        assert migrate(warehouse, df).succeeded
    assert (
        values(warehouse.read(LINE), ORDER.key)
        == values(warehouse.read(ORDER), ORDER.key) * 5000
    )
    assert (
        warehouse.read(INVOICE_LINE).count() == 5000
        and count_violations(warehouse.current.ledger).isEmpty()
    )
    assert log.bytes_shuffled < 2 * 5000 * 200

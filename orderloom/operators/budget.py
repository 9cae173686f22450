"""Sequential approval of amounts against a budget.

All rows before an account's first rejection are approved, so a running sum handles most rows. After
that, each decision depends on all previous ones and cannot be expressed as a sum. Only those rows are
sorted and range-partitioned into blocks, and each task processes one block from its opening balance.

If an account spans blocks, those opening balances must be resolved first. Simulating a block also gives
the range of opening balances that yield the same decisions. Balances are propagated across blocks using
these ranges, and blocks whose balance is out of range are simulated again in parallel with better
estimates. Every pass resolves at least one more block per account. Accounts that stay within budget,
or stay exhausted, converge in a few passes regardless of size. For the others, the lookahead halves
on each pass, which keeps the total work linear in the number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby, islice, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.operators.joins import broadcast_join_if_fits
from orderloom.operators.ordered import (
    BLOCK_COLUMN,
    range_partition,
    with_running_aggregates,
    total_before,
)
from orderloom.schema import MONEY_TOTAL
from orderloom.session import checkpoint, checkpoint_to_parquet

# The functions below run on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CENTS_TYPE = pa.decimal128(28, 0)
_UNBOUNDED = 10**27
_CHARGE_COLUMNS = (BLOCK_COLUMN, "_account", "_budget", "_amount")
_SIMULATION_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("block", "first_account", "last_account")),
        *((name, _CENTS_TYPE) for name in ("opening", "closing", "slack", "shortfall")),
    ]
)
# Number of initial passes that simulate every unresolved block.
_FULL_PASSES = 3


@dataclass
class _BlockSimulation:
    """Result of simulating a block's last account from a given opening balance, in cents.

    Decisions are unchanged if the opening balance falls by up to ``slack`` or rises by less than ``shortfall``.
    """

    block: int
    first_account: int
    last_account: int
    opening: int
    closing: int
    slack: int = _UNBOUNDED
    shortfall: int = _UNBOUNDED

    def holds_for(self, opening: int) -> bool:
        return -self.slack <= opening - self.opening < self.shortfall


def _iter_charges(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
    return zip(*(batch.column(name).to_numpy().tolist() for name in _CHARGE_COLUMNS))


def _simulate_blocks(
    openings: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one ``_BlockSimulation`` row per block of the sorted input."""
    simulations, simulation = {}, None
    for block, account, budget, amount in chain.from_iterable(
        map(_iter_charges, batches)
    ):
        if simulation is None or block != simulation.block:
            opening = openings.get(block, budget)
            simulation = simulations[block] = _BlockSimulation(
                block, account, account, opening, opening
            )
        elif account != simulation.last_account:
            simulation = simulations[block] = _BlockSimulation(
                block, simulation.first_account, account, budget, budget
            )
        if amount <= 0:
            simulation.closing -= amount
        elif amount <= simulation.closing:
            simulation.closing -= amount
            simulation.slack = min(simulation.slack, simulation.closing)
        else:
            simulation.shortfall = min(
                simulation.shortfall, amount - simulation.closing
            )
    yield pa.RecordBatch.from_pylist(
        [vars(simulation) for simulation in simulations.values()], _SIMULATION_SCHEMA
    )


def _apply_budget_to_block(
    openings: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append ``approved`` and the remaining balance in cents (``_left``) to the sorted rows of one block."""
    current_account = balance = None
    for batch in batches:
        decisions, balances = [], []
        for block, account, budget, amount in _iter_charges(batch):
            if account != current_account:
                balance = (
                    openings.get(block, budget) if current_account is None else budget
                )
                current_account = account
            approved = amount <= 0 or amount <= balance
            if approved:
                balance -= amount
            decisions.append(approved)
            balances.append(balance)
        with_decisions = batch.append_column(
            "approved", pa.array(decisions, pa.bool_())
        )
        yield with_decisions.append_column("_left", pa.array(balances, _CENTS_TYPE))


def _propagate_opening_balances(
    simulations: Sequence[_BlockSimulation],
) -> tuple[dict[int, int], list[_BlockSimulation]]:
    """Return opening balances for blocks that continue an account, and the simulations those balances invalidate."""
    openings, unresolved = {}, []
    account = balance = None
    for simulation in simulations:
        if simulation.first_account == account:
            openings[simulation.block] = balance
        if simulation.last_account != account:
            account = simulation.last_account
            balance = simulation.closing
        elif simulation.holds_for(balance):
            balance += simulation.closing - simulation.opening
        else:
            # Only an estimate for the next pass. An exhausted block tends to close similarly for any opening balance.
            unresolved.append(simulation)
            balance = (
                simulation.closing
                if simulation.shortfall < _UNBOUNDED
                else max(balance + simulation.closing - simulation.opening, 0)
            )
    return openings, unresolved


def _resolve_opening_balances(blocks: DataFrame) -> dict[int, int]:
    """Compute the exact opening balance of each block that continues an account. Collects only one row per block."""
    block_bounds = sorted(
        blocks.groupBy(BLOCK_COLUMN)
        .agg(F.min("_account").alias("first"), F.max("_account").alias("last"))
        .collect()
    )
    spanning_accounts = {
        current.first
        for previous, current in pairwise(block_bounds)
        if previous.last == current.first
    }
    if not spanning_accounts:
        return {}
    # Checkpoint to Parquet so that each pass reads only the files for the blocks it simulates.
    row_order = F.monotonically_increasing_id().alias("place")
    charges = checkpoint_to_parquet(
        blocks.where(F.col("_account").isin(spanning_accounts)).select(
            *_CHARGE_COLUMNS, row_order
        )
    )

    simulations, openings = {}, {}
    pending_blocks = [
        bounds[BLOCK_COLUMN]
        for bounds in block_bounds
        if spanning_accounts & {bounds.first, bounds.last}
    ]
    for next_pass in count(2):
        sorted_charges = (
            charges.where(F.col(BLOCK_COLUMN).isin(pending_blocks))
            .repartition(len(pending_blocks), BLOCK_COLUMN)
            .sortWithinPartitions("place")
        )
        results = sorted_charges.mapInArrow(
            partial(_simulate_blocks, openings), from_arrow_schema(_SIMULATION_SCHEMA)
        )
        simulations.update(
            {row.block: _BlockSimulation(*map(int, row)) for row in results.collect()}
        )
        openings, unresolved = _propagate_opening_balances(
            [simulations[block] for block in sorted(simulations)]
        )
        if not unresolved:
            return openings
        lookahead = max(len(simulations) >> max(next_pass - _FULL_PASSES, 0), 1)
        by_account = groupby(unresolved, attrgetter("last_account"))
        pending_blocks = [
            simulation.block
            for _, group in by_account
            for simulation in islice(group, lookahead)
        ]


def _decide_in_turn(
    rows: DataFrame, account: str, order: Sequence[str], amount: str, budget: str
) -> DataFrame:
    blocks = checkpoint(
        range_partition(rows, account, *order).sortWithinPartitions(account, *order)
    ).selectExpr(
        "*",
        f"`{account}` AS _account",
        f"CAST(`{budget}` * 100 AS BIGINT) AS _budget",
        f"CAST(`{amount}` * 100 AS BIGINT) AS _amount",
    )
    schema = f"{blocks.schema.toDDL()}, approved boolean, _left decimal(28,0)"
    with_decisions = blocks.mapInArrow(
        partial(_apply_budget_to_block, _resolve_opening_balances(blocks)), schema
    )
    return with_decisions.select(
        *rows.columns,
        "approved",
        F.expr("_left * 0.01").cast(MONEY_TOTAL).alias("budget_left"),
    )


def draw_down(
    rows: DataFrame, account: str, order: Sequence[str], amount: str, budget: str
) -> DataFrame:
    """Add ``approved`` and ``budget_left``, processing rows in ``order`` within each integer ``account``.

    An amount is approved if it is non-positive or fits the account's remaining ``budget``. Only approved
    amounts change the balance, so a small amount can still be approved after a larger one is rejected.
    """
    with_totals = with_running_aggregates(
        rows, by=[account], order=order, _spent=total_before(amount)
    )
    sort_key = F.struct(*order)
    balance_before = F.col(budget) - F.col("_spent")
    first_rejections = checkpoint_to_parquet(
        with_totals.where(F.col(amount) > F.greatest(balance_before, F.lit(0)))
        .groupBy(account)
        .agg(
            F.min(sort_key).alias("_refused_at"),
            F.min_by(balance_before, sort_key).alias("_unspent"),
        )
    )
    joined = broadcast_join_if_fits(
        with_totals, first_rejections, account, "left", row_id=order[-1]
    )
    needs_sequential_pass = F.coalesce(sort_key >= F.col("_refused_at"), F.lit(False))
    balance_after = (balance_before - F.col(amount)).cast(MONEY_TOTAL)
    approved_df = joined.where(~needs_sequential_pass).select(
        *rows.columns, F.lit(True).alias("approved"), balance_after.alias("budget_left")
    )
    pending_df = joined.where(needs_sequential_pass).select(*rows.columns, "_unspent")
    return approved_df.union(
        _decide_in_turn(pending_df, account, order, amount, "_unspent").drop("_unspent")
    )

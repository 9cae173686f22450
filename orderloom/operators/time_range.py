"""Find the minimum event within a time window around each row, without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_many_to_one, semi_join, union_all
from orderloom.operators.ordered import min_preceding, with_running_aggregates
from orderloom.session import checkpoint, checkpoint_to_parquet


def _sliding_window_min(
    df: DataFrame, events: DataFrame, before: int, after: int
) -> DataFrame:
    """Compute the sliding window minimum from two running minima (van Herk, 1992).

    Time is split into buckets as wide as the window. Any window is then a suffix of one bucket plus a prefix
    of the next, covered by a backward and a forward scan.
    """
    window_size = before + after + 1
    scan_points = union_all(
        [
            events.selectExpr(
                "key", "stack(2, 1, time, -1, time) AS (direction, at)", "event"
            ),
            df.selectExpr(
                "key",
                f"stack(2, 1, time + {after}, -1, time - {before}) AS (direction, at)",
                "id",
            ),
        ]
    ).selectExpr(
        "key",
        "direction",
        f"at - pmod(at, {window_size}) AS span",
        "direction * at AS position",
        "id",
        "event",
    )
    # Events have a null id, so they sort before input rows at the same position.
    running_minima = with_running_aggregates(
        scan_points,
        by=["key", "direction", "span"],
        order=["position", "id"],
        found=min_preceding("event"),
    )
    return (
        running_minima.filter("id IS NOT NULL")
        .groupBy("id", "key")
        .agg(F.min("found").alias("event"))
    )


def min_in_range(
    df: DataFrame, events: DataFrame, before: int, after: int
) -> DataFrame:
    """For each row, find its key's minimum ``event`` from ``time - before`` to ``time + after``, inclusive.

    ``df`` has a unique ``id``, a ``key`` and an integer ``time``; ``events`` has a ``key``, a ``time`` and an
    orderable ``event``. Null keys and times never match. Returns ``id``, ``key`` and ``event``.

    A single join resolves rows whose key has no events, has all its events at one time, or has its minimum
    event in range. Only the remaining rows need the sliding window.
    """
    events = events.filter("key IS NOT NULL AND time IS NOT NULL")
    key_stats = events.groupBy("key").agg(
        F.min(F.struct("event", "time")).alias("best"),
        F.expr("min(time) < max(time) AS varies"),
    )
    in_range = f"best.time BETWEEN time - {before} AND time + {after}"
    first_pass_df = checkpoint(
        join_many_to_one(df, key_stats, "key", "left", row_id="id").selectExpr(
            "id",
            "key",
            "time",
            f"if({in_range}, best.event, NULL) AS event",
            f"(varies AND NOT {in_range}) IS TRUE AS is_open",
        )
    )
    resolved_df = first_pass_df.filter("NOT is_open").select("id", "key", "event")
    unresolved_df = first_pass_df.filter("is_open")
    if unresolved_df.isEmpty():
        return resolved_df
    min_event_per_time = checkpoint_to_parquet(
        events.groupBy("key", "time").agg(F.min("event").alias("event"))
    )
    candidate_events = semi_join(
        min_event_per_time, unresolved_df, "key", row_id="time"
    )
    return resolved_df.union(
        _sliding_window_min(unresolved_df, candidate_events, before, after)
    )

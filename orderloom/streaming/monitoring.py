"""Streaming jobs that maintain monitoring metrics and follow-up lists."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from orderloom.catalog import query
from orderloom.functions.dates import epoch_micros, month_of, normalize_date
from orderloom.functions.references import parent_ref
from orderloom.functions.text import trimmed
from orderloom.operators.joins import filter_by_batch_keys, semi_join
from orderloom.operators.merge import first_per_key
from orderloom.operators.pruning import in_ranges, compute_key_ranges
from orderloom.operators.time_range import min_in_range
from orderloom.plans.feed import (
    HEADER_COLUMNS,
    IS_HEADER,
    IS_INVOICED_LINE,
    IS_LINE,
    LINE_COLUMNS,
    clean_headers,
    clean_lines,
)
from orderloom.schema import (
    BRANCH_FEED,
    LINE,
    MONEY,
    MONEY_TOTAL,
    Field,
    Table,
    number,
    text,
)
from orderloom.sources.warehouse import Transaction, Snapshot
from orderloom.streaming.backfill import run_trial_backfill
from orderloom.streaming.change_log import ChangeLog
from orderloom.streaming.runner import (
    StreamJob,
    aggregate_with_new_key_flag,
    aggregate_first_seen_keys,
)

# Maximum time by which a matching header may precede or follow its line.
MAX_HEADER_LEAD = timedelta(days=90)
MAX_HEADER_DELAY = timedelta(days=7)

DAILY_QUALITY = ChangeLog(
    Table(
        "daily_quality",
        Field("sent_date", DateType()),
        *map(
            number,
            (
                "row_count",
                "header_count",
                "line_count",
                "unreadable_dates",
                "dirty_amounts",
            ),
        ),
    ),
    keys=["sent_date"],
)
SUPPLIER_MONTHS = ChangeLog(
    Table(
        "supplier_month",
        text("supplier_name"),
        Field("period", DateType()),
        number("order_count"),
        Field("order_total", MONEY_TOTAL),
    ),
    keys=["supplier_name", "period"],
    increments=True,
)

_BILLED_LINE_KEY = (
    "invoice_reference",
    "order_ref",
    "order_line_number",
    "order_line_description",
)
# Each billed line that was ever pending, with its contribution to the invoice's pending amount (null once settled).
PENDING_LINES = ChangeLog(
    Table(
        "pending_line",
        text("invoice_reference"),
        text("order_ref"),
        LINE["order_line_number"],
        LINE["order_line_description"],
        Field("pending_amount", MONEY),
    ),
    keys=_BILLED_LINE_KEY,
    listed="pending_amount IS NOT NULL",
)
FOLLOW_UPS = ChangeLog(
    Table(
        "follow_up",
        text("invoice_reference"),
        number("billed_lines"),
        number("pending_lines"),
        Field("pending_amount", MONEY_TOTAL),
    ),
    keys=["invoice_reference"],
    increments=True,
    listed="pending_lines > 0",
)

SEEN_HEADERS = Table(
    "seen_header",
    number("src_seq"),
    text("order_ref"),
    number("sent_micros"),
    text("name"),
)
SEEN_LINES = Table(
    "seen_line", number("src_seq"), text("order_ref"), number("sent_micros")
)
HEADER_MATCHES = Table(
    "header_match",
    number("src_seq"),
    number("header_seq"),
    number("header_micros"),
    text("supplier_name"),
)

_QUALITY_COLUMNS = (
    *("src_seq", "sent_at", "order_ref", "invoice_reference"),
    *("order_date", "invoice_date", "order_total_amount", "order_line_amount"),
)


def _aggregate_daily_quality(feed: DataFrame) -> DataFrame:
    classified_df = feed.filter("sent_at IS NOT NULL").selectExpr(
        "to_date(sent_at) AS sent_date",
        f"{IS_HEADER} AS is_header",
        f"{IS_LINE} AS is_line",
        f"({IS_HEADER}) OR ({IS_INVOICED_LINE}) AS needs_date",
        f"if({IS_HEADER}, order_date, invoice_date) AS date_text",
        f"coalesce(if({IS_HEADER}, order_total_amount, order_line_amount), '') AS amount_text",
    )
    return classified_df.groupBy("sent_date").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_header").alias("header_count"),
        F.count_if("is_line").alias("line_count"),
        F.count_if(F.col("needs_date") & F.isnull(normalize_date("date_text"))).alias(
            "unreadable_dates"
        ),
        F.count_if(
            F.expr("is_header OR is_line") & ~F.col("amount_text").rlike(r"\A[0-9,]+\z")
        ).alias("dirty_amounts"),
    )


def _select_new_orders(feed: DataFrame) -> DataFrame:
    """Return the supplier, date and total from each order's first header, dropping rows where any is null."""
    first_header = F.min_by(
        F.struct("name", "order_date", "order_total_amount"), "src_seq"
    ).alias("first")
    return (
        aggregate_first_seen_keys(clean_headers(feed), ["order_ref"], first_header)
        .select("first.*")
        .dropna()
    )


def _update_supplier_months(draft: Transaction, orders: DataFrame) -> None:
    monthly_df = orders.groupBy("name", month_of("order_date")).agg(
        F.count("*"), F.sum("order_total_amount")
    )
    SUPPLIER_MONTHS.record(draft, monthly_df.toDF(*SUPPLIER_MONTHS.table.columns))


def _get_latest_pending_amounts(feed: DataFrame) -> DataFrame:
    """Return the ``pending_amount`` of each billed line's latest record, or null if that record is not pending."""
    pending_amount = F.expr(
        "if(invoice_status = 'Pending', zeroifnull(invoice_amount), NULL)"
    )
    return aggregate_with_new_key_flag(
        clean_lines(feed.filter(IS_INVOICED_LINE), "sent_at"),
        _BILLED_LINE_KEY,
        F.max_by(pending_amount, F.struct("sent_at", "src_seq")).alias(
            "pending_amount"
        ),
        (F.count(pending_amount) > 0).alias("was_ever_pending"),
    )


def _update_follow_ups(draft: Transaction, lines: DataFrame) -> None:
    """Update invoice totals by adding the batch's billed lines and retracting their previous contributions."""
    updated_df = lines.filter("was_ever_pending AND NOT is_new")
    stored_df = filter_by_batch_keys(
        draft.read(PENDING_LINES.stored),
        updated_df,
        "invoice_reference",
        row_id="order_ref",
    )
    previous_df = PENDING_LINES.fold(
        semi_join(stored_df, updated_df, *_BILLED_LINE_KEY)
    )
    changes_df = lines.selectExpr(
        "invoice_reference", "is_new", "pending_amount", "1 AS sign"
    ).union(
        previous_df.selectExpr("invoice_reference", "false", "pending_amount", "-1")
    )
    increments_df = changes_df.groupBy("invoice_reference").agg(
        F.count_if("is_new").alias("billed_lines"),
        F.expr("sum(if(pending_amount IS NULL, 0, sign)) AS pending_lines"),
        F.expr("sum(sign * zeroifnull(pending_amount)) AS pending_amount"),
    )
    FOLLOW_UPS.record(
        draft,
        increments_df.filter(
            "billed_lines <> 0 OR pending_lines <> 0 OR pending_amount <> 0"
        ),
    )
    PENDING_LINES.record(
        draft,
        lines.filter("was_ever_pending").sortWithinPartitions("invoice_reference"),
    )


def _select_order_ref_events(feed: DataFrame) -> DataFrame:
    return feed.filter("order_ref <> ''").select(
        "src_seq",
        F.expr(IS_HEADER).alias("is_header"),
        parent_ref("order_ref").alias("order_ref"),
        epoch_micros("sent_at").alias("sent_micros"),
        trimmed("supplier_name").alias("name"),
    )


def _filter_history_for_batch(
    history_df: DataFrame, batch_df: DataFrame, before: int, after: int
) -> DataFrame:
    """Return historical rows for the batch's orders, pruning files outside the time windows of its rows."""
    time_ranges = (
        (start - before, end + after)
        for start, end in compute_key_ranges(batch_df, "sent_micros")
    )
    return filter_by_batch_keys(
        history_df.filter(in_ranges("sent_micros", time_ranges)),
        batch_df,
        "order_ref",
        row_id="src_seq",
    )


def _match_lines_to_headers(draft: Transaction, rows: DataFrame) -> None:
    """Match the batch's lines to headers, and rematch earlier lines of orders that have a header in the batch."""
    lead_micros, delay_micros = (
        limit // timedelta(microseconds=1)
        for limit in (MAX_HEADER_LEAD, MAX_HEADER_DELAY)
    )
    seen_headers_df = draft.read(SEEN_HEADERS)
    seen_lines_df = draft.read(SEEN_LINES)
    # Sort by order_ref so that a few old references do not widen the min/max statistics of every page in a file.
    rows = rows.sortWithinPartitions("order_ref")
    headers_df, lines_df = draft.append_and_read(
        {
            SEEN_HEADERS: rows.filter("is_header"),
            SEEN_LINES: rows.filter("NOT is_header"),
        }
    )
    affected_df = lines_df.union(
        _filter_history_for_batch(
            seen_lines_df, headers_df, before=delay_micros, after=lead_micros
        )
    )
    candidates_df = headers_df.union(
        _filter_history_for_batch(
            seen_headers_df, lines_df, before=lead_micros, after=delay_micros
        )
    )
    events_df = candidates_df.selectExpr(
        "order_ref AS key",
        "sent_micros AS time",
        "struct(src_seq, sent_micros, name) AS event",
    )
    joined_df = min_in_range(
        affected_df.toDF("id", "key", "time"), events_df, lead_micros, delay_micros
    )
    matches_df = (
        joined_df.filter("event IS NOT NULL")
        .select("id", "event.*")
        .toDF(*HEADER_MATCHES.columns)
    )
    draft.append({HEADER_MATCHES: matches_df})


def current_matches(tables: Snapshot) -> DataFrame:
    """Return every line seen so far with the first header in its time window, or nulls if still unmatched."""
    first_match_df = first_per_key(
        tables.read(HEADER_MATCHES), ["src_seq"], "header_seq"
    )
    return (
        tables.read(SEEN_LINES)
        .join(first_match_df, "src_seq", "left")
        .selectExpr(
            "src_seq",
            "order_ref AS parent_ref",
            "header_seq",
            "supplier_name",
            "header_micros > sent_micros AS header_was_late",
        )
    )


# These three jobs produce the same tables regardless of arrival order.
MONITOR_QUALITY = StreamJob(
    "watch_quality",
    _aggregate_daily_quality,
    DAILY_QUALITY.record,
    stateful=True,
    reads=_QUALITY_COLUMNS,
)
FOLLOW_UP_INVOICES = StreamJob(
    "follow_up_invoices",
    _get_latest_pending_amounts,
    _update_follow_ups,
    stateful=True,
    reads=(*LINE_COLUMNS, "sent_at"),
)
MATCH_HEADERS = StreamJob(
    "match_headers",
    _select_order_ref_events,
    _match_lines_to_headers,
    reads=("src_seq", "order_ref", "supplier_name", "sent_at"),
)
# Each order is taken from the first batch containing it, which has its lowest src_seq if batches are in src_seq order.
AGGREGATE_SUPPLIER_TOTALS = StreamJob(
    "total_suppliers",
    _select_new_orders,
    _update_supplier_months,
    stateful=True,
    reads=HEADER_COLUMNS,
)
JOBS = (MONITOR_QUALITY, FOLLOW_UP_INVOICES, MATCH_HEADERS, AGGREGATE_SUPPLIER_TOTALS)
CHANGE_LOGS = (DAILY_QUALITY, SUPPLIER_MONTHS, PENDING_LINES, FOLLOW_UPS)


@query
def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the volume and data quality of the incoming branch feed, and return the daily counts."""
    return DAILY_QUALITY.current(
        run_trial_backfill(MONITOR_QUALITY, spark, data_dir, BRANCH_FEED).current
    )


@query
def stream_supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming orders and return their totals per supplier and month."""
    return SUPPLIER_MONTHS.current(
        run_trial_backfill(AGGREGATE_SUPPLIER_TOTALS, spark, data_dir).current
    )


@query
def stream_invoice_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the list of invoices with pending lines, removing invoices once they are settled."""
    return FOLLOW_UPS.current(
        run_trial_backfill(FOLLOW_UP_INVOICES, spark, data_dir).current
    )


@query
def stream_line_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming lines to headers within a time window, and return every line's match."""
    return current_matches(run_trial_backfill(MATCH_HEADERS, spark, data_dir).current)

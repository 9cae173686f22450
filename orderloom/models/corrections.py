"""Suggested corrections for ambiguous dates and mistyped amounts.

Loads never apply these suggestions. They are intended for manually correcting the feed at its source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import (
    clean_amount,
    in_plain_notation,
    is_damaged_amount,
    likely_amount,
)
from orderloom.functions.dates import (
    DAY_FIRST_FORMATS,
    MONTH_FIRST_FORMATS,
    normalize_date,
)
from orderloom.functions.display import format_plain_amount
from orderloom.functions.references import line_number, parent_ref
from orderloom.functions.text import trimmed, value_shape
from orderloom.operators.joins import join_many_to_one, semi_join, union_all
from orderloom.operators.parallelism import LIGHT_TASK_BYTES, ensure_parallelism
from orderloom.plans.feed import IS_HEADER, IS_INVOICED_LINE
from orderloom.quality.values import AMOUNT_COLUMN_FILTERS, unpivot_raw_values
from orderloom.schema import FEED
from orderloom.session import run_concurrently, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_ledger, read_table

# Log odds contributed when another row has the same date in an unambiguous format.
_EVIDENCE_WEIGHT = 6.0
# Prior strength: the date count at which a supplier's day-first rate has the same weight as the format's global rate.
_SUPPLIER_FORMAT_PRIOR = 1.0

# Join keys for an amount: the order reference and line number, with a sentinel line number for the order total.
_LINE_KEYS = ("parent_ref", "line")
_ORDER_TOTAL_LINE = -1
# Evidence rules for an amount in priority order, as (basis, suggested value expression, confidence).
_AMOUNT_EVIDENCE = (
    ("other_rows", "if(likely_amount_seen, likely_amount, NULL)", 0.99),
    ("other_rows", "if(loaded_amount_seen, loaded_amount, NULL)", 0.9),
    ("typing_slip", "likely_amount", 0.8),
    ("only_other_value", "only_value", 0.6),
)


def _parse_date_candidates(feed: DataFrame) -> DataFrame:
    """Return every parseable feed date with all its candidate values, including dates on lines that loads ignore.

    Feed dates have low cardinality, so each distinct string is parsed only once.
    """
    context_cols = {
        "supplier": trimmed("supplier_name"),
        "parent_ref": parent_ref("order_ref"),
        "is_header": F.expr(IS_HEADER),
        "sent_on": F.to_date("sent_at"),
    }
    column_filters = {"order_date": "true", "invoice_date": IS_INVOICED_LINE}
    dates = unpivot_raw_values(
        feed.withColumns(context_cols),
        column_filters,
        keep=[*context_cols, "invoice_reference"],
    ).selectExpr(
        "src_seq",
        "column_name",
        "raw_text",
        "supplier",
        "sent_on",
        "is_header OR column_name = 'invoice_date' AS is_loaded",
        "if(column_name = 'order_date', parent_ref, invoice_reference) AS subject",
    )
    parsed_cols = {
        "shape": value_shape("raw_text"),
        "loaded_date": normalize_date("raw_text"),
        "day_first_date": normalize_date("raw_text", DAY_FIRST_FORMATS),
        "month_first_date": normalize_date("raw_text", MONTH_FIRST_FORMATS),
        "is_ambiguous": F.expr(
            "(month_first_date = loaded_date AND day_first_date <> loaded_date) IS TRUE"
        ),
    }
    parsed = checkpoint_to_parquet(
        dates.select("raw_text").distinct().withColumns(parsed_cols)
    )
    return checkpoint_to_parquet(
        join_many_to_one(
            dates,
            parsed.filter("loaded_date IS NOT NULL"),
            "raw_text",
            row_id="src_seq",
        )
    )


def _with_supplier_log_odds(ambiguous: DataFrame, unambiguous: DataFrame) -> DataFrame:
    """Add ``supplier_habit``: the day-first log odds for this supplier and format, based on its unambiguous dates."""
    numeric_dates = unambiguous.filter(
        "(day_first_date <=> loaded_date) <> (month_first_date <=> loaded_date)"
    )
    by_shape = numeric_dates.groupBy("shape").agg(
        F.expr("(count(day_first_date) + 0.5D) / (count(*) + 1) AS usual")
    )
    by_supplier = numeric_dates.groupBy("supplier", "shape").agg(
        F.count("day_first_date").alias("day_first"), F.count("*").alias("dates")
    )
    probability = f"(coalesce(day_first, 0) + {_SUPPLIER_FORMAT_PRIOR} * coalesce(usual, 0.5)) / (coalesce(dates, 0) + {_SUPPLIER_FORMAT_PRIOR})"
    enriched = join_many_to_one(ambiguous, by_shape, "shape", "left", row_id="src_seq")
    enriched = join_many_to_one(
        enriched,
        by_supplier,
        ["supplier", "shape"],
        "left",
        row_id="src_seq",
        like=ambiguous,
    )
    return enriched.selectExpr(
        *ambiguous.columns,
        f"ln({probability}) - ln(1 - {probability}) AS supplier_habit",
    )


def _delay_bucket(date_col: str) -> Column:
    """Bucket the days from ``date_col`` to ``sent_on`` on a signed log2 scale, giving fewer than 50 buckets."""
    delay = f"datediff(sent_on, {date_col})"
    return F.expr(f"int(sign({delay}) * ceil(log2(1 + abs({delay}))))")


def _with_timing_log_odds(ambiguous: DataFrame, unambiguous: DataFrame) -> DataFrame:
    """Add ``sending_time``: the day-first log odds, based on the distribution of delays from a date to ``sent_on``."""
    reference_dates = unambiguous.filter("is_loaded AND sent_on IS NOT NULL")
    delay_histogram = reference_dates.groupBy(
        "column_name", _delay_bucket("loaded_date").alias("delay")
    ).count()
    enriched = ambiguous
    for date_col in ("day_first_date", "loaded_date"):
        counts = F.broadcast(
            delay_histogram.withColumnRenamed("count", f"like_{date_col}")
        )
        enriched = enriched.withColumn("delay", _delay_bucket(date_col)).join(
            counts, ["column_name", "delay"], "left"
        )
    return enriched.selectExpr(
        *ambiguous.columns,
        "log1p(coalesce(like_day_first_date, 0)) - log1p(coalesce(like_loaded_date, 0)) AS sending_time",
    )


def _with_evidence_flags(
    df: DataFrame, reference_values: DataFrame, *candidate_cols: str, like: DataFrame
) -> DataFrame:
    """Add a ``<name>_seen`` flag per candidate column: whether a reference row with the same keys has that value."""
    join_keys = [name for name in reference_values.columns if name != "value"]
    for name in candidate_cols:
        lookup = reference_values.selectExpr(
            *join_keys, f"value AS {name}", f"true AS {name}_seen"
        )
        df = join_many_to_one(
            df, lookup, [*join_keys, name], "left", "src_seq", like
        ).fillna({f"{name}_seen": False})
    return df


def suggest_dates(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """Suggest the likelier value of each ambiguous date from the supplier's usual format, send delay and other rows."""
    candidates = _parse_date_candidates(feed)
    unambiguous = candidates.filter("NOT is_ambiguous")
    ambiguous = candidates.filter("is_loaded AND is_ambiguous")
    # Ledger dates were also parsed month-first, so they only count as evidence for the day-first candidate.
    ledger_dates = ledger.orders.selectExpr(
        "'order_date' AS column_name", "order_ref AS subject", "order_date AS value"
    )
    feed_dates = unambiguous.filter("subject IS NOT NULL").selectExpr(
        "column_name", "subject", "loaded_date AS value"
    )

    enriched = _with_timing_log_odds(
        _with_supplier_log_odds(ambiguous, unambiguous), unambiguous
    )
    enriched = _with_evidence_flags(
        enriched, feed_dates.distinct(), "loaded_date", like=ambiguous
    )
    enriched = _with_evidence_flags(
        enriched,
        feed_dates.union(ledger_dates).distinct(),
        "day_first_date",
        like=ambiguous,
    )
    reference_log_odds = (
        f"{_EVIDENCE_WEIGHT}D * (int(day_first_date_seen) - int(loaded_date_seen))"
    )
    evidence_cols = ("supplier_habit", "sending_time", "other_rows")
    evidence_structs = ", ".join(
        f"struct(sign(log_odds) * {name} AS weight, '{name}' AS name)"
        for name in evidence_cols
    )
    return (
        enriched.withColumn("other_rows", F.expr(reference_log_odds))
        .withColumn("log_odds", F.expr(" + ".join(evidence_cols)))
        .selectExpr(
            "src_seq",
            "column_name",
            "raw_text",
            "string(loaded_date) AS loaded_value",
            "string(if(log_odds > 0, day_first_date, loaded_date)) AS suggested_value",
            "1 / (1 + exp(-abs(log_odds))) AS confidence",
            f"if(log_odds = 0, NULL, greatest({evidence_structs}).name) AS basis",
        )
    )


def _reference_amounts(amounts: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the distinct reference values for each order line or total that has a malformed amount.

    For a line, these are its well-formed feed amounts and its ledger amounts. For an order total, they are
    the totals on the order's other header rows, its ledger total and the sum of its lines.
    """
    feed_amounts = amounts.filter("likely_amount IS NOT NULL").withColumnRenamed(
        "likely_amount", "value"
    )
    line_amounts = (
        feed_amounts.filter("column_name = 'order_line_amount'")
        .select(*_LINE_KEYS, "value")
        .distinct()
    )
    ledger_lines = ledger.link("order_id").join_parents(ledger.lines, ledger.orders)
    sources = [
        feed_amounts.filter("NOT is_damaged").select(*_LINE_KEYS, "value"),
        line_amounts.groupBy("parent_ref").agg(
            F.lit(_ORDER_TOTAL_LINE), F.sum("value")
        ),
        ledger.orders.select(
            "order_ref", F.lit(_ORDER_TOTAL_LINE), "order_total_amount"
        ),
        ledger_lines.select("order_ref", "order_line_number", "order_line_amount"),
    ]
    reference_values = union_all(
        source.toDF(*_LINE_KEYS, "value") for source in sources
    )
    return semi_join(
        reference_values, amounts.filter("is_damaged"), *_LINE_KEYS
    ).distinct()


def suggest_amounts(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """For each malformed amount, suggest a value confirmed by the order's other rows, falling back to a typo fix."""
    line_key = F.when(F.expr(IS_HEADER), _ORDER_TOTAL_LINE).otherwise(
        line_number("order_ref")
    )
    keyed_feed = feed.withColumns(
        {"parent_ref": parent_ref("order_ref"), "line": line_key}
    )
    raw_amounts = unpivot_raw_values(
        keyed_feed, AMOUNT_COLUMN_FILTERS, keep=_LINE_KEYS
    ).withColumn("is_damaged", is_damaged_amount("raw_text"))
    normalized_text = F.when(
        F.col("is_damaged"), in_plain_notation("raw_text")
    ).otherwise(F.col("raw_text"))
    amounts = checkpoint_to_parquet(
        raw_amounts.withColumn("likely_amount", likely_amount(normalized_text))
    )
    reference_values = checkpoint_to_parquet(_reference_amounts(amounts, ledger))
    single_values = reference_values.groupBy(*_LINE_KEYS).agg(
        F.expr("if(count(*) = 1, min(value), NULL) AS only_value")
    )

    malformed = amounts.filter("is_damaged").withColumn(
        "loaded_amount", clean_amount("raw_text")
    )
    enriched = join_many_to_one(
        malformed, single_values, _LINE_KEYS, "left", row_id="src_seq"
    )
    enriched = _with_evidence_flags(
        enriched, reference_values, "likely_amount", "loaded_amount", like=malformed
    )
    candidate_exprs = ", ".join(
        f"if({value} IS NULL, NULL, struct({value} AS value, {confidence}D AS confidence, '{basis}' AS basis))"
        for basis, value, confidence in _AMOUNT_EVIDENCE
    )
    return enriched.withColumn("best", F.expr(f"coalesce({candidate_exprs})")).select(
        "src_seq",
        "column_name",
        "raw_text",
        format_plain_amount("loaded_amount").alias("loaded_value"),
        format_plain_amount("best.value").alias("suggested_value"),
        "best.confidence",
        "best.basis",
    )


def suggest_corrections(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """Return one row per suspect value, with its loaded value, suggested value, ``confidence`` and ``basis``.

    ``differs`` flags suggestions that would change the loaded value. The suggestion is null if there is no evidence.
    """
    feed = ensure_parallelism(feed, "src_seq", LIGHT_TASK_BYTES)
    suggestions = run_concurrently(
        feed.sparkSession,
        lambda: suggest_dates(feed, ledger),
        lambda: suggest_amounts(feed, ledger),
    )
    return union_all(suggestions).withColumn(
        "differs",
        F.expr(
            "suggested_value IS NOT NULL AND suggested_value IS DISTINCT FROM loaded_value"
        ),
    )


@query
def suggest_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for the feed's ambiguous dates and mistyped amounts."""
    return suggest_corrections(
        read_table(spark, data_dir, FEED), read_ledger(spark, data_dir)
    )

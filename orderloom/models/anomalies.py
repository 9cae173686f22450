"""Anomaly scoring and ranking for invoice lines.

Each score component is on a z-score scale, where about 3 indicates an outlier. Baselines use medians
and quartiles, which are robust to outliers. Baselines for keys with few lines are shrunk towards the
global baseline, and an order's billing lag statistics are likewise shrunk towards its supplier's.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.joins import ForeignKey, join_many_to_one
from orderloom.operators.ordered import count_preceding, with_running_aggregates
from orderloom.reports.facts import join_invoice_lines_to_invoices
from orderloom.session import run_concurrently, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_ledger

# Prior strength: the line count at which a key's own baseline has the same weight as the global one.
_PRIOR_LINES = 3
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Lower bounds on the spread: 10% for price and 3 days for billing lag.
_MIN_SPREADS = {"log_price": 0.1, "lag": 3.0}
# Scores grow only logarithmically above this value, so that one extreme component does not dominate.
_DAMPING = 4
# Instalments rarely bill less than this fraction of an order line.
_SMALLEST_INSTALMENT = 0.2

_PURCHASE_TYPE_KEYS = ("supplier_id", "order_description")

SCORE_COMPONENTS = {
    # Deviation of the line's price from the baseline for the same goods.
    "amount": "abs(log_price - log_price_centre) / log_price_spread",
    # Billing more than was ordered; twice the ordered amount scores 3.
    "overbilling": "3 * log2(greatest(double(invoice_amount) / if(order_line_amount < 1, 1, order_line_amount), 1))",
    # Billing less than the smallest plausible instalment, e.g. a dropped digit; 10% scores 6. Credits are exempt.
    "underbilling": f"""if(invoice_amount < 0, 0,
        6 * log2(greatest({_SMALLEST_INSTALMENT}D * order_line_amount / greatest(double(invoice_amount), 1), 1)))""",
    # Order-to-invoice lag against the supplier and order baselines. An invoice predating its order is anomalous.
    "timing": "greatest(abs(lag - lag_centre) / lag_spread, if(lag < 0, 3, 0))",
    # Rarity of this purchase type for the supplier.
    "goods": "sqrt(2 * ln(supplier_lines / category_lines))",
    # An unknown supplier, or one with little billing history.
    "supplier": "if(supplier_id IS NULL, 0, if(supplier_name IS NULL, 4, 2 / sqrt(supplier_lines)))",
    # A missing parent invoice, order line or order. Components that depend on it then score 0.
    "link": "if(lag IS NULL, 6, 0)",
}


def _quartiles(value_col: str) -> Column:
    return F.percentile_approx(value_col, [0.25, 0.5, 0.75], 1000)


def _compute_baselines(lines: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the line count and the centre and spread of ``value_col`` for each key."""
    quartiles = _quartiles(value_col)
    q1, median, q3 = lines.agg(quartiles).first()[0] or (0, 0, 0)
    key_weight = f"lines / (lines + {_PRIOR_LINES})"
    spread = f"({key_weight} * (q[2] - q[0]) + (1 - {key_weight}) * {float(q3 - q1)}D) / {_IQR_PER_STDDEV}"
    return (
        lines.groupBy(key_col)
        .agg(F.count("*").alias("lines"), quartiles.alias("q"))
        .selectExpr(
            key_col,
            "lines",
            f"{key_weight} * q[1] + (1 - {key_weight}) * {float(median)}D AS {value_col}_centre",
            f"greatest({spread}, {_MIN_SPREADS[value_col]}D) AS {value_col}_spread",
        )
    )


def _supplier_billing_stats(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return line counts per supplier and purchase type, with the supplier's name and billing lag baseline."""
    names = suppliers.selectExpr("supplier_id", "name AS supplier_name")
    baselines = _compute_baselines(lines, "supplier_id", "lag").withColumnRenamed(
        "lines", "supplier_lines"
    )
    type_counts = checkpoint_to_parquet(
        lines.groupBy(*_PURCHASE_TYPE_KEYS).agg(F.count("*").alias("category_lines"))
    )
    return join_many_to_one(
        type_counts,
        baselines.join(names, "supplier_id", "left"),
        "supplier_id",
        row_id="order_description",
    )


def _order_billing_stats(lines: DataFrame) -> DataFrame:
    """Return each order's lag centre and spread, and a weight that grows with each billing day after the first.

    This gives standing orders a wide spread while preventing a single late invoice from setting its own baseline.
    """
    lags = lines.filter("lag IS NOT NULL").select("order_id", "lag").distinct()
    order_stats = lags.groupBy("order_id").agg(
        (F.count("*") - 1).alias("later_days"), _quartiles("lag").alias("q")
    )
    return order_stats.filter("later_days > 0").selectExpr(
        "order_id",
        f"later_days / (later_days + {_PRIOR_LINES}) AS order_weight",
        "q[1] AS order_centre",
        f"greatest((q[2] - q[0]) / {_IQR_PER_STDDEV}D, {_MIN_SPREADS['lag']}D) AS order_spread",
    )


def _lines_with_baselines(ledger: Ledger) -> DataFrame:
    """Return every invoice line with the columns required by the ``SCORE_COMPONENTS`` expressions."""
    with_order_lines = ledger.link("order_line_id").join_parents(
        join_invoice_lines_to_invoices(ledger, "left"), ledger.lines, "left"
    )
    with_orders = ledger.link("order_id").join_parents(
        with_order_lines, ledger.orders, "left"
    )
    lines = checkpoint_to_parquet(
        with_orders.selectExpr(
            "invoice_line_id",
            "order_id",
            *_PURCHASE_TYPE_KEYS,
            "order_line_description",
            "order_line_amount",
            "invoice_amount",
            "log1p(abs(order_line_amount)) AS log_price",
            "datediff(invoice_date, order_date) AS lag",
        )
    )
    supplier_stats, price_stats, order_stats = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint_to_parquet(_supplier_billing_stats(lines, ledger.suppliers)),
        lambda: checkpoint_to_parquet(
            _compute_baselines(lines, "order_line_description", "log_price")
        ),
        lambda: checkpoint_to_parquet(_order_billing_stats(lines)),
    )
    enriched = join_many_to_one(
        lines, supplier_stats, _PURCHASE_TYPE_KEYS, row_id="invoice_line_id"
    )
    enriched = ForeignKey(
        lines, "order_line_description", "invoice_line_id"
    ).join_parents(enriched, price_stats, "left")
    enriched = ForeignKey(lines, "order_id", "invoice_line_id").join_parents(
        enriched, order_stats, "left"
    )
    shrinkage_sql = "lag_{0} + zeroifnull(order_weight * (order_{0} - lag_{0}))"
    return enriched.withColumns(
        {
            f"lag_{stat}": F.expr(shrinkage_sql.format(stat))
            for stat in ("centre", "spread")
        }
    )


def score_anomalies(ledger: Ledger) -> DataFrame:
    """Return every invoice line with its rank, component scores, combined ``anomaly_score`` and ``main_reason``."""
    score_exprs = [
        f"{_DAMPING} * asinh(zeroifnull({formula}) / {_DAMPING}) AS {component}_score"
        for component, formula in SCORE_COMPONENTS.items()
    ]
    sum_of_squares = " + ".join(
        f"pow({component}_score, 2)" for component in SCORE_COMPONENTS
    )
    score_structs = ", ".join(
        f"struct({component}_score AS score, '{component}' AS aspect)"
        for component in SCORE_COMPONENTS
    )
    scored = (
        _lines_with_baselines(ledger)
        .selectExpr(
            "invoice_line_id",
            "supplier_id",
            "supplier_name",
            "invoice_amount",
            *score_exprs,
        )
        .selectExpr(
            "*",
            f"sqrt({sum_of_squares}) AS anomaly_score",
            f"greatest({score_structs}).aspect AS main_reason",
        )
    )
    ranked = with_running_aggregates(
        scored.withColumn("calm", -F.col("anomaly_score")),
        order=["calm", "invoice_line_id"],
        odder=count_preceding(),
    )
    return ranked.selectExpr("odder + 1 AS anomaly_rank", *scored.columns)


@query
def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoice lines by a combined anomaly score over amount, timing, goods and supplier."""
    return score_anomalies(read_ledger(spark, data_dir))

"""Models that predict invoice holds and the lag from order to invoice.

Both models are additive, with one shrunken effect per supplier. Effects are stored as tables and joined,
so the number of suppliers is not limited by a single machine, and an unseen supplier gets the baseline.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.joins import ForeignKey
from orderloom.reports.facts import join_billed_lines_to_orders
from orderloom.session import checkpoint, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_ledger

# Models train on rows dated before this day and score the rest.
TRAINING_CUTOFF = date(2022, 7, 1)
# Line numbers at or above this are too rare to estimate individually, so they share one lag effect.
POOLED_FROM_LINE = 12

# Pseudo-counts (held, not held) added to each key's observed and expected counts to smooth sparse keys.
_HOLD_PRIORS = {"supplier_id": (1.5, 15), "order_line_description": (40, 400)}
# Number of invoices at which a supplier's own lag has the same weight as the global lag.
_LAG_PRIOR_WEIGHT = 0.25


def _fit_hold_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression of holds on ``size``, pre-aggregated into a few hundred bins of width 0.1."""
    counts = checkpoint(
        train_df.groupBy(
            F.round("size", 1).alias("size"),
            F.col("held").cast("double").alias("label"),
        )
        .count()
        .withColumn("features", array_to_vector(F.array("size")))
    )
    held_count, not_held_count = counts.selectExpr(
        "coalesce(sum(label * count), 0)", "coalesce(sum((1 - label) * count), 0)"
    ).first()
    if not (held_count and not_held_count):
        return F.ln(F.lit((held_count + 1) / (not_held_count + 1)))
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=15, tol=1e-4
    ).fit(counts)
    return model.intercept + float(model.coefficients[0]) * F.col("size")


def score_invoice_holds(
    ledger: Ledger, learn_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the ``held`` label and predicted hold probability for invoice lines from ``learn_until`` onward.

    The amount determines the baseline log-odds. These are adjusted by supplier and then by order line
    description, based on each key's observed versus expected holds in the training data.
    """
    lines = checkpoint_to_parquet(
        join_billed_lines_to_orders(ledger).select(
            "invoice_line_id",
            *_HOLD_PRIORS,
            F.expr(
                "log1p(greatest(abs(invoice_amount), abs(order_line_amount))) AS size"
            ),
            F.expr("(invoice_hold_reason <> '') IS TRUE AS held"),
            (F.col("invoice_date") < learn_until).alias("is_history"),
        )
    )
    foreign_keys = {
        key: ForeignKey(lines, key, "invoice_line_id") for key in _HOLD_PRIORS
    }
    lines = lines.withColumn("log_odds", _fit_hold_log_odds(lines.filter("is_history")))
    probability_expr = "1 / (1 + exp(-log_odds))"
    for key, (prior_held, prior_not_held) in _HOLD_PRIORS.items():
        hold_stats = (
            lines.filter("is_history")
            .groupBy(key)
            .agg(
                F.count("*").alias("n"),
                F.count_if("held").alias("holds"),
                F.expr(f"sum({probability_expr}) AS expected"),
            )
        )
        held_ratio = f"(holds + {prior_held}) / (expected + {prior_held})"
        not_held_ratio = (
            f"(n - holds + {prior_not_held}) / (n - expected + {prior_not_held})"
        )
        effects = checkpoint_to_parquet(
            hold_stats.selectExpr(
                key, f"ln({held_ratio}) - ln({not_held_ratio}) AS shift"
            )
        )
        lines = foreign_keys[key].join_parents(lines, effects, "left")
        lines = lines.withColumn(
            "log_odds", F.expr("log_odds + coalesce(shift, 0)")
        ).drop("shift")
    return lines.filter("NOT is_history").selectExpr(
        "invoice_line_id", "held", f"{probability_expr} AS hold_score"
    )


def predict_lags(
    ledger: Ledger,
    learn_until: date = TRAINING_CUTOFF,
    pooled_from: int = POOLED_FROM_LINE,
) -> DataFrame:
    """Return actual and predicted days from order to invoice for invoice lines from ``learn_until`` onward.

    The prediction is the global median plus the median residuals for the supplier and the order line
    number. Line numbers of ``pooled_from`` and above are pooled into one group. Medians make the model
    robust to mistyped dates. Predictions are floored at the number of days the line had already been
    unbilled as of ``learn_until``.
    """
    lines = checkpoint_to_parquet(
        join_billed_lines_to_orders(ledger).select(
            "invoice_line_id",
            "supplier_id",
            "order_id",
            F.expr(f"greatest(least(order_line_number, {pooled_from}), 1) AS place"),
            F.datediff("invoice_date", "order_date").alias("lag_days"),
            F.datediff(F.lit(learn_until), "order_date").alias("waited"),
        )
    )
    train_df = lines.filter("lag_days < waited")
    global_median = train_df.agg(F.median("lag_days")).first()[0] or 0.0
    shrinkage_factor = F.count("*") / (F.count("*") + _LAG_PRIOR_WEIGHT)
    supplier_effects = checkpoint_to_parquet(
        train_df.select("supplier_id", "order_id", "lag_days")
        .distinct()
        .groupBy("supplier_id")
        .agg(
            (shrinkage_factor * (F.median("lag_days") - global_median)).alias(
                "supplier_effect"
            )
        )
    )
    supplier_fk = ForeignKey(lines, "supplier_id", "invoice_line_id")
    # Safe to broadcast: at most one row per pooled line number.
    line_number_effects = F.broadcast(
        supplier_fk.join_parents(train_df, supplier_effects)
        .groupBy("place")
        .agg(
            F.median(
                F.round(F.expr("lag_days - supplier_effect") - global_median)
            ).alias("place_effect")
        )
    )
    predicted_lag = (
        global_median + F.zeroifnull("supplier_effect") + F.zeroifnull("place_effect")
    )
    return (
        supplier_fk.join_parents(
            lines.filter("lag_days >= waited"), supplier_effects, "left"
        )
        .join(line_number_effects, "place", "left")
        .select(
            "invoice_line_id",
            "lag_days",
            F.greatest(predicted_lag, F.col("waited")).alias("predicted_days"),
        )
    )


@query
def predict_invoice_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the invoice hold model and score recent invoice lines."""
    return score_invoice_holds(read_ledger(spark, data_dir))


@query
def predict_invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lag model and predict days from order to invoice for recent invoice lines."""
    return predict_lags(read_ledger(spark, data_dir))

"""Naive Bayes classification of order lines into spend categories from their free-text descriptions."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.models.invoices import TRAINING_CUTOFF
from orderloom.operators.joins import join_many_to_one
from orderloom.session import checkpoint, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_ledger

# A description is a category if it appears on at least 1 / MAX_CATEGORIES of orders, which caps the category count.
MAX_CATEGORIES = 100

_TEXT_COLUMN = "order_line_description"
_NUM_HASH_FEATURES = 2**16


def _extract_terms() -> Column:
    """Extract lowercase unigrams and bigrams from the line description."""
    text = F.lower(_TEXT_COLUMN)
    unigrams = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.concat(
        unigrams, F.regexp_extract_all(text, F.lit(r"(?<!\p{L})(?=(\p{L}+ \p{L}+))"), 1)
    )


def find_categories(orders: DataFrame) -> DataFrame:
    """Return the frequent order descriptions, in both an ``order_description`` and a ``category`` column."""
    is_frequent = F.col("count") * MAX_CATEGORIES >= orders.agg(F.count("*")).scalar()
    return (
        orders.groupBy("order_description")
        .count()
        .filter(is_frequent)
        .selectExpr("order_description", "order_description AS category")
    )


def classify_lines(
    ledger: Ledger, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the order's category, if any, and the predicted one for lines ordered on or after ``training_cutoff``.

    Descriptions are deduplicated per order, so that one very large order cannot dominate training. Training
    and scoring both run on distinct descriptions, and feature hashing keeps the model size fixed.
    """
    is_training = F.col("order_date") < training_cutoff
    categories = F.broadcast(
        checkpoint(find_categories(ledger.orders.filter(is_training)))
    )
    orders = ledger.orders.join(categories, "order_description", "left")
    order_fk = ledger.link("order_id")
    recent_lines = order_fk.join_parents(ledger.lines, orders.filter(~is_training))
    recent_lines = checkpoint_to_parquet(
        recent_lines.selectExpr(
            "order_line_id", "category AS actual_category", _TEXT_COLUMN
        )
    )

    descriptions = ledger.lines.groupBy("order_id", _TEXT_COLUMN).agg(
        F.min("order_line_id").alias("order_line_id")
    )
    labelled = order_fk.join_parents(
        descriptions, orders.filter(is_training & F.isnotnull("category"))
    )
    training_data = checkpoint(labelled.groupBy(_TEXT_COLUMN, "category").count())
    if training_data.isEmpty():
        return recent_lines.drop(_TEXT_COLUMN).withColumn(
            "predicted_category", F.lit(None).cast("string")
        )

    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(
            weightCol="count", smoothing=0.01, probabilityCol="", rawPredictionCol=""
        ),
    ]
    model = Pipeline(stages=stages).fit(
        training_data.withColumn("terms", _extract_terms())
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=model.stages[0].labels,
    )
    predictions = label_decoder.transform(
        model.transform(
            recent_lines.select(_TEXT_COLUMN)
            .distinct()
            .withColumn("terms", _extract_terms())
        )
    )
    predictions = predictions.select(_TEXT_COLUMN, "predicted_category")
    return join_many_to_one(
        recent_lines, predictions, _TEXT_COLUMN, row_id="order_line_id"
    ).drop(_TEXT_COLUMN)


@query
def classify_line_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on order line descriptions and predict a spend category for each recent line."""
    return classify_lines(read_ledger(spark, data_dir))

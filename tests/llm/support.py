"""Synthetic texts and helpers for building and inspecting DataFrames."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic tokenizer edge cases: unusual whitespace, contractions, non-Latin scripts, special tokens and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n \r\n",
    "a",
    "It's THEY'RE we'll 'd ''s  two  spaces   three \n next\n\n end ",
    "naïve café ÅNGSTRÖM ß 東京 مرحبا 👩‍👩‍👧 \U0010ffff",
    "no break   é   　x \x85 \x1c \x00 nul",
    "12345678901234567890 3.14 ١٢٣ x2y",
    "<|endoftext|> </s>",
    "a" * 5000,
    " " * 700 + "=" * 700 + "\n" * 700,
]


def random_words(rng, num_words):
    """Generate random words with few duplicates."""
    return [f"w{rng.randrange(10**6)}" for _ in range(num_words)]


def table(spark, schema, rows, **constants):
    """Build a DataFrame of up to three partitions from tuples, adding a constant column per keyword argument."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    constant_columns = (f"{value!r} AS {name}" for name, value in constants.items())
    return (
        spark.createDataFrame(arrow_table, struct_type)
        .coalesce(3)
        .selectExpr("*", *constant_columns)
    )


def documents(spark, rows, **constants):
    return table(spark, "doc_id long, text string", rows, **constants)


def get_executed_plan(rows):
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()

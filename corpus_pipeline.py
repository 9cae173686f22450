"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark``.

Every stage treats null text as an empty string, never truncates text, and returns no rows for empty input.
Rows with a null ID are evaluated on their text but never treated as duplicates. Identical rows are kept or dropped
together. The three filter stages preserve all columns, regardless of name, and drop rows without shuffling the text.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.bpe import BytePairEncoding
from orderloom.llm.decontamination import drop_contaminated, find_contamination
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.quality import drop_rejected
from orderloom.llm.queries import (
    RANK_FILE,
    read_corpus_table,
    read_documents,
    train_quality_model,
)
from orderloom.llm.tasks import limit_arrow_batches
from orderloom.llm.tokenizing import vocabulary_path
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.session import build_session, new_temp_path, released_afterwards

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

# Earlier stages grow each executor's heap to its maximum, so the encoder gets less memory than in a standalone run.
ENCODER_TRANSITIONS = 120_000


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranking model trained on the labelled documents in ``sf_dir``.

    Null and empty texts get the same score, so they are kept or dropped together. Computing the threshold already
    scores every document in ``sf_dir``, so those scores are reused when the input is that same dataset.
    """
    limit_arrow_batches(spark)
    model, scored_docs = train_quality_model(spark, sf_dir)
    is_scored = ensure_parallelism(docs, "doc_id").sameSemantics(
        read_documents(spark, sf_dir)
    )
    return drop_rejected(docs, scored_docs) if is_scored else model.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each group. Documents with no words are always kept."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Documents with no words are always kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, verifying that the tokens decode to the original text.

    Rows with null or empty text are kept and have no tokens. Existing columns with either name are overwritten.
    """
    limit_arrow_batches(spark)
    tokenizer = BytePairEncoding(spark, vocabulary_path(RANK_FILE), ENCODER_TRANSITIONS)
    tokenized_docs = tokenizer.encode(docs, verify=True).drop("text", "n_tokens")
    return tokenized_docs.selectExpr("*", "CAST(size(token_ids) AS long) AS n_tokens")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def write_corpus(
    spark: SparkSession, sf_dir: str, path: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, write the result to the new directory ``path`` and read it back.

    Each intermediate result is written as Parquet, read by the next stage, and deleted along with that stage's
    temporary tables when it finishes. At most two results exist at a time, and only ``path`` remains at the end.
    """
    *upstream_stages, (_, stage_fn) = stages
    with released_afterwards(spark):
        if upstream_stages:
            docs = write_corpus(
                spark, sf_dir, new_temp_path(spark, "stage"), upstream_stages
            )
        else:
            docs = read_corpus_table(spark, sf_dir, "documents")
        result = stage_fn(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The folder's documents after all stages, stored under ``spark.checkpoint.dir``."""
    return write_corpus(spark, sf_dir, new_temp_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean token ids."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the Parquet folder to create")
    options = parser.parse_args()
    write_corpus(build_session(), options.tables, options.output)

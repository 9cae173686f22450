"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and ``conversations`` as
Parquet, and is never modified. Files are written to new directories under ``spark.checkpoint.dir``. The results are
audit tables: counts and digests of the operator's output, one row per input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.alignment import TokenizerPair, count_links, score_links
from orderloom.llm.bpe import BytePairEncoding
from orderloom.llm.chat import digest_conversations, format_conversations
from orderloom.llm.decontamination import report_contamination
from orderloom.llm.lexical_search import search_documents
from orderloom.llm.main_text import extract_main_text
from orderloom.llm.near_duplicates import group_near_duplicates
from orderloom.llm.neighbours import quantize, top_k_join
from orderloom.llm.personal_data import FIXED_KINDS, find_personal_data, fit_tagger
from orderloom.llm.planted_examples import generate_synthetic_examples
from orderloom.llm.quality import QualityModel, train_on_labels
from orderloom.llm.sharding import assign_shards
from orderloom.llm.token_store import read_token_store, write_token_store
from orderloom.llm.tokenizing import HuggingFaceTokenizer, vocabulary_path
from orderloom.llm.warc import read_records, resolve_revisits, write_archives
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.session import new_temp_path, checkpoint_to_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
QUERY_ID_STEP = 50
NEIGHBOURS = 5
MATCHES_PER_ITEM = 50
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough parallelism for expensive per-row processing."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "pages"), "page_id")


def _is_held_out() -> Column:
    return F.expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> tuple[QualityModel, DataFrame]:
    """Train the quality model and score the documents. A fixed third of the labels is held out for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_on_labels(read_documents(spark, data_dir), train_labels)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents into a token store, and read back each document's location, length and checksum."""
    tokenizer = HuggingFaceTokenizer(spark, vocabulary_path(TOKENIZER_FILE))
    store_path = new_temp_path(spark, "tokens")
    encoded = tokenizer.encode(read_documents(spark, data_dir))
    write_token_store(
        encoded,
        store_path,
        vocabulary_size=tokenizer.vocabulary_size,
        end_id=END_OF_DOCUMENT_ID,
    )
    return read_token_store(spark, store_path, with_ids=False)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    encoding = BytePairEncoding(spark, vocabulary_path(RANK_FILE))
    return encoding.round_trip(read_documents(spark, data_dir)).select(
        "doc_id", "round_trip.*"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, and return digests of the turns and loss text parsed back from the result."""
    return digest_conversations(format_conversations(turns))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chat_round_trip`` on the ``conversations`` table."""
    return chat_round_trip(read_corpus_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantization."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_join(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    _, scored = train_quality_model(spark, data_dir)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. The balancing policy (``law``) is ``rows``: counts differ by at most one."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"zeroifnull(octet_length(text)) + {ROW_OVERHEAD_BYTES}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(documents, SHARDS).selectExpr(
        *documents.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "hops",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC files, and read back each page's record."""
    archive_dir = new_temp_path(spark, "archives")
    write_archives(_read_pages(spark, data_dir), archive_dir)
    return resolve_revisits(read_records(spark, archive_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that overlap benchmark passages and the benchmark items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return report_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    extracted = extract_main_text(_read_pages(spark, data_dir))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the fixed-format spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    tagger = fit_tagger(
        generate_synthetic_examples(read_corpus_table(spark, data_dir, "documents"))
    )
    return find_personal_data(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*FIXED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifty documents for each benchmark item by lexical search."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return search_documents(items, read_documents(spark, data_dir), MATCHES_PER_ITEM)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links against corpus-wide counts."""
    tokenizers = TokenizerPair(
        spark, vocabulary_path(TOKENIZER_FILE), vocabulary_path(PIECE_FILE)
    )
    summaries = checkpoint_to_parquet(
        tokenizers.summarise(read_documents(spark, data_dir))
    )
    scored = score_links(summaries, count_links(summaries))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )

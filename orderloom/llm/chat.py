"""Format conversations as training text with a loss mask. Formatting and parsing use only Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged into one message,
and the messages are concatenated using a template. Merged turns are delimited by a separator and their text is
escaped, so the original turns can always be recovered.

A long conversation is formatted in segments of bounded size, each of which records the role of the preceding turn.
A message opens and closes only where the role changes, so the concatenated text is independent of segment boundaries.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.operators.joins import broadcast_join_if_fits
from orderloom.operators.ordered import (
    last_preceding,
    with_running_aggregates,
    total_before,
)
from orderloom.session import checkpoint_to_parquet

SEGMENT_BYTES = 2**20
# A conversation up to this size is hashed as a single Spark value.
VALUE_BYTES = 32 * 2**20
# Overhead added to the size of each turn's role and text. It also bounds the number of turns in a segment.
TURN_BYTES = 2**10

# One pair of brackets around non-bracket characters. Such strings cannot overlap or form across text boundaries.
_CONTROL_STRING = r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]"
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class Template:
    """A chat template. Each message is ``start``, the role, ``body``, its turns joined by ``separator``, and ``end``.

    These four delimiters and the ``reserved`` strings, which a tokenizer might treat as special tokens, are escaped.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    separator: str = "<|turn|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if len(set(self._controls[:4])) < 4 or not all(
            re.fullmatch(_CONTROL_STRING, token) for token in self._controls
        ):
            raise ValueError(
                "Control strings must differ, and look like <name> or [name]"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.separator, self.end, *self.reserved

    def opening(self, role: Column) -> Column:
        """Return the message header for ``role``."""
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.body))

    def _first_sign(self, infix: str) -> str:
        """Build a regex matching a control string's first character when followed by ``infix`` and its remainder."""
        return "|".join(
            f"\\{token[0]}(?={infix}{_quote_regex(token[1:])})"
            for token in self._controls
        )

    def escape(self, text: Column) -> Column:
        r"""Escape control strings only: ``</s>`` becomes ``<\/s>``, ``<\/s>`` becomes ``<\\/s>``, and so on."""
        escaped = F.regexp_replace(text, self._first_sign(r"\\*+"), r"$0\\")
        # Most texts have no bracket, and checking for one is much cheaper than running the regex.
        return F.when(text.contains("<") | text.contains("["), escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        unescaped = F.regexp_replace(
            text, "(" + self._first_sign(r"\\++") + r")\\", "$1"
        )
        return F.when(text.contains("\\"), unescaped).otherwise(text)


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. A ``transform`` lambda would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def _merge_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive turns with the same role into a struct of ``role`` and ``texts``.

    The accumulator is copied at every step, so it holds only the start index of each run and no text.
    """

    def add_run_start(starts: Column, i: Column) -> Column:
        return F.when(
            F.get(turns, i).role == F.get(turns, i - 1).role, starts
        ).otherwise(F.array_append(starts, i))

    def to_message(start: Column, stop: Column) -> Column:
        run = F.slice(turns, start + 1, stop - start)
        return F.struct(F.get(turns, start).role.alias("role"), run.text.alias("texts"))

    def split_into_messages(starts: Column) -> Column:
        return F.zip_with(
            starts,
            F.array_append(F.slice(starts, 2, F.size(starts)), F.size(turns)),
            to_message,
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        add_run_start,
        split_into_messages,
    )


def _loss_spans(pieces_col: str, length_func: Callable[[Column], Column]) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        start = acc.reached + length_func(piece.before)
        length = length_func(piece.text)
        spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), length.alias("length"))
        )
        return F.struct(
            (start + length).alias("reached"),
            F.when(piece.has_loss, spans).otherwise(acc.spans).alias("spans"),
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<reached: int, spans: array<struct<start: int, length: int>>>"
    )
    return F.aggregate(pieces_col, initial, add_piece).spans


def _format_segments(
    turns: DataFrame, template: Template, loss_roles: Sequence[str]
) -> DataFrame:
    """Format turns annotated with ``segment``, ``previous_role`` and ``is_last`` into one row per segment."""
    open_role = F.col("open_role")

    def format_message(message: Column, message_index: Column) -> Column:
        header = template.opening(message.role)
        prefix = (
            F.when((message_index == 0) & open_role.isNull(), header)
            .when(
                (message_index == 0) & (open_role == message.role), template.separator
            )
            .otherwise(F.concat(F.lit(template.end), header))
        )
        return F.transform(
            message.texts,
            lambda text, i: F.struct(
                F.when(i == 0, prefix).otherwise(template.separator).alias("before"),
                template.escape(text).alias("text"),
                message.role.isin(*loss_roles).alias("has_loss"),
            ),
        )

    grouped = turns.groupBy("conv_id", "segment", "conv_bytes").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "previous_role"))).alias(
            "turns"
        ),
        F.bool_or("is_last").alias("is_last"),
    )
    texts = F.transform("pieces", lambda piece: F.concat(piece.before, piece.text))
    return (
        grouped.withColumn("open_role", F.col("turns")[0].previous_role)
        .withColumn(
            "pieces",
            F.flatten(
                F.transform(_merge_turns_into_messages(F.col("turns")), format_message)
            ),
        )
        .select(
            *("conv_id", "conv_bytes", "segment", "is_last", "open_role"),
            F.concat(
                F.array_join(texts, ""),
                F.when(F.col("is_last"), template.end).otherwise(""),
            ).alias("text"),
            _loss_spans("pieces", F.length).alias("loss_spans"),
            _loss_spans("pieces", F.octet_length).alias("loss_byte_spans"),
        )
    )


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into the ``text`` of each conversation.

    ``loss_spans`` gives the 0-based ``start`` and ``length``, in code points, of the text of each ``loss_roles`` turn,
    and ``loss_byte_spans`` gives the same in bytes. To avoid collecting an unbounded group in one task, a conversation
    larger than ``segment_bytes`` is split into several rows, each at most that size plus one turn. Concatenating them
    in ``segment`` order gives the full text. ``conv_bytes`` is the size of such a conversation, and null for shorter
    ones. ``open_role`` is the role whose message is still open at the start of a segment, and null in the first
    segment. ``is_last`` marks the last segment.

    A null text or role is treated as empty. Turns with a null number sort last, ties are broken by role and then text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input gives empty output.
    """
    turns = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumn(
        "turn_bytes",
        F.octet_length("role").cast("long") + F.octet_length("text") + TURN_BYTES,
    )
    sizes = turns.groupBy("conv_id").agg(F.sum("turn_bytes").alias("conv_bytes"))
    long_convs = checkpoint_to_parquet(sizes.where(F.col("conv_bytes") > segment_bytes))
    unsegmented = broadcast_join_if_fits(
        turns, long_convs, "conv_id", "left_anti", row_id="turn"
    ).selectExpr(
        "*",
        "0L AS segment",
        "bigint(NULL) AS conv_bytes",
        "string(NULL) AS previous_role",
        "true AS is_last",
    )
    formatted = _format_segments(unsegmented, template, loss_roles)
    if long_convs.isEmpty():
        return formatted
    with_offsets = with_running_aggregates(
        broadcast_join_if_fits(turns, long_convs, "conv_id", row_id="turn").withColumn(
            "text_start", F.expr("left(text, 32)")
        ),
        by=["conv_id"],
        order=[*_TURN_ORDER[:-1], "text_start"],
        then_by=["text"],
        bytes_before=total_before("turn_bytes"),
        previous_role=last_preceding("role"),
    )
    is_last = "bytes_before + turn_bytes = conv_bytes AS is_last"
    segmented = with_offsets.selectExpr(
        "*", f"bytes_before DIV {segment_bytes} AS segment", is_last
    )
    return formatted.unionByName(_format_segments(segmented, template, loss_roles))


def parse_turns(
    text: Column, template: Template = Template(), open_role: Column | None = None
) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, undoing the merging and escaping.

    To parse a single segment, pass its ``open_role``.
    """

    def parse_message(message: Column) -> Column:
        role = F.substr(
            F.substring_index(message, template.body, 1), F.lit(len(template.start) + 1)
        )
        texts = F.split(
            F.substring_index(message, template.body, -1),
            _quote_regex(template.separator),
        )
        return F.transform(
            texts,
            lambda part: F.struct(
                template.unescape(role).alias("role"),
                template.unescape(part).alias("text"),
            ),
        )

    if open_role is None:
        return F.flatten(
            F.transform(
                F.array_remove(F.split(text, _quote_regex(template.end)), ""),
                parse_message,
            )
        )
    # Prepending the open message's header adds an empty first turn, which must be dropped.
    parsed = parse_turns(F.concat_ws("", template.opening(open_role), text), template)
    return F.filter(parsed, lambda _, i: (i > 0) | open_role.isNull())


def loss_text(
    text: Column, loss_byte_spans: Column, template: Template = Template()
) -> Column:
    """Extract, unescape and concatenate the text of all loss spans, with no separator."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_byte_spans,
            lambda span: template.unescape(
                F.substr(data, span.start + 1, span.length).cast("string")
            ),
        )

    return F.array_join(_evaluate_once(text.cast("binary"), extract_spans), "")


def _digests(conversations: DataFrame) -> DataFrame:
    turns_sha256 = "sha2(transcript, 256) AS turns_sha256"
    loss_sha256 = "sha2(loss, 256) AS loss_sha256"
    return conversations.selectExpr(
        "conv_id", "n_turns", turns_sha256, "loss_chars", loss_sha256, "formatted_chars"
    )


def _concat_segments(segments: DataFrame) -> DataFrame:
    parts = F.sort_array(F.collect_list(F.struct("segment", "transcript", "loss")))
    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "formatted_chars")
    )
    grouped = segments.groupBy("conv_id").agg(parts.alias("parts"), *sums)
    return grouped.withColumns(
        {name: F.array_join(f"parts.{name}", "") for name in ("transcript", "loss")}
    )


def _streamed_digests(segments: DataFrame) -> DataFrame:
    """Hash segments incrementally in Python, as SHA-256 is sequential and Spark cannot keep hash state across rows."""
    spark_schema = _digests(segments).schema
    arrow_schema = to_arrow_schema(spark_schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch[i : i + 1].to_pylist() for batch in batches for i in range(len(batch))
        )
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in parts:
                turns_hash.update(part["transcript"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += part["loss_chars"]
                formatted_chars += part["formatted_chars"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(digest_partition, spark_schema)


def digest_conversations(
    formatted: DataFrame,
    template: Template = Template(),
    value_bytes: int = VALUE_BYTES,
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only its formatted segments.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256`` covers the text
    of the loss spans. Segmented conversations larger than ``value_bytes`` are hashed incrementally. Neither that
    threshold nor the segment size affects the results.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed_columns = {
        "turns": parse_turns(F.col("text"), template, F.col("open_role")),
        "loss": loss_text(F.col("text"), F.col("loss_byte_spans"), template),
    }
    segments = formatted.withColumns(parsed_columns).select(
        *("conv_id", "conv_bytes", "segment", "loss"),
        F.array_join(lines, "").alias("transcript"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    size = F.col("conv_bytes")
    unsegmented, segmented, oversized = map(
        segments.where, (size.isNull(), size <= value_bytes, size > value_bytes)
    )
    return (
        _digests(unsegmented)
        .union(_digests(_concat_segments(segmented)))
        .union(_streamed_digests(oversized))
    )

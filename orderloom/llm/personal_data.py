"""Detection and redaction of personal data (PII).

A conditional random field (CRF) labels each token from its word shape and context, so it detects whichever entity
types appear in its training examples: names, addresses, account numbers, secrets and so on. Email addresses, IP
addresses, card numbers and international phone numbers have fixed formats, so they are matched by regex and
validated. A regex match replaces any CRF span that it covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.crf import ChainCrf, fit_crf
from orderloom.llm.tasks import PerWorker, map_texts, sanitize_text
from orderloom.llm.word_shapes import Tokens

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
# Limits on the row count and total text size of the training set, which is collected to the driver.
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 8 * 2**20

_MAX_KINDS = 50
_VOCABULARY_SIZE = 1000
_MIN_OCCURRENCES = 5
_TOKENS_AT_ONCE = 2**16
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    if not 16 <= len(digits := _digits(match)) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Regex and validator for each fixed format. A long run of letters or digits is scanned once rather than retried
# from every character: the email pattern consumes it even without an "@", and the validator then rejects it.
_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: "@" in match,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(_digits(match)) <= 15),
}
FIXED_KINDS = tuple(_FORMATS)


def match_formats(text: str) -> list[Span]:
    """Return the leftmost non-overlapping spans of each fixed format. Matches that fail validation are not retried."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _FORMATS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _drop_covered_spans(
    regex_spans: list[Span], crf_spans: list[Span], text_length: int
) -> list[Span]:
    is_covered = np.zeros(text_length, bool)
    for _, start, end in regex_spans:
        is_covered[start:end] = True
    return [span for span in crf_spans if not is_covered[span[1] : span[2]].all()]


@dataclass(frozen=True)
class Tagger:
    """A fitted BIO tagger. Label 0 is outside; kind ``n`` uses ``2n + 1`` for begin and ``2n + 2`` for inside."""

    kinds: tuple[str, ...]
    words: np.ndarray
    crf: ChainCrf

    def _learnt_spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        tokens = Tokens.of(texts)
        labels = self.crf.decode(
            tokens.feature_batches(self.words, _TOKENS_AT_ONCE), tokens.lines
        )
        kind_ids = (labels + 1) // 2
        is_inside = np.append((labels % 2 == 0) & (kind_ids > 0), False)
        first_tokens, last_tokens = (
            np.flatnonzero((kind_ids > 0) & ~mask)
            for mask in (is_inside[:-1], is_inside[1:])
        )
        rows = (
            np.searchsorted(tokens.text_offsets, tokens.starts[first_tokens], "right")
            - 1
        )
        bounds = (
            np.stack([tokens.starts[first_tokens], tokens.stops[last_tokens]])
            - tokens.text_offsets[rows]
        )
        for kind_id, row, start, end in sorted(
            zip(kind_ids[first_tokens].tolist(), rows.tolist(), *bounds.tolist())
        ):
            yield row, (self.kinds[kind_id - 1], start, end)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex spans followed by its CRF spans, each ordered by kind and then start offset."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, span in self._learnt_spans(texts):
            spans_by_row[row].append(span)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            if regex_spans := match_formats(text := texts[row].as_py()):
                spans_by_row[row] = regex_spans + _drop_covered_spans(
                    regex_spans, spans_by_row[row], len(text)
                )
        return spans_by_row


def _parse_labelled_spans(spans: Iterable[dict | None] | None) -> list[Span]:
    valid_spans = (span for span in spans or () if span and None not in span.values())
    return sorted(
        ((span["kind"], span["start"], span["end"]) for span in valid_spans),
        key=lambda span: span[1:],
    )


def _encode_bio_labels(
    tokens: Tokens, gold_spans: list[list[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    """Return each token's BIO label. A multi-line span restarts with a begin label on each line."""
    kind_ids = np.zeros(len(tokens.starts), np.intp)
    is_begin = np.zeros(len(tokens.starts) + 1, bool)
    is_begin[tokens.lines] = True
    for spans, (offset, limit) in zip(gold_spans, pairwise(tokens.text_offsets)):
        for kind, start, end in spans:
            if kind in kinds:
                first, stop = np.searchsorted(
                    tokens.starts,
                    np.clip([offset + start, offset + end], offset, limit),
                )
                kind_ids[first:stop], is_begin[[first, stop]] = (
                    kinds.index(kind) + 1,
                    True,
                )
    return 2 * kind_ids - (is_begin[:-1] & (kind_ids > 0))


def fit_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on short examples of ``text`` and ``spans``, each span having ``kind``, ``start`` and ``end``.

    At most ``max_examples`` rows are used, sampled by lowest hash. Null text and spans are treated as empty. Spans
    with a null field or a fixed-format kind are ignored, and later spans override earlier ones where they overlap.
    Other columns are ignored. With no training spans, the tagger detects only the fixed formats.
    """
    typed = examples.select(
        sanitize_text("text").alias("text"), F.col("spans").cast(SPANS_SCHEMA)
    )
    sample = typed.orderBy(F.xxhash64("text", "spans")).limit(max_examples)
    if (
        sample.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        > MAX_EXAMPLE_BYTES
    ):
        raise ValueError(
            f"The examples exceed {MAX_EXAMPLE_BYTES} bytes; shorten them or lower max_examples"
        )
    table = sample.toArrow()
    tokens = Tokens.of(table["text"].combine_chunks())
    gold_spans = list(map(_parse_labelled_spans, table["spans"].to_pylist()))
    kinds = tuple(
        sorted(
            {kind for spans in gold_spans for kind, _, _ in spans} - set(FIXED_KINDS)
        )
    )
    if len(kinds) > _MAX_KINDS:
        raise ValueError(f"The examples have more than {_MAX_KINDS} kinds of span")

    vocabulary = tokens.common_words(_VOCABULARY_SIZE, _MIN_OCCURRENCES)
    features, n_features = tokens.features(tokens.lines, vocabulary)
    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | ((prev_label + 1) // 2 == next_label // 2)
    )
    return Tagger(
        kinds,
        vocabulary,
        fit_crf(
            features,
            tokens.lines,
            _encode_bio_labels(tokens, gold_spans, kinds),
            n_features,
            allowed_transitions,
        ),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace ``spans``, giving each span's ``kind``, ``start`` and exclusive ``end`` in ``text`` code points.

    Spans are ordered by kind, with ``FIXED_KINDS`` first, and then by start offset. Texts of any length are scanned
    in full in linear time, and null or empty texts have no spans. All rows and columns are preserved, including
    duplicates, and no shuffle is needed. Empty input produces an empty result.
    """
    kinds, vocabulary = tagger.kinds, tagger.words
    worker_tagger = PerWorker(
        docs.sparkSession,
        lambda *arrays: Tagger(kinds, vocabulary, ChainCrf(*arrays)),
        *astuple(tagger.crf),
    )
    return docs.withColumn(
        "spans",
        map_texts(
            lambda texts: pa.array(worker_tagger.get().spans(texts), _SPANS_ARROW_TYPE),
            SPANS_SCHEMA,
        ),
    )


def _compare_spans(
    text: str, labelled: list[dict | None] | None, found: list[dict]
) -> list[tuple[str, str]]:
    gold = set(_parse_labelled_spans(labelled))
    predicted = set(_parse_labelled_spans(found))
    is_unredacted = ~np.fromiter(map(str.isspace, text), bool, len(text))
    for _, start, end in predicted:
        is_unredacted[start:end] = False
    leaked = [
        span for span in gold if is_unredacted[max(span[1], 0) : max(span[2], 0)].any()
    ]
    spans_by_outcome = {
        "labelled": gold,
        "found": predicted,
        "exact": gold & predicted,
        "leaked": leaked,
    }
    return [
        (kind, outcome)
        for outcome, spans in spans_by_outcome.items()
        for kind, _, _ in spans
    ]


def score_tagger(examples: DataFrame, tagger: Tagger) -> DataFrame:
    """Evaluate a tagger on labelled rows of ``text`` and ``spans``, which should be held out from training.

    Return one row per ``kind`` with counts of spans that are ``labelled``, ``found`` and both (``exact``), plus
    ``precision`` and ``recall``, which are null if the denominator is zero. ``leaked`` counts the labelled spans in
    which ``redact`` would leave a non-whitespace character. A span detected as the wrong kind is a miss, not a leak.

    All rows are counted, including duplicates, and only per-kind aggregates are shuffled. Null text and spans are
    treated as empty. Spans are deduplicated within each row and skipped if they have a null field. Other columns are
    ignored, and the result is empty if there are no spans.
    """
    labelled = examples.select(
        sanitize_text("text").alias("text"),
        F.col("spans").cast(SPANS_SCHEMA).alias("labelled"),
    )
    predictions = find_personal_data(labelled, tagger)

    def compare_batch(texts, gold_spans, predicted_spans):
        rows = map(
            _compare_spans,
            texts.to_pylist(),
            gold_spans.to_pylist(),
            predicted_spans.to_pylist(),
        )
        return pa.array(
            rows, pa.list_(pa.struct({"kind": pa.string(), "outcome": pa.string()}))
        )

    outcomes = F.arrow_udf(
        compare_batch, "array<struct<kind: string, outcome: string>>"
    )("text", "labelled", "spans")
    counts = (
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("labelled", "found", "exact", "leaked")
    )
    metrics = {
        "precision": F.try_divide("exact", "found"),
        "recall": F.try_divide("exact", "labelled"),
    }
    return (
        predictions.select(F.inline(outcomes))
        .groupBy("kind")
        .agg(*counts)
        .withColumns(metrics)
    )


def _redact_text(text: str, spans: Iterable[dict | None] | None) -> str:
    parts, cursor = [], 0
    for kind, start, end in _parse_labelled_spans(spans):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact(found: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Text without spans is unchanged, even if it is
    null. All rows and all other columns are preserved.
    """

    def redact_batch(texts, spans):
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    has_spans = F.array_size("spans") > 0
    redacted = F.arrow_udf(redact_batch, "string")(
        F.when(has_spans, sanitize_text("text")).otherwise(""), "spans"
    )
    return found.withColumn(
        "text", F.when(has_spans, redacted).otherwise(F.col("text"))
    )

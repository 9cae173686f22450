"""Unoptimised Python reference implementations that compute the operators' expected results."""

import hashlib
import math
import re
import string
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from html import unescape

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderloom.llm.queries import PIECE_FILE, TOKENIZER_FILE
from orderloom.llm.tokenizing import vocabulary_path

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nulls_first(row):
    return row[0] is not None, row[0]


def reference_format_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in string.digits]

    def passes_luhn(digits):
        doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def reference_search(items, rows, k):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWER_TABLE),
        )

    docs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in rows
        if doc_id is not None and tokenize(text)
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    query_terms, ranked = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score(counts, query):
        length_norm = 50 + 50 * counts.total() * len(docs) // total_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + 20 * length_norm))
            for t in query
            if t in counts
        )

    for item_id, query in sorted(query_terms.items(), key=nulls_first):
        top_k = sorted((-score(counts, query), doc_id) for doc_id, counts in docs)[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranked


@cache
def _tokenizers():
    byte_level = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=vocabulary_path(PIECE_FILE))


def plain_groups(text):
    if not text:
        return []
    byte_level, sentence_piece = _tokenizers()

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    encoded = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sentence_piece.encode(text)
    b_tokens = [
        piece_to_bytes(sentence_piece.id_to_piece(token_id)) for token_id in b_ids
    ]
    if b"".join(b_tokens) != f" {text}".encode():
        return []
    token_iters = [zip(encoded.ids, encoded.tokens), zip(b_ids, b_tokens)]
    groups = []
    offset_diff = 0
    while token := next(token_iters[offset_diff > 0], None):
        if offset_diff == 0:
            groups.append(([], []))
        groups[-1][offset_diff > 0].append(token[0])
        offset_diff += -len(token[1]) if offset_diff > 0 else len(token[1])
    return groups


def reference_alignment_report(rows):
    aligned = [
        (doc_id, plain_groups(text)) for doc_id, text in sorted(rows, key=nulls_first)
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    report = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        report.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                *scores,
                serialized and sha256(serialized),
            )
        )
    return report


def reference_ring_assignment(ring, positions, num_shards):
    """Return each key's shard, slot and hop count, probing one more hash ring point per round until a shard has room."""
    capacities = [
        len(positions) // num_shards + (shard < len(positions) % num_shards)
        for shard in range(num_shards)
    ]
    loads, assignments, hops = Counter(), {}, 0
    while len(assignments) < len(positions):
        for position, key in sorted(positions):
            _, shard = ring[
                (bisect_right(ring, position, key=lambda point: point[0]) + hops)
                % len(ring)
            ]
            if key not in assignments and loads[shard] < capacities[shard]:
                assignments[key] = shard, loads[shard], hops
                loads[shard] += 1
        hops += 1
    return assignments


def extract_all_text(html):
    blocks = re.split(r"</?(?:p|h1|h2|br|li|td|div)\b[^>]*>", html)
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )

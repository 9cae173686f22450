"""Test the transducer against a reference BPE merge and tiktoken, and the decoder against Python's UTF-8 decoder."""

import codecs
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.bpe import SPLIT_PATTERN, BytePairEncoding, Codec, parse_ranks
from orderloom.llm.transducer import Transducer
from orderloom.llm.utf8 import Utf8StreamDecoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_words,
    table,
)
from tests.support.rows import values

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SHORT_WORDS = st.text("ab c", min_size=2, max_size=5).map(str.encode)


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@pytest.fixture(scope="module")
def encoding(spark, rank_path):
    return BytePairEncoding(spark, rank_path)


def reference_bpe_merge(piece, ranks):
    if piece in ranks:
        return [ranks[piece]]
    parts = [bytes([byte]) for byte in piece]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(SHORT_WORDS, unique=True, max_size=25),
    st.lists(st.text("ab c", max_size=40)),
    st.integers(1, 500),
)
def test_transducer_matches_reference_for_any_vocabulary_despite_state_eviction(
    tokens, pieces, max_transitions
):
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, start=256)}
    transducer = Transducer(ranks, max_transitions)
    pieces = [piece.encode() for piece in (*pieces, "".join(pieces) * 3, *pieces)]
    assert transducer.encode(pieces).tolist() == [
        token for piece in pieces for token in reference_bpe_merge(piece, ranks)
    ]


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = Transducer(ranks)
    transducer.encode([unit * 20_000 for unit in (b"a", b"thing", b"01", b"=")])
    assert transducer.longest_lookahead <= 2 * max(map(len, ranks))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text(" \n\t 'stdAé東1.😀", max_size=30), max_size=6))
def test_encoding_matches_tiktoken(codec, library_encode, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_encode, texts)
    )


def test_splitting_matches_tiktoken_across_unicode_blocks(codec, library_encode):
    chars = [
        chr(code)
        for code in (*range(0x100), *range(0x100, 0x40000, 23))
        if not 0xD800 <= code < 0xE000
    ]
    texts = [f"{char}'s\n\n{char}" for char in chars]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_encode, texts))


def test_encoding_matches_tiktoken_with_alternate_vocabulary(rank_path):
    ranks = parse_ranks(
        Path(rank_path).with_name("byte_bpe_multi_50k.tiktoken").read_text()
    )
    reference = tiktoken.Encoding(
        "multi", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert Codec(ranks).encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == list(
        map(reference.encode_ordinary, EDGE_CASE_TEXTS[1:])
    )


def test_verified_encoding_matches_tiktoken(codec, library_encode):
    assert codec.encode_verified(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == list(
        map(library_encode, EDGE_CASE_TEXTS[1:])
    )


def test_verified_encoding_raises_on_round_trip_mismatch():
    # Simulate a corrupt vocabulary in which two bytes share a token ID.
    corrupt_codec = Codec(BYTE_RANKS | {b"a": BYTE_RANKS[b"b"]})
    with pytest.raises(ValueError, match="'cat'"):
        corrupt_codec.encode_verified(pa.array(["dog", "cat"]))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks("YQ== 0")


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=4,
        ).map(bytes)
    )
)
def test_chunked_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token(codec, library_encode, ranks):
    ids = library_encode("é 東京 😀!")
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    reference_decoder = codecs.getincrementaldecoder("utf-8")()
    expected = [reference_decoder.decode(tokens_by_id[token_id]) for token_id in ids]
    assert "" in expected
    assert list(codec.decode_stream([token_id] for token_id in ids)) == [*expected, ""]


def test_edge_case_rows_encode_without_shuffle_and_round_trip(
    spark, encoding, library_encode, rng
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(rng, 3000) * 120)]),
        (None, "no id"),
        (4, "a"),
        (4, "a"),
    ]
    docs_df = documents(spark, rows, token_ids="clash", round_trip="clash")
    encoded_df = encoding.encode(docs_df)

    assert "Exchange" not in get_executed_plan(encoded_df)
    assert encoded_df.columns == docs_df.columns
    expected = [
        (doc_id, text or "", library_encode(text or "")) for doc_id, text in rows
    ]
    assert (
        list(
            map(
                tuple,
                encoding.decode(encoded_df)
                .select("doc_id", "text", "token_ids")
                .collect(),
            )
        )
        == expected
    )
    assert list(
        map(tuple, encoding.round_trip(docs_df).select("round_trip.*").collect())
    ) == [
        (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
        for _, text, ids in expected
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character(
    spark, encoding, ranks
):
    rows = [
        (1, None),
        (2, [ranks[b"a"], None, 10**6, -1]),
        (3, [ranks[b"\xe2"], ranks[b"\x82"]]),
    ]
    decoded_df = encoding.decode(
        table(spark, "doc_id long, token_ids array<int>", rows)
    )
    assert values(decoded_df, "doc_id", "text") == [(1, ""), (2, "a��"), (3, "�")]


def test_empty_input_returns_no_rows(spark, encoding):
    assert encoding.decode(encoding.encode(documents(spark, []))).collect() == []

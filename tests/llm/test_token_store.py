"""Tests for lossless rANS and token store round trips, and for tokenizer parity with direct library calls."""

import json
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.rans import PRECISION, RansCoder, scale_counts
from orderloom.llm.token_store import read_token_store, write_token_store
from orderloom.llm.tokenizing import (
    HuggingFaceTokenizer,
    WordCache,
    flatten_token_ids,
    library_encoder,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support.rows import values

SCHEMA = "doc_id long, token_ids array<int>"
COUNTS = np.array([10**12, 1, 0, 5000, 1, 77])
COUNTED_SYMBOLS = st.lists(st.sampled_from([0, 1, 3, 4, 5]), min_size=1, max_size=300)


@pytest.fixture(scope="module")
def coder():
    return RansCoder(scale_counts(COUNTS))


def test_observed_symbols_get_nonzero_frequencies():
    frequencies = scale_counts(COUNTS)
    assert frequencies.sum() == 2**PRECISION
    assert ((frequencies > 0) == (COUNTS > 0)).all()


@settings(max_examples=150, deadline=None, database=None)
@given(COUNTED_SYMBOLS, st.integers(1, 9), st.integers(1, 9), st.data())
def test_any_range_decodes_from_its_checkpoint(coder, symbols, lanes, interval, data):
    encoded = coder.encode(np.array(symbols), lanes, interval)
    start = data.draw(st.integers(0, len(symbols)))
    stop = data.draw(st.integers(start, len(symbols)))
    assert coder.decode(encoded).tolist() == symbols
    assert coder.decode(encoded, start, stop).tolist() == symbols[start:stop]


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 1_000_000) % 70_000
    counts = np.bincount(symbols)
    coder = RansCoder(scale_counts(counts))
    encoded = coder.encode(symbols)
    assert 8 * len(encoded) < 1.04 * -np.log2(counts[symbols] / len(symbols)).sum()
    assert (coder.decode(encoded) == symbols).all()


def test_single_symbol_round_trips_and_zero_frequency_symbol_raises():
    coder = RansCoder(scale_counts(np.array([0, 9])))
    assert coder.decode(coder.encode(np.ones(200, int))).tolist() == [1] * 200
    with pytest.raises(ValueError, match="Symbol 0"):
        coder.encode(np.array([1, 0]))


@pytest.fixture(scope="module")
def definition(rank_path):
    return Path(rank_path).with_suffix(".json").read_text()


@pytest.fixture(scope="module")
def by_word(definition):
    return library_encoder(definition)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(" \n 'saé東1.", max_size=12), max_size=8))
def test_per_word_encoding_matches_full_text_encoding(by_word, library_encode, texts):
    assert isinstance(by_word, WordCache)
    assert by_word(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_encode, texts)
    )


def test_cache_eviction_does_not_change_token_ids(library_encode):
    cache = WordCache(
        lambda words: flatten_token_ids(
            [library_encode(word.decode()) for word in words]
        ),
        limit_bytes=1000,
    )
    for _ in range(2):
        assert cache(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == list(
            map(library_encode, EDGE_CASE_TEXTS[1:])
        )


def test_different_pre_tokenizer_falls_back_to_full_text_encoding(definition):
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS[1:8]
    ]
    assert (
        library_encoder(json.dumps(config))(pa.array(EDGE_CASE_TEXTS[1:8])).to_pylist()
        == expected
    )


def test_edge_case_texts_are_fully_tokenized(spark, rank_path, library_encode):
    tokenizer = HuggingFaceTokenizer(spark, str(Path(rank_path).with_suffix(".json")))
    encoded = tokenizer.encode(
        documents(spark, enumerate(EDGE_CASE_TEXTS), token_ids="clash")
    )
    expected = [library_encode(text or "") for text in EDGE_CASE_TEXTS]
    assert values(encoded, "doc_id", "token_ids") == list(enumerate(expected))


@pytest.fixture(scope="module")
def stored(scattered, tmp_path_factory):
    rng = np.random.default_rng(2)
    rows = [
        (int(n), rng.integers(70_000, size=rng.integers(60)).tolist())
        for n in rng.permutation(200) - 20
    ]
    rows += [
        (500, None),
        (501, []),
        (502, [69_999] * 300_000),
        (None, [5]),
        (600, [7]),
        (600, [7]),
    ]
    path = tmp_path_factory.mktemp("tokens") / "a store"
    docs = table(scattered, SCHEMA, rows, ids="clash", start="clash")
    write_token_store(
        docs, str(path), vocabulary_size=70_000, end_id=2, block_tokens=500
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ids_with_eos = [[*(ids or []), 2] for _, ids in sorted_rows]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    return path, [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, starts, ids_with_eos)
    ]


def test_edge_case_rows_round_trip_in_order_across_files(scattered, stored):
    path, expected = stored
    assert len(list(path.glob("*.rans"))) > 3
    assert values(read_token_store(scattered, str(path))) == expected


def test_range_read_returns_only_requested_documents(spark, stored):
    path, expected = stored
    rows_in_range = [
        row for row in expected if row[0] is not None and 40 <= row[0] <= 43
    ]
    assert values(read_token_store(spark, str(path), between=(40, 43))) == rows_in_range


def test_checksum_error_identifies_corrupt_block(spark, tmp_path):
    write_token_store(
        table(spark, SCHEMA, [(1, [3, 4, 5])]),
        str(tmp_path),
        vocabulary_size=9,
        end_id=2,
    )
    [file] = tmp_path.glob("*.rans")
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match=f"Checksum mismatch in {file.name} at byte 0"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(
        table(spark, SCHEMA, []), str(tmp_path), vocabulary_size=9, end_id=2
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            table(spark, SCHEMA, []), str(tmp_path), vocabulary_size=9, end_id=2
        )


@pytest.mark.parametrize("token", [9, None])
def test_out_of_vocabulary_token_id_raises(spark, tmp_path, token):
    with pytest.raises(Exception, match="between 0 and 8"):
        write_token_store(
            table(spark, SCHEMA, [(1, [1, token])]),
            str(tmp_path),
            vocabulary_size=9,
            end_id=2,
        )

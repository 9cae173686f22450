"""Compare cached per-word encoding with pre-tokenizing the full text. All texts are synthetic."""

import zlib

import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from orderloom.llm.bpe import SPLIT_PATTERN
from orderloom.llm.tokenizing import WordCache, flatten_token_ids
from tests.llm.support import random_words

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000''.!stA1é×²я東😀",
    "re",
    "ll",
]


def one_id_per_match(text):
    """Map each split-pattern match to one token id, so that any incorrect split changes the ids."""
    return [
        zlib.crc32(match.encode()) >> 1 for match in regex.findall(SPLIT_PATTERN, text)
    ]


def make_word_memo(limit_bytes, encoded_words):
    def encode_words(words):
        encoded_words.extend(words)
        return flatten_token_ids([one_id_per_match(word.decode()) for word in words])

    return WordCache(encode_words, limit_bytes)


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    ),
    st.sampled_from([0, 10**6]),
)
@example(["ends in blanks  ", "ends in breaks\n\n", "next"], 10**6)
def test_word_splitting_preserves_token_boundaries_regardless_of_next_text(
    texts, limit_bytes
):
    cache = make_word_memo(limit_bytes, [])
    for batch in (texts[:1], texts, texts[::-1]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == list(
            map(one_id_per_match, batch)
        )


def test_full_cache_evicts_cold_words_and_retains_hot_words(rng):
    encoded_words = []
    cache = make_word_memo(5000, encoded_words)
    for text in [
        " idle",
        *(" busy " + " ".join(random_words(rng, 20)) for _ in range(60)),
        " idle",
    ]:
        assert cache(pa.array([text])).to_pylist() == [one_id_per_match(text)]
    assert (encoded_words.count(b" busy"), encoded_words.count(b" idle")) == (1, 2)

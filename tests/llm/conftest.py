import os
import random

import pytest
import tiktoken

from orderloom.llm.bpe import SPLIT_PATTERN, parse_ranks


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def ranks(rank_path):
    with open(rank_path) as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="session")
def library_encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

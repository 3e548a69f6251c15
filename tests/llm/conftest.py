import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from trendmill.llm.tables import RANK_FILE, read_vocabulary

# Pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def independent_bpe() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

import pytest
from tokenizers import Tokenizer

from canteiro.llm.queries import BYTE_TOKENIZER
from canteiro.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a function that encodes text to token IDs directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

"""Fixtures for the corpus operator tests."""

import random

import pytest
from tokenizers import Tokenizer

from vitalstrata.llm.recipes import TOKENIZER_FILE
from vitalstrata.llm.tokenizing import Vocabulary


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference function that encodes a whole text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

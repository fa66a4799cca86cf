"""Shared tokenizer fixtures for tests that check token output."""

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from latchwork.llm.queries import (
    EOS_TOKEN_ID,
    WORD_VOCABULARY_FILE,
    load_word_vocabulary,
)
from latchwork.llm.tokens import Vocabulary, resolve_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return load_word_vocabulary(spark)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole document in one call and appends EOS."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]

"""Fixtures for the tokenizer and sample corpus."""

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from coinmill.llm.encoding import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpora import Doc
from tests.support import read_input_rows


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a full text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[Doc]:
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]

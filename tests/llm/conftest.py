import os

import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import DEFAULT_TOKENIZER, ByteLevelBpe


@pytest.fixture(scope="session")
def tokenizer(spark):
    return ByteLevelBpe(spark)


@pytest.fixture(scope="session")
def library():
    """Load the Hugging Face tokenizer used as the reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )

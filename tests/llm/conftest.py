import os

import pytest
import tokenizers

from spokehouse.llm.bpe import Tokenizer
from spokehouse.llm.queries import VOCABULARY_FILE, default_tokenizer


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_tokenizer(vocabulary_path) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(vocabulary_path)


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return default_tokenizer(spark)

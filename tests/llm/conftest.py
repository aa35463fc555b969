import pytest

from linernotes.llm.tables import WORD_TOKENIZER, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return tokenizer_file(WORD_TOKENIZER)

import os

import pytest

from barlake.llm.corpus import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

import os

import pytest
from tokenizers import Tokenizer

from tickloom.llm.corpus import TOKENIZER_FILE, load_default_encoder


@pytest.fixture(scope="session")
def encoder():
    return load_default_encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Provide a reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

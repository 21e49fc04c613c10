import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Return the directory of BPE rank files, or skip the test if TOKENIZER_DIR is unset."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")

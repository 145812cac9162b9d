import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from aforo.llm.tokenization import TOKENIZER_FILE, Codec, load_codec


@pytest.fixture(scope="session")
def codec() -> Codec:
    return load_codec()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))

import os

import pytest

from tidemark.llm.workers import prepare_workers


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]

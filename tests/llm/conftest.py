import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the public tokenizer files, from TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0, and a clashing column comes along."""

    def build(texts):
        rows = [(i, t, "en", "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, sketch string")

    return build

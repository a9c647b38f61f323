import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made-up texts with unusual characters, white space, special strings and lengths.
ODD_TEXTS = [
    None, "", " ", "a", "a  b   c ", "x\n \ny\t\tz", "<|endoftext|>a <|endoftext|> b<|endoftext", "\x1c\x1d a \x85b", "日本語 🎉🎉 é",
    "I'll don't 'S it's", "ab" * 3000, "x" * 200 + " " * 300 + "y", "１２３ ⅷ ²³ Σ İ", "the cat " * 500, "the cat " * 500, "THE CAT!! THE DOG!!",
]


@pytest.fixture()
def odd_documents(spark):
    """Odd texts with extra columns, whose names clash with those that the operators use inside."""
    rows = [(i, t, "x", None) for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "x", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, spans string")

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, rep long, component string, mark string"


@pytest.fixture
def docs_of(spark):
    """Makes a documents table of texts, with further columns whose names operators use themselves."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", None, None, "x", 7, None, "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def sentence(rng: random.Random, words: int) -> list[str]:
    """Made-up words for tests."""
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6))) for _ in range(words)]


ODD_TEXTS = [None, "", " \n\t", "a", "A b 　 c", "x  y\n\n  z \x1c\x1d q", "It's they'LL we've 12,345.67!!", "<|endoftext|> a<|startoftext|>b",
             "Été é ́x İI Σσς", "\U0001f600\U0001f468‍\U0001f469 ok", "word " * 3000, "z" * 20000, "\x00\x01 nul"]

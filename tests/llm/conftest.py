import os

import pytest

# Made-up rows with what tables may bring: nulls, empty and repeated texts, repeated ids, line breaks, other scripts.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (2, "the QUICK brown fox jumps over the lazy dog near the old river bank!"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (None, "Größe, ÉTÉ und naïve Wörter. 日本語 🙂 <|endoftext|>"),
    (6, "a b c a b c a b c\nsame line\nsame line\n\n# * $ %"),
    (7, "long " * 6000),
    (8, "x" * 30000),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with columns whose names operators want to add."""
    rows = [(i, t, "mine", -1) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, Shard string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder

import os

import pytest

#: made up for the tests: null, empty, blank and repeated texts, odd letters, one very long text
ODD_TEXTS = [None, "", " \t\n", "same words here and there again", "same words here and there again", "漢字 ß İ Σ x",
             "Σίσυφος'll <|endoftext|> don't  stop", "12 34", "long " * 30_000, "x" * 3000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with a null and a repeated id and a column named like a result."""
    rows = [(None if i == 5 else min(i, 8), t, "en" if i % 2 else None, 9.5) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]

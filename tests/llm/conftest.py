import os

import pytest

#: Rows with every oddity the operators must take; the texts are made up.
ODD_TEXTS = [None, "", "   \n ", "1234 5678", "word", "same text here again now yes", "same text here again now yes", "x" * 50_000, "ä ö ü ß é 漢字 \U0001f600", "a\x00b"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, f"s{i % 2}", "extra", 1) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "s1", "extra", 1), (None, "no id at all", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, `a.b` int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

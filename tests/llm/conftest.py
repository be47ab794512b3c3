import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty, blank, long, repeated and special texts, and extra columns."""
    rows = [
        (1, "one two three", "en", "a", 13),
        (2, "", "en", None, 0),
        (3, None, None, None, None),
        (4, " \n\t ", "en", "a", 4),
        (5, "a<|endoftext|> b  c é 　x\x1c ñ\n", "es", "b", 1),
        (6, "long words and more " * 5000, "en", "a", 100_000),
        (7, "one two three", "en", "a", 13),
        (8, "don't WE'LL 123 4 --== 日本語 🙂🙂", "en", "a", 1),
        (None, "no key here", "en", "a", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({"content": F.lit("extra"), "text_digest": F.lit("extra"), "part": F.lit(1)})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]

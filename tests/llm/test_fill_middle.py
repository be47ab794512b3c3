"""Fill-in-the-middle texts against a plain version, and the learned index behind their cuts."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lethe.llm.fill_middle import fill_in_middle, restored_text
from lethe.llm.rank_index import ERROR, fit_rank_index

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(key, text, percent=50, spm_percent=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return key, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < spm_percent:
        return key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, **options):
    rows = fill_in_middle(docs, **options).withColumn("restored", restored_text("output", "form")).collect()
    texts = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(repr, (tuple(r)[:6] for r in rows))) == sorted(repr(plainly(*t, **options)) for t in texts)
    assert sorted(r["restored"] for r in rows) == sorted(t or "" for _, t in texts)


def test_odd_documents(odd_docs, no_docs):
    check(odd_docs)
    check(odd_docs, percent=100, spm_percent=50)
    assert fill_in_middle(no_docs).count() == 0


def test_texts_with_markers_and_blank_ends(spark):
    texts = [" a b ", "<P", "x <S> y", "a\n\n", "\t", "<", "é 🙂 ü ", "S> <S >", "a<M>"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 12)], "doc_id long, text string")
    check(docs.repartition(3), percent=90)


def test_all_stored_documents(spark, tables_root):
    check(spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").withColumn("output", F.lit("extra")))


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 3000), max_size=3000), st.integers(0, 5))
def test_index_is_exact(steps, jumps):
    offsets = np.cumsum(np.array([*steps, *[10**9] * jumps], np.int64))
    index = fit_rank_index(offsets)
    ranks = np.arange(len(offsets))
    assert (index.offsets(ranks) == offsets).all()
    assert len(index.first) <= max(len(offsets), 0)


def test_index_is_small_for_even_words():
    offsets = np.cumsum(np.random.default_rng(1).integers(3, 10, 100_000))
    index = fit_rank_index(offsets)
    assert len(index.first) < 200 and abs(index.residuals.astype(int)).max() <= ERROR

"""Periodic runs against a search that tries every period at every place."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lethe.llm.grammar_runs import find_runs
from lethe.llm.periodic_runs import periodic_runs, run_report


def every_run(words):
    """(start, length, period) of all runs, by comparing the words with themselves at every distance."""
    found, words = {}, np.array(words)
    for q in range(1, len(words) // 4 + 1):
        same = np.concatenate([[False], words[q:] == words[:-q], [False]])
        starts, ends = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
        for start, length in zip(starts.tolist(), (ends - starts + q).tolist(), strict=True):
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def in_order(texts):
    words = np.array([w for t in texts for w in t], np.int64)
    start, end, period = find_runs(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    return list(zip(start.tolist(), (end - start).tolist(), period.tolist(), strict=True))


loops = st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=9), st.integers(1, 12)).map(lambda x: x[0] * x[1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.one_of(loops, st.lists(st.integers(0, 2), max_size=40)), max_size=5).map(lambda parts: sum(parts, [])), min_size=1, max_size=4))
def test_runs_of_several_texts(texts):
    begin, expected = 0, []
    for t in texts:
        expected += [(start + begin, length, q) for start, length, q in every_run(t)]
        begin += len(t)
    assert in_order(texts) == expected


def test_hard_sequences():
    same = [0] * 200_000
    assert in_order([same, same]) == [(0, 200_000, 1), (200_000, 200_000, 1)]
    # Never the same block three times running, though it is made of two letters.
    overlap_free = [i.bit_count() % 2 for i in range(1 << 16)]
    assert in_order([overlap_free]) == []
    phrase = np.random.default_rng(2).integers(0, 10**6, 30_000).tolist()
    assert in_order([phrase * 5 + phrase[:7]]) == [(0, 150_007, 30_000)]
    assert in_order([phrase * 3]) == []


def plain_rows(docs):
    for r in docs.select("doc_id", "text").collect():
        words = (r["text"] or "").encode().split()
        words = [w.decode() for w in words]
        runs = every_run(words)
        yield r["doc_id"], runs, collapse(words, runs)


def test_odd_documents(spark, odd_docs, no_docs):
    texts = ["a b " * 9 + "c", "x " * 5, "x " * 6, "A a " * 3, "1 2 3 4 " * 4 + "1 2 9 " + "7 " * 8]
    made_up = spark.createDataFrame([(20 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("runs", F.lit("extra"))
    for docs in (odd_docs, made_up):
        found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
        assert sorted(map(repr, found)) == sorted(map(repr, plain_rows(docs)))
    assert periodic_runs(no_docs).count() == 0


def test_report(odd_docs):
    expected = []
    for key, runs, collapsed in plain_rows(odd_docs):
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed)]
        expected.append((key, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *digests))
    assert sorted(repr(tuple(r)) for r in run_report(odd_docs).collect()) == sorted(map(repr, expected))

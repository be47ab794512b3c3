"""The corpus pipeline stage by stage, on made-up documents."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("extra", [["n_chars"], []])
def test_each_stage_works_on_what_is_left(spark, extra):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 8))) for _ in range(n))
    passage, copied = text(60), text(400)
    # Every fiftieth word differs: alike, but without a common passage of 50 words.
    alike = " ".join(w + "x" * (i % 50 == 49) for i, w in enumerate(copied.split()))
    texts = [text(rng.randint(80, 200)) for _ in range(40)] + [f"{text(70)} {passage} {text(70)}" for _ in range(2)] + [copied, alike, "too short", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("doc_id", "text", "lang", "source", *extra)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, "")
        docs = corpus_pipeline.store(done, "stage")
        left[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(left["quality rules"]) == set(range(44))
    first, second = (left["line dedup"][i]["text"] for i in (40, 41))
    assert passage in first and passage not in second and len(second.split()) == 140
    assert set(left["near-duplicates"]) == set(left["packing"]) == set(range(43))

"""Quality rules, URL filters and web archives. All texts, pages and URLs are made up for the tests."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from lethe.llm.quality import judge_quality, keep_good_documents, text_statistics
from lethe.llm.url_filter import Rule, filter_urls, fit_url_model, host_and_path
from lethe.llm.web_archives import normalise_archives, plan_records, read_records, split_members, write_archives

PAGES = "page_id long, url string, html string"


def test_text_statistics_and_limits(spark, odd_docs, no_docs):
    line = "a b c d e f g h"
    docs = [(1, f"{line}\n{line}\n x#\n\n x#\n", "en", "s"), (2, " ".join(f"w{i}" for i in range(30)), "en", "s"), (3, f"{line} i j k l m n o p q r s t u v w x y z {line}", None, None)]
    rows = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    counts = lambda r: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
    assert counts(rows[1]) == (18, 20, 2, 2, 16, True)
    assert counts(rows[2]) == (30, 80, 0, 0, 0, False)
    assert counts(rows[3]) == (34, 34, 0, 0, 16, True)
    odd = judge_quality(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r["kept"] for r in odd)
    assert keep_good_documents(odd_docs).columns == odd_docs.columns
    assert judge_quality(no_docs).count() == keep_good_documents(no_docs).count() == 0


def test_outliers_of_each_group_go_and_clean_text_stays(spark):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(30, 300)))
    docs = [(i, text(), "en", f"s{i % 3}") for i in range(900)]
    docs += [(1000 + i, text().upper().replace(" ", "!! "), "en", "s1") for i in range(60)]
    docs += [(2000 + i, text().replace(" ", "### "), "en", "s2") for i in range(60)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(900))


def test_outliers_go_where_they_are_two_fifths_of_a_group(spark):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(30, 300)))
    docs = [(i, text(), "en", "s") for i in range(600)] + [(1000 + i, text().upper().replace(" ", "!! "), "en", "s") for i in range(400)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(600))


@pytest.mark.parametrize("n", [199, 200])
def test_the_size_of_a_source_makes_no_sudden_difference(spark, n):
    """One source shouts in every document, beside three that never do."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 100)))
    docs = [(i, text(), "en", f"s{i % 3}") for i in range(600)] + [(1000 + i, text().upper().replace(" ", "!! "), "en", "loud") for i in range(n)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(600))


def test_counts_equal_plain_python(spark):
    rng = random.Random(12)
    part = lambda: rng.choice(["a", "b", "c d", "#$", "é!", "\n", "\n", " \t", "a b c d e f g h", "<x>", "🙂"])
    texts = [rng.choice([" ", "", "\x0b"]).join(part() for _ in range(rng.randint(0, 60))) for _ in range(150)]
    expected = []
    for i, t in enumerate(texts):
        words = t.encode().split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)}
        lines = [line for line in t.split("\n") if line.encode().split()]
        expected.append((i, len(words), sum(len(w.decode()) for w in words), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)))
    found = text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()) == expected


RULES = [Rule("org", "/", "allow"), Rule("bad.org", "/x", "block"), Rule("com", "/spam/", "block"), Rule("com", "/news/", "allow")]


def test_rules_hosts_and_paths(spark):
    urls = ["http://A.Bad.ORG/xy?q", "https://bad.org/y", "http://notbad.org/x", "http://bad.org", "x.org/x", None, "s://b.com/spam/1#f", "http://É.com:80/a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns({"_rule": F.lit("extra"), "fitting_rule": F.lit("extra")})
    found = filter_urls(pages, RULES).orderBy("page_id").collect()
    assert {(r["_rule"], r["fitting_rule"]) for r in found} == {("extra", "extra")}
    assert [(r["host"], r["path"], r["rule"]) for r in found] == [
        ("a.bad.org", "/xy", "bad.org/x"),
        ("bad.org", "/y", "org/"),
        ("notbad.org", "/x", "org/"),
        ("bad.org", "", None),
        ("", "", None),
        ("", "", None),
        ("b.com", "/spam/1", "com/spam/"),
        ("É.com:80", "/a/b", None),
    ]
    assert {r["verdict"] for r in found} <= {"allow", "block"}
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_trees_judge_held_out_urls(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        bad = rng.random() < 0.4
        name = "".join(rng.choice("abcdefgh0123456789-" if bad else "abcdefgh") for _ in range(rng.randint(6, 14)))
        query = "?" + "&".join(f"k{j}={rng.randrange(9999)}" for j in range(rng.randint(2, 5))) if bad else ""
        rows.append((f"http://{name}.{'info' if bad and rng.random() < 0.5 else 'com'}/p/{i}{query}", float(bad)))
    data = spark.createDataFrame(rows, "url string, label double")
    host, path = host_and_path(F.col("url"))
    data = data.withColumns({"host": host, "path": path})
    model = fit_url_model(data.limit(800))
    held_out = model.blocked_urls(data.offset(800))
    assert held_out.where(F.col("blocked") == (F.col("label") == 1)).count() >= 0.95 * 400


def test_archives_come_back_record_by_record(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "\r\n\r\n" * 300), (8, "u", "z" * 3_000_000), (None, "u", long)]
    index = normalise_archives(write_archives(plan_records(spark.createDataFrame(pages, PAGES)), scratch), scratch)
    found = {r["page_id"]: r for r in read_records(index, scratch).collect()}
    for key, _, html in pages:
        payload = (html or "").encode()
        revisit = html == long and key != 3
        row = found[key]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert row["payload"] == (b"" if revisit else payload)
    empty = write_archives(plan_records(spark.createDataFrame([], PAGES)), scratch)
    assert read_records(normalise_archives(empty, scratch), scratch).count() == 0


def test_members_are_whole_records():
    records = [f"WARC/1.1\r\nContent-Length: {n}\r\n\r\n".encode() + b"x" * n + b"\r\n\r\n" for n in (0, 5, 3_000_000)]
    out = io.BytesIO()
    # The source holds two members that don't end where records do.
    data = b"".join(records)
    places = list(split_members(io.BytesIO(gzip.compress(data[:70]) + gzip.compress(data[70:])), out))
    stored = out.getvalue()
    assert [gzip.decompress(stored[a : a + n]) for a, n in places] == records
    with pytest.raises(ValueError):
        list(split_members(io.BytesIO(gzip.compress(data[:-1])), io.BytesIO()))

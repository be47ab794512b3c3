"""Near-duplicates, repeated lines and fingerprints, held against plain versions. All texts are made up."""

import random
import re

import numpy as np

from lethe.llm.components import connected_components
from lethe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from lethe.llm.neighbours import map_with_next
from lethe.llm.syncmers import INNER, LENGTH, anchors, fingerprint, fingerprints, likeness
from lethe.llm.word_hashes import span_hashes
from tests.llm.conftest import texts_of

DOCS = "doc_id long, text string"


def words(rng, n, most=5000):
    return [f"w{rng.randrange(most)}" for _ in range(n)]


def groups_by_hand(docs, size, percent):
    sets = {}
    for key, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        sets[key] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {key: key for key in sets}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                group[max(x, y)] = min(x, y)
    return {key: (len(sets[key]), top(key)) for key in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    docs = []
    for _ in range(12):
        text = words(rng, 120)
        for _ in range(12):
            # Each copy changes the one before, so the ends of a chain are far apart.
            text = [w if rng.random() > 0.012 else f"x{rng.random()}" for w in text]
            docs.append(" ".join(text))
    shared = words(rng, 60)
    docs += [" ".join(shared + words(rng, 40)) for _ in range(60)]
    docs += [docs[0], docs[0].upper(), "A b", "a  B", "a b c", "", "  "]
    rows = list(enumerate(docs))
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, DOCS), size=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_hand(rows, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in near_duplicates(odd_docs).collect()}
    assert {k for k, r in found.items() if not r["kept"]} == {7} and found[7]["component_id"] == 1
    assert found[2]["n_shingles"] == found[3]["n_shingles"] == found[4]["n_shingles"] == 0
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 1
    assert drop_near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(100, 100), (200, 200), (None, 1), (7, 6)]
    found = dict(connected_components(spark.createDataFrame(links, "left long, right long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def repeats_by_hand(docs, least):
    """The words left of each document, in order of keys, when every window is compared with all earlier ones."""
    seen, left = {}, {}
    for key, text in sorted(docs):
        found = text.split()
        gone = set()
        for i in range(len(found) - least + 1):
            first = seen.setdefault(tuple(found[i : i + least]), (key, i))
            if first[0] != key or i >= first[1] + least:
                gone.update(range(i, i + least))
        left[key] = [w for i, w in enumerate(found) if i not in gone]
    return left


def test_likeness_follows_the_shared_part(spark, odd_docs, no_docs):
    rng = random.Random(2)
    text, other = (" ".join(words(rng, 800)) for _ in range(2))
    cut = len(text) * 3 // 4
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert 0.55 < likeness(fingerprint(text), fingerprint(text[:cut] + other[: len(text) - cut])) < 0.95
    assert likeness(fingerprint(text), fingerprint("A new start. " + text)) > 0.9
    assert likeness(fingerprint(text), fingerprint(other)) < 0.05
    assert fingerprint("") == "" and likeness("", fingerprint(text)) == 0
    assert len(fingerprint("short")) > 0
    assert fingerprints(odd_docs).count() == odd_docs.count() and fingerprints(no_docs).count() == 0


def test_anchors_equal_a_search_run_by_run():
    rng = random.Random(3)
    code = lambda run: int(span_hashes(np.array([ord(c) for c in run], np.uint32), np.array([0]), np.array([len(run)]))[0])
    for text in ["".join(rng.choice("ab é\n\U0001f600") for _ in range(n)) for n in (20, 21, 40, 300)] + ["a" * 50]:
        expected = []
        for at in range(len(text) - LENGTH + 1):
            inner = [code(text[i : i + INNER]) for i in range(at, at + LENGTH - INNER + 1)]
            if min(inner) in (inner[0], inner[-1]):
                expected.append(at)
        assert anchors(text)["at"].tolist() == expected


def test_small_changes_of_long_texts_show():
    rng = random.Random(4)
    text = words(rng, 20_000)
    for share in (0.01, 0.05):
        n = int(len(text) * share)
        changed = text[:9000] + words(rng, n) + text[9000 + n :]
        assert 1 - 2 * share < likeness(fingerprint(" ".join(text)), fingerprint(" ".join(changed))) < 1 - share / 2


def test_each_row_meets_the_next_one(odd_docs, no_docs):
    docs = sorted(texts_of(odd_docs), key=lambda d: (d[0] is not None, d[0]))
    found = map_with_next(odd_docs, lambda text, after: (len(text), after[:5]), "n long, after string").collect()
    expected = [(key, len(text), docs[(i + 1) % len(docs)][1][:5]) for i, (key, text) in enumerate(docs)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert map_with_next(no_docs, lambda text, after: (1,), "n long").count() == 0

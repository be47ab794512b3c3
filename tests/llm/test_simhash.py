"""SimHash groups against a comparison of all pairs, and vantage-point trees against a plain search."""

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lethe.llm.simhash import drop_simhash_duplicates, simhash_groups
from lethe.llm.vantage_points import build_tree, near_links, shards_of


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def all_pairs(points, reach):
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= reach
    return [(int(i), int(j)) for i, j in zip(*np.nonzero(near), strict=True) if i < j]


def expected(texts):
    known = [(k, plain_fingerprint(t)) for k, t in texts]
    keyed = [k for k in known if k[0] is not None]
    links = [(keyed[i][0], keyed[j][0]) for i, j in all_pairs(np.array([f for _, f in keyed], np.uint64), 2)]
    group = components({k for k, _ in keyed}, links)
    return sorted(map(repr, ((k, f"{f:016x}", group.get(k)) for k, f in known)))


def test_odd_documents(odd_docs, no_docs):
    texts = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(repr(tuple(r)) for r in simhash_groups(odd_docs).collect()) == expected(texts)
    assert simhash_groups(no_docs).count() == 0
    left = drop_simhash_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and {r["doc_id"] for r in left.collect()} == {1, 2, 5, 6, 8, None}


def test_near_copies(spark):
    """Made-up documents: chains of small edits, many copies and unrelated texts."""
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        text = list(draw.choice(words, 400))
        for _ in range(12):
            texts.append(" ".join(text))
            text[draw.integers(400)] = "Changed"
    texts += ["the same text in many rows"] * 60 + [" ".join(draw.choice(words, 50)) for _ in range(60)]
    rows = [(int(i), t) for i, t in zip(draw.permutation(len(texts)), texts, strict=True)]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(repr(tuple(r)) for r in found) == expected(rows)


def around(draw, centre, n, flips):
    masks = np.array([sum(1 << int(b) for b in draw.choice(64, flips, replace=False)) for _ in range(n)], np.uint64)
    return np.uint64(centre) ^ masks


@pytest.mark.parametrize("dense", [False, True])
def test_shards_hold_every_close_pair(dense):
    draw = np.random.default_rng(5)
    spread = draw.integers(0, 1 << 63, 3000, np.uint64)
    points = np.unique(np.concatenate([spread, *(around(draw, 12345, 400 if dense else 5, k) for k in (1, 2, 3)), spread[:500] ^ np.uint64(5)]))
    tree = build_tree(points[::3], 100, 2)
    shard, which = shards_of(tree, points, 2)
    assert len(set(shard.tolist())) > 5 and set(which.tolist()) == set(range(len(points)))
    members = {}
    for s, w in zip(shard.tolist(), which.tolist(), strict=True):
        members.setdefault(w, set()).add(s)
    pairs = all_pairs(points, 2)
    assert len(pairs) > 400 and all(members[i] & members[j] for i, j in pairs)
    links = list(zip(*near_links(points, 2), strict=True))
    assert {tuple(sorted(map(int, x))) for x in links} <= set(pairs)
    nodes = range(len(points))
    assert components(nodes, links) == components(nodes, pairs)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 1023), unique=True, max_size=400), st.integers(0, 3))
def test_links_of_crowded_fingerprints(values, reach):
    points = np.array(values, np.uint64)
    links = list(zip(*near_links(points, reach), strict=True))
    assert components(range(len(points)), links) == components(range(len(points)), all_pairs(points, reach))

"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node has a fingerprint, its vantage point, and a radius. Fingerprints
within the radius go inside, the others outside. Those outside by no more than
the reach of the search go inside as well: by the triangle inequality two
fingerprints within reach of each other then always share a side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Fingerprints compared two by two at the bottom of a search.
LEAF = 256
# Vantage points tried for each node.
TRIES = 8


@dataclass(frozen=True)
class Tree:
    """Nodes in arrays; a child below 0 is shard ``-child - 1``."""

    points: np.ndarray
    radii: np.ndarray
    inside: np.ndarray
    outside: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits fingerprints differ."""
    return np.bitwise_count(a ^ b).astype(np.int64)


def _best_split(points: np.ndarray, reach: int) -> tuple[np.uint64, int, int]:
    """The vantage point and radius with the smallest larger side, and the size of that side, copies included."""
    best = (points[0], 64, len(points))
    for vantage in points[np.linspace(0, len(points) - 1, TRIES).astype(int)]:
        # How many lie within each distance.
        within = np.cumsum(np.bincount(distances(points, vantage), minlength=65 + reach))
        larger = np.maximum(within[reach : 65 + reach], len(points) - within[:65])
        if larger.min() < best[2]:
            best = (vantage, int(larger.argmin()), int(larger.min()))
    return best


def build_tree(points: np.ndarray, leaf: int, reach: int) -> Tree:
    """A tree whose shards hold about ``leaf`` of ``points`` each; sets too dense to be split stay whole."""
    nodes: list[list] = []
    shards = 0
    # Parts still to split, and where to note the number of their node: (part, parent, side).
    todo = [(points, -1, 0)]
    while todo:
        part, parent, side = todo.pop()
        vantage, radius, larger = _best_split(part, reach) if len(part) > max(leaf, 1) else (0, 64, len(part))
        if larger > 0.9 * len(part) or len(part) <= leaf:
            shards += 1
            number = -shards
        else:
            number = len(nodes)
            nodes.append([vantage, radius, 0, 0])
            away = distances(part, vantage)
            todo += [(part[away <= radius + reach], number, 2), (part[away > radius], number, 3)]
        if parent >= 0:
            nodes[parent][side] = number
    columns = list(zip(*nodes, strict=True)) or [(), (), (), ()]
    return Tree(np.array(columns[0], np.uint64), *(np.array(c, np.int64) for c in columns[1:]))


def shards_of(tree: Tree, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All (shard, index into ``points``) that a search within ``reach`` needs."""
    which = np.arange(len(points))
    at = np.zeros(len(points), np.int64) if len(tree.points) else np.full(len(points), -1)
    done = []
    while len(which):
        ended = at < 0
        done.append((-at[ended] - 1, which[ended]))
        at, which = at[~ended], which[~ended]
        away = distances(points[which], tree.points[at]) - tree.radii[at]
        inner, outer = away <= reach, away > 0
        at, which = np.concatenate([tree.inside[at[inner]], tree.outside[at[outer]]]), np.concatenate([which[inner], which[outer]])
    return tuple(np.concatenate(x) for x in zip(*done, strict=True)) if done else (which, which)


def near_links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct ``points`` within ``reach`` that connect all that such pairs connect."""
    left, right = [], []
    todo = [np.arange(len(points))]
    while todo:
        part = todo.pop()
        if len(part) > LEAF:
            vantage, radius, larger = _best_split(points[part], reach)
            if larger <= 0.9 * len(part):
                away = distances(points[part], vantage)
                todo += [part[away <= radius + reach], part[away > radius]]
                continue
        _compare(points, part, reach, left, right)
    return np.array(left, np.int64), np.array(right, np.int64)


def _compare(points: np.ndarray, part: np.ndarray, reach: int, left: list[int], right: list[int]) -> None:
    """Add links within one part, at most one fewer than it has members."""
    own, group = points[part], np.arange(len(part))
    for begin in range(0, len(part), LEAF):
        rows = own[begin : begin + LEAF, None]
        near = np.bitwise_count(rows ^ own[: begin + LEAF]) <= reach
        near &= np.arange(begin, begin + len(rows))[:, None] > np.arange(near.shape[1])
        for i in np.flatnonzero(near.any(axis=1)):
            others = np.flatnonzero(near[i])
            # One link to each group that isn't joined yet.
            groups, first = np.unique(group[others], return_index=True)
            for g, j in zip(groups.tolist(), others[first].tolist(), strict=True):
                if g != group[begin + i]:
                    group[group == g] = group[begin + i]
                    left.append(int(part[begin + i]))
                    right.append(int(part[j]))

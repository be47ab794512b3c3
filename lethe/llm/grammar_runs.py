"""Periodic runs in sequences of words, found through a grammar that Re-Pair builds.

Pairs of neighbouring symbols are replaced by new symbols until each stretch
is one symbol. A run lies inside the text of some symbol and across the border
of its two halves, so borders are the only places to search, and each symbol
is searched once, however often it occurs. Its runs are then copied to all
places where the symbol stands, and those that are part of a longer one go.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from lethe.llm.word_hashes import mix

# A run has at least this many words, and its period this many times.
MIN_WORDS, MIN_TIMES = 6, 4
# Blocks of 1, 2, 4, ... 256 words have names.
LEVELS = 9


class Blocks:
    """Names for blocks of 2 ** k words of several stretches; equal names mean equal words."""

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        """``ends`` gives for each word where its stretch ends."""
        at = np.arange(len(words))
        self.names = [np.unique(words, return_inverse=True)[1]]
        while len(self.names) < LEVELS:
            half, last = 1 << (len(self.names) - 1), self.names[-1]
            whole = np.flatnonzero(at + 2 * half <= ends)
            if not len(whole):
                break
            names = np.full(len(words), -1)
            names[whole] = np.unique(last[whole] * len(words) + last[whole + half], return_inverse=True)[1]
            self.names.append(names)
        self.places = lru_cache(None)(self._places)

    def _places(self, k: int) -> np.ndarray:
        """All blocks in order of name, then place, as one number each."""
        names = self.names[k]
        known = np.flatnonzero(names >= 0)
        return np.sort(names[known] * len(names) + known)

    def nearest(self, k: int, at: np.ndarray, away: np.ndarray, step: int) -> np.ndarray:
        """How far the nearest copy of the block at ``at`` is, among those at least ``away`` after (``step`` 1) or before it (-1).

        Very far if there is none.
        """
        places, n = self.places(k), len(self.names[k])
        name, wanted = self.names[k][at], at + step * away
        found = np.searchsorted(places, name * n + np.clip(wanted, 0, n), side="left" if step > 0 else "right") - (step < 0)
        hit = places[np.clip(found, 0, len(places) - 1)]
        real = (found >= 0) & (found < len(places)) & (hit // n == name) & (name >= 0) & (wanted >= 0)
        return np.where(real, step * (hit % n - at), 1 << 60)

    def common(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words, at most ``room``, are equal from ``a`` and ``b`` on (``step`` 1) or before them (-1)."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            width, names = 1 << k, self.names[k]
            open_ = np.arange(len(a))
            while len(open_):
                open_ = open_[done[open_] + width <= room[open_]]
                offset = done[open_] if step > 0 else -done[open_] - width
                open_ = open_[names[a[open_] + offset] == names[b[open_] + offset]]
                done[open_] += width
                if k < len(self.names) - 1:
                    break
        return done


def crossing_runs(blocks: Blocks, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Runs within the spans ``low`` to ``high`` with words on both sides of ``middle``: rows of span, start, end, period.

    A run holds its period twice on one side of the middle at least, so the
    block next to the middle has a copy one period away on that side.
    """
    found = [np.zeros((4, 0), np.int64)]
    for step in (1, -1):
        room = high - middle if step > 0 else middle - low
        # Periods up to this one are settled.
        least = np.ones(len(low), np.int64)
        for k in range(len(blocks.names)):
            width = 1 << k
            top = k == len(blocks.names) - 1
            open_ = np.flatnonzero((2 * width <= room) & (MIN_TIMES * width <= high - low))
            while len(open_):
                c = middle[open_]
                period = blocks.nearest(k, c if step > 0 else c - width, np.maximum(least[open_], width), step)
                fits = (MIN_TIMES * period <= (high - low)[open_]) & (2 * period <= room[open_]) & (top | (period < 2 * width))
                open_, c, period = open_[fits], c[fits], period[fits]
                a, b = (c, c + period) if step > 0 else (c - period, c)
                start = a - blocks.common(a, b, a - low[open_], -1)
                end = b + blocks.common(a, b, high[open_] - b, 1)
                good = (end - start >= np.maximum(MIN_WORDS, MIN_TIMES * period)) & (start < c) & (c < end)
                found.append(np.stack([open_, start, end, period])[:, good])
                # Runs of two periods share fewer words than both together: no other run has its period below this.
                least[open_] = np.maximum(period, (end - c if step > 0 else c - start) - period) + 1
    return np.concatenate(found, axis=1)


def _chosen(left: np.ndarray, rule: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs to replace at once: those more frequent than the pairs that they overlap.

    Frequencies count by their number of bits; a fixed shuffle of the rules
    breaks ties, so that equal stretches are treated alike. Of overlapping equal
    pairs, as in "a a a a", every other one is taken.
    """
    order = np.lexsort((mix(np.arange(len(counts), dtype=np.uint64)), np.frexp(counts.astype(float))[1]))
    rank = np.empty(len(counts), np.int64)
    rank[order] = np.arange(len(counts))
    touches = np.append(False, np.diff(left) == 1)
    begins = np.flatnonzero(~touches | np.append(True, np.diff(rule) != 0))
    own = rank[rule[begins]]
    higher = ~touches[begins]
    higher[1:] |= own[1:] > own[:-1]
    last = np.append(~touches[begins[1:]], True)
    last[:-1] |= own[:-1] > own[1:]
    sizes = np.diff(begins, append=len(left))
    offset = np.arange(len(left)) - np.repeat(begins, sizes)
    return np.flatnonzero(np.repeat(higher & last, sizes) & (offset % 2 == 0))


def _stretches(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which neighbouring words can be part of one run: their pair stands in the text often enough."""
    together = np.flatnonzero(texts[1:] == texts[:-1])
    size = int(words.max()) + 1
    pair = (texts[together] * size + words[together]) * size + words[together + 1]
    order = np.argsort(pair)
    ordered = pair[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(begins, append=len(pair))
    linked = np.zeros(len(words), bool)
    linked[together[order[np.repeat(counts >= MIN_TIMES - 1, counts)]]] = True
    return linked


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All maximal runs as rows of start, end and smallest period, in order of start, then period.

    ``words`` are numbers from 0, those of all texts in order; ``texts`` says
    to which text each belongs. Places count over all texts.
    """
    if len(words) < MIN_WORDS:
        return np.zeros((3, 0), np.int64)
    linked = _stretches(words, texts)
    # Stretches of linked words that are long enough for a run.
    begins = np.flatnonzero(linked & ~np.append(False, linked[:-1]))
    ends = np.flatnonzero(~linked & np.append(False, linked[:-1])) + 1
    long = ends - begins >= MIN_WORDS
    begins, sizes = begins[long], (ends - begins)[long]
    if not len(begins):
        return np.zeros((3, 0), np.int64)
    ends = np.cumsum(sizes)
    home = np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1])
    blocks = Blocks(words[home], np.repeat(ends, sizes))

    symbols, widths, begin = blocks.names[0], np.ones(len(home), np.int64), np.arange(len(home))
    stretch, named = np.repeat(np.arange(len(sizes)), sizes), len(home)
    found = [np.zeros((3, 0), np.int64)]
    while len(left := np.flatnonzero(stretch[1:] == stretch[:-1])):
        rule, counts = np.unique(symbols[left] * named + symbols[left + 1], return_inverse=True, return_counts=True)[1:]
        picked = _chosen(left, rule, counts)
        left, rule = left[picked], rule[picked]
        low, middle = begin[left], begin[left + 1]
        widths[left] += widths[left + 1]
        found.append(_everywhere(blocks, rule, low, middle, low + widths[left]))
        symbols = symbols.copy()
        symbols[left] = named + rule
        named += len(counts)
        stay = np.ones(len(symbols), bool)
        stay[left + 1] = False
        symbols, widths, begin, stretch = symbols[stay], widths[stay], begin[stay], stretch[stay]
    start, end, period = _maximal(np.concatenate(found, axis=1))
    return np.stack([home[start], home[end - 1] + 1, period])


def _everywhere(blocks: Blocks, rule: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Runs across the middle of new symbols, searched once a rule and copied to all places where the rule was applied."""
    long = high - low >= MIN_WORDS
    rule, low, middle, high = rule[long], low[long], middle[long], high[long]
    first, rule, counts = np.unique(rule, return_index=True, return_inverse=True, return_counts=True)[1:]
    span, start, end, period = crossing_runs(blocks, low[first], middle[first], high[first])
    times = counts[span]
    applied = np.argsort(rule, kind="stable")
    at = np.repeat((np.cumsum(counts) - counts)[span], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    moved = low[applied[at]] - np.repeat(low[first][span], times)
    return np.stack([np.repeat(start, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)])


def _maximal(runs: np.ndarray) -> np.ndarray:
    """Runs that aren't part of another run of the same period, in order of start, then period."""
    start, end, period = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    if not len(start):
        return runs
    # Runs of a larger period count as further right.
    reach = end + period * (int(end.max()) + 1)
    longest = np.append(-1, np.maximum.accumulate(reach)[:-1])
    runs = np.stack([start, end, period])[:, reach > longest]
    return runs[:, np.lexsort((runs[2], runs[0]))]

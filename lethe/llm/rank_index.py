"""A learned index from the rank of a boundary to its offset.

Offsets of word boundaries grow almost evenly, so a few straight lines predict
them closely. Each line covers a range of ranks in which it is never wrong by
more than ``ERROR``; what it is wrong by is stored in one byte a boundary and
corrects every prediction to the exact offset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ERROR = 127
# Ranks that one line covers at most.
LONGEST = 4096


@dataclass(frozen=True)
class RankIndex:
    """Per line: its first rank, the offset there and the rise per rank; per rank: what to add."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the boundaries with these ranks."""
        line = np.searchsorted(self.first, ranks, side="right") - 1
        return _predicted(self.base[line], self.slope[line], ranks - self.first[line]) + self.residuals[ranks]


def _predicted(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return base + np.rint(slope * steps).astype(np.int64)


def fit_rank_index(offsets: np.ndarray) -> RankIndex:
    """Index offsets in ascending order (repeats allowed).

    Lines join the first and last offset of their range. A range whose line is
    off by more than ``ERROR`` anywhere is halved, down to single boundaries,
    which are always exact.
    """
    n = len(offsets)
    residuals = np.zeros(n, np.int8)
    fitted = [np.zeros((3, 0))]
    low = np.arange(0, n, LONGEST)
    high = np.minimum(low + LONGEST, n)
    while len(low):
        sizes = high - low
        slope = (offsets[high - 1] - offsets[low]) / np.maximum(sizes - 1, 1)
        begins = np.cumsum(sizes) - sizes
        steps = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
        ranks = np.repeat(low, sizes) + steps
        wrong = offsets[ranks] - _predicted(np.repeat(offsets[low], sizes), np.repeat(slope, sizes), steps)
        good = np.maximum.reduceat(np.abs(wrong), begins) <= ERROR
        inside = np.repeat(good, sizes)
        residuals[ranks[inside]] = wrong[inside]
        fitted.append(np.stack([low[good], offsets[low[good]], slope[good]]))
        low, high = low[~good], high[~good]
        middle = (low + high) // 2
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
    lines = np.concatenate(fitted, axis=1)
    first, base, slope = lines[:, np.argsort(lines[0])]
    return RankIndex(first.astype(np.int64), base.astype(np.int64), slope, residuals)

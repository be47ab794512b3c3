"""Byte-pair encoding and decoding with an index of pair occurrences.

All distinct words of a batch are laid out in one array of symbols. An index
maps the rank of each mergeable pair to every position where it stands. Ranks
are applied in ascending order, each at all its positions at once, and the
pairs that a merge makes or breaks are added to the index.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import regex

from lethe.llm.encode import Encoder

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words merged together in one index.
MAX_WORDS = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerger:
    """The merges of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, letters = stored["model"]["vocab"], byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.added}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        left, right = (np.array([vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        rank_of = {int(token): rank for rank, token in enumerate(self.made)}
        if len(rank_of) < len(pairs) or any(rank_of.get(int(t), -1) >= rank for side in (left, right) for rank, t in enumerate(side)):
            raise ValueError("each token must come from one merge that stands before its uses")
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.same = left == right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for pairs that don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word (no word is empty)."""
        ends = np.cumsum([len(w) for w in words])
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbols)
        # Position n is a stop on both sides; its symbol pairs with nothing.
        symbols = np.append(symbols, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], after[n], before[0], before[n] = n, n, n, n
        before[ends[:-1]] = n
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self.ranks(symbols[positions], symbols[after[positions]])
            found = ranks >= 0
            ranks, positions = ranks[found], positions[found]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, group in zip(ranks[np.append(0, cuts)].tolist(), np.split(positions, cuts), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(group)

        add(np.arange(n))
        while waiting:
            rank = heapq.heappop(waiting)
            groups = index.pop(rank)
            at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
            at = at[self.ranks(symbols[at], symbols[after[at]]) == rank]
            if self.same[rank] and len(at) > 1:
                # In a row of equal symbols every other one starts a pair, from the left.
                taken, last = [], -1
                for i in at.tolist():
                    if i != last:
                        taken.append(i)
                        last = int(after[i])
                at = np.array(taken)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            left = before[at]
            add(np.concatenate([at, left[left < n]]))
        kept = np.flatnonzero(symbols[:n] >= 0)
        ids = symbols[kept].tolist()
        bounds = [0, *np.searchsorted(kept, ends).tolist()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of strings that hold no added token."""
        split = [WORDS.findall(p) for p in pieces]
        distinct = list(dict.fromkeys(w for words in split for w in words))
        ids: dict[str, list[int]] = {}
        for at in range(0, len(distinct), MAX_WORDS):
            some = distinct[at : at + MAX_WORDS]
            ids.update(zip(some, self.merge([w.encode() for w in some]), strict=True))
        return [ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]] for words in split]

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts in which added tokens stand for themselves."""
        if not self.added:
            return self.encode_pieces(texts)
        pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        parts = [[p for p in pattern.split(t) if p] for t in texts]
        plain = [p for ps in parts for p in ps if p not in self.added]
        ids = dict(zip(plain, self.encode_pieces(plain), strict=True))
        return [[i for p in ps for i in ([self.added[p]] if p in self.added else ids[p])] for ps in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def pair_merger(path: str) -> tuple[PairMerger, Encoder]:
    merger = PairMerger(path)
    return merger, Encoder(merger.encode_pieces, merger.encode_whole, list(merger.added))

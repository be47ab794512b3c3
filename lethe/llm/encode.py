"""Token ids of whole texts, for use inside Spark tasks.

The byte-pair tokenizers used here split a text into words before they merge,
and a space between two other characters always starts a new word. Texts are
therefore cut at their spaces, each distinct piece of a batch is encoded once,
and the ids are put together again. A text where a cut could change the result
(runs of white space, the string of an added token) is encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct pieces a task remembers from batch to batch; beyond that it starts anew.
MAX_PIECES = 250_000
# Bytes of text handled at once.
BATCH_BYTES = 8 << 20


def load_tokenizer(path: str):
    """The tokenizer stored in ``path``, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_batches(batch: pa.RecordBatch | pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into slices of about ``most`` bytes; nulls become empty texts."""
    texts = pc.fill_null(batch.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


class PieceTable:
    """Ids of the pieces seen so far, in one array with the start of each piece."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def add(self, pieces: list[str], encoded: list[list[int]]) -> None:
        known = len(self.number)
        self.number.update(zip(pieces, range(known, known + len(pieces)), strict=True))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, flat])


class Encoder:
    """Encodes texts piece by piece.

    ``encode_pieces`` gives the ids of each of many short strings;
    ``added`` are strings that a text may hold as one token.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], encode_whole: Callable[[list[str]], list[list[int]]], added: list[str]):
        self.encode_pieces = encode_pieces
        self.encode_whole = encode_whole
        self.added = "|".join(map(re.escape, added))
        self.table = PieceTable()

    def _numbers(self, pieces: list[str], before: str) -> np.ndarray:
        """Where each piece stands in the table; ``before`` is what precedes it in its text.

        The table names pieces after a space by themselves, those at the start of a text by a space and the piece.
        """
        known = self.table.number
        names = pieces if before else [" " + p for p in pieces]
        if new := {n: p for n, p in zip(names, pieces, strict=True) if n not in known}:
            self.table.add(list(new), self.encode_pieces([before + p for p in new.values()]))
        return np.array([known[n] for n in names], np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (no nulls) as int32."""
        if not len(texts):
            return []
        if len(self.table.number) > MAX_PIECES:
            self.table = PieceTable()
        cuts = pc.split_pattern(texts, " ")
        bounds = cuts.offsets.to_numpy()
        bounds, codes = bounds - bounds[0], cuts.flatten().dictionary_encode()
        pieces, which = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        bare = pc.and_(pc.equal(pc.utf8_trim_whitespace(codes.dictionary), codes.dictionary), pc.greater(pc.binary_length(codes.dictionary), 0))
        whole = np.logical_or.reduceat(~bare.to_numpy(zero_copy_only=False)[which], bounds[:-1])
        if self.added:
            whole |= pc.match_substring_regex(texts, self.added, ignore_case=True).to_numpy(zero_copy_only=False)
        numbers = self._numbers(pieces, " ")[which]
        numbers[bounds[:-1]] = self._numbers([pieces[i] for i in which[bounds[:-1]]], "")
        starts = self.table.starts[numbers]
        lengths = self.table.starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        ids = self.table.ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]
        out = np.split(ids, ends[bounds[1:-1] - 1])
        if whole.any():
            at = np.flatnonzero(whole)
            for i, ids in zip(at, self.encode_whole(texts.take(pa.array(at)).to_pylist()), strict=True):
                out[i] = np.array(ids, np.int32)
        return out


@lru_cache(maxsize=2)
def library_encoder(path: str) -> Encoder:
    """Encodes as the tokenizers library does with the file at ``path``, adding no special tokens."""
    tokenizer = load_tokenizer(path)

    def pieces(new: list[str]) -> list[list[int]]:
        """A comma or full stop after a letter is a word of its own, so most pieces share their stems."""
        stems = [p[:-1] if p[-1:] in (",", ".") and p[-2:-1].isalpha() else p for p in new]
        distinct = list(dict.fromkeys([",", ".", *stems]))
        ids = dict(zip(distinct, (e.ids for e in tokenizer.encode_batch_fast(distinct, add_special_tokens=False)), strict=True))
        return [ids[s] if s is p else ids[s] + ids[p[-1]] for s, p in zip(stems, new, strict=True)]

    return Encoder(
        pieces,
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )

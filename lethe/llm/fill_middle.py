"""Fill-in-the-middle training texts: the middle of a document moves to its end.

Documents are cut between units, each a word with the white space before it.
All unit boundaries of a batch of texts are put into a learned rank index,
which turns "after the k-th unit" into the place to cut.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.encode import text_batches
from lethe.llm.rank_index import fit_rank_index
from lethe.llm.word_hashes import IS_SPACE
from lethe.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_boundaries(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin and end, and the rank of each text's first boundary.

    ``data`` are the UTF-8 bytes of all texts, which end at ``bounds[1:]``.
    A text of n units has n + 1 boundaries: its start and the end of each
    unit. White space after the last word is a unit of its own.
    """
    ends = np.zeros(len(data) + 1, bool)
    # A unit ends where a word meets white space, and with its text.
    ends[1:-1] = ~IS_SPACE[data[:-1]] & IS_SPACE[data[1:]]
    ends[bounds[1:][np.diff(bounds) > 0]] = True
    places = np.flatnonzero(ends)
    ranks = np.searchsorted(places, bounds[:-1], side="right")
    # A text's start comes after the units of the texts before it.
    return np.insert(places, ranks, bounds[:-1]), ranks + np.arange(len(ranks))


def _draws(seed: int, key: object) -> tuple[int, ...]:
    """Four numbers below 2 ** 32 that depend on the seed and the document's key alone."""
    text = f"{seed}:{'' if key is None else key}"
    return struct.unpack(">4I", hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()[:16])


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every document.

    ``n`` counts the units. About ``percent`` % of the documents are rearranged,
    of these ``spm_percent`` % with the suffix first (``spm``), the others with
    the prefix first (``psm``). The rest, empty texts and texts that hold a
    marker stay as they are (``plain``, with null counts). Choices and cuts
    depend on ``seed`` and the key, not on the order or number of rows. A null
    text is empty; rows may share a key or have none.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_batches(batch.column(1)):
                keys = batch.column(0).slice(at, len(texts))
                yield pa.record_batch([keys, *_rearranged(keys.to_pylist(), texts, percent, spm_percent, seed)], names=names)

    kind = rows.schema["key"].dataType.simpleString()
    result = rows.mapInArrow(rearrange, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return result.withColumnRenamed("key", key)


def _rearranged(keys: list, texts: pa.Array, percent: int, spm_percent: int, seed: int) -> list[pa.Array]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    bounds = offsets - offsets[0]
    content = texts.buffers()[2]
    content = content.slice(int(offsets[0]), int(bounds[-1])) if content else pa.py_buffer(b"")
    data = np.frombuffer(content, np.uint8)
    if not len(data):
        n = np.zeros(len(texts), np.int64)
        none = pa.nulls(len(texts), pa.int64())
        return [pa.array(n), pa.array(["plain"] * len(texts)), none, none, pa.array([""] * len(texts))]
    places, first = unit_boundaries(data, bounds)
    n = np.diff(first, append=len(places)) - 1
    marked = np.logical_or.reduce([pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in (PREFIX, SUFFIX, MIDDLE)])
    draws = np.array([_draws(seed, k) for k in keys], np.int64)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= percent)
    index = fit_rank_index(places)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1) + first[:, None]
    low, high = index.offsets(cuts[:, 0]), index.offsets(cuts[:, 1])
    # Bytes that begin a code point, counted up to each place.
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < spm_percent, "spm", "psm"))
    view, outputs = memoryview(content), []
    for start, a, b, end, form in zip(bounds[:-1].tolist(), low.tolist(), high.tolist(), bounds[1:].tolist(), forms.tolist(), strict=True):
        if form == "plain":
            outputs.append(bytes(view[start:end]))
            continue
        prefix, suffix = (PREFIX.encode(), view[start:a]), (SUFFIX.encode(), view[b:end])
        order = prefix + suffix if form == "psm" else suffix + prefix
        outputs.append(b"".join([*order, MIDDLE.encode(), view[a:b]]))
    return [
        pa.array(n),
        pa.array(forms.tolist()),
        pa.array(points[low] - points[bounds[:-1]], mask=plain),
        pa.array(points[high] - points[low], mask=plain),
        pa.array(outputs, pa.binary()).view(pa.string()),
    ]


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The original text, from a rearranged one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", 1).otherwise(2), F.when(form == "psm", 2).otherwise(1)
    whole = F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, suffix))
    return F.when(form == "plain", output).otherwise(whole)

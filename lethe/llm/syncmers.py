"""Document fingerprints from closed syncmers.

Of all runs of ``LENGTH`` characters those are anchors whose smallest inner run
of ``INNER`` characters stands at either end. Whether a run is an anchor
depends on the run alone, so texts that share a passage share its anchors,
wherever the passage stands. A fingerprint keeps the anchors with the smallest
hashes, and all with a hash below a fixed limit, each with its position. So it
grows with the text, and small changes of long texts show.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.word_hashes import mix, span_hashes
from lethe.session import ship_package

LENGTH, INNER, KEPT = 20, 10, 64
# One anchor in 32 has a smaller hash, about one for every 180 characters.
ALWAYS_KEPT = 1 << 27
ANCHOR = np.dtype([("hash", "<u4"), ("at", "<u4")])


def anchors(text: str) -> np.ndarray:
    """All anchors of a text in order; a text too short for one is a single anchor."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, ANCHOR)
    if n < LENGTH:
        found, at = span_hashes(points, np.array([0]), np.array([n])), np.array([0])
    else:
        begin = np.arange(n - INNER + 1)
        inner = span_hashes(points, begin, begin + INNER)
        window = LENGTH - INNER + 1
        least, width = inner, 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        last = inner[window - 1 :]
        at = np.flatnonzero((inner[: len(last)] == least) | (last == least))
        found = mix(inner[at] * np.uint64(3) + last[at])
    out = np.zeros(len(at), ANCHOR)
    out["hash"], out["at"] = found >> np.uint64(32), at
    return out


def fingerprint(text: str) -> str:
    """The anchors with the smallest distinct hashes (first position of each), as base64 text."""
    found = anchors(text)
    hashes, first = np.unique(found["hash"], return_index=True)
    kept = max(KEPT, int(np.searchsorted(hashes, ALWAYS_KEPT)))
    return base64.b64encode(found[first[:kept]].tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """From 0 to 1, the estimated share of two texts that is the same passage at about the same distance.

    Equal fingerprints give 1. Anchors count as matched when their hashes agree
    and they moved about as far as most matched anchors did, so that chance hits
    and scattered common phrases weigh nothing.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(s), ANCHOR) for s in (a, b))
    if not len(x) or not len(y):
        return 0.0
    both, i, j = np.intersect1d(x["hash"], y["hash"], assume_unique=True, return_indices=True)
    union = np.union1d(x["hash"], y["hash"])
    # Only the smallest hashes of the union are known for both texts.
    size = max(min(len(union), KEPT), int(np.searchsorted(union, ALWAYS_KEPT)))
    seen = both <= union[size - 1]
    moved = x["at"][i[seen]].astype(np.int64) - y["at"][j[seen]]
    if not len(moved):
        return 0.0
    reach = max(64, int(max(x["at"].max(), y["at"].max())) // 10)
    share = float((np.abs(moved - np.median(moved)) <= reach).mean() * len(moved) / size)
    return 2 * share / (1 + share)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` of every row; a null text is empty and has an empty fingerprint."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([fingerprint(t.as_py()) for t in batch.column(1)], pa.string())], names=["key", "fingerprint"])

    return rows.mapInArrow(describe, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint string").withColumnRenamed("key", key)

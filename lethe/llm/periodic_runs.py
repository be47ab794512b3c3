"""Phrases said over and over: periodic runs of words in documents, and the texts without them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.encode import text_batches
from lethe.llm.grammar_runs import find_runs
from lethe.session import ship_package

RUN = "struct<start: long, length: long, period: long>"
# Bytes of text that share a grammar.
GRAMMAR_BYTES = 4 << 20


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` for every document.

    A run is a longest stretch of six words or more that repeats its first
    ``period`` words at least four times over; ``start`` counts words from 0.
    Runs come in order of start, then period. ``collapsed`` is the text with
    each run cut down to its first period, words joined by one space. Null
    texts and texts without words have no runs and collapse to an empty text;
    rows may share a key or have none.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_batches(batch.column(1), GRAMMAR_BYTES):
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *_searched(texts)], names=["key", "runs", "collapsed"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("key", key)


def _searched(texts: pa.Array) -> list[pa.Array]:
    words = [t.split() for t in texts.cast(pa.large_binary()).to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    numbers = pa.array(chain.from_iterable(words), pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    start, end, period = find_runs(numbers, np.repeat(np.arange(len(words)), sizes))
    begins = np.cumsum(sizes) - sizes
    home = np.searchsorted(begins + sizes, start, side="right")
    # Words after the first period of any run go.
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    for i in np.unique(home).tolist():
        words[i] = compress(words[i], kept[begins[i] : begins[i] + sizes[i]].tolist())
    collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).view(pa.string())
    columns = [pa.array(c) for c in (start - begins[home], end - start, period)]
    offsets = np.searchsorted(home, np.arange(len(words) + 1))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return [runs, collapsed]


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How repetitive each document is: ``n_runs``, its longest run, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times
    length by period) describe the longest run, of equally long ones the first,
    then the one with the smallest period; they are null without runs. The
    digests tell whether two versions of a document repeat themselves alike.
    """
    rank = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = periodic_runs(docs, key, text).select(key, "runs", "collapsed", F.array_max(rank).alias("longest"))
    period = -F.col("longest.finer")
    return found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

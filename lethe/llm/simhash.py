"""SimHash near-duplicates: 64-bit fingerprints of word runs, joined through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.components import connected_components
from lethe.llm.encode import text_batches
from lethe.llm.tables import free_name, store
from lethe.llm.vantage_points import build_tree, near_links, shards_of
from lethe.session import ship_package

SEED = 42
# Fingerprints of one shard, about. They take 16 bytes each in a task.
SHARD_ROWS = 50_000
# Fingerprints that the tree of shards is fitted to, at most about. All are put into it.
SAMPLE = 100_000


def simhash(text: bytes, size: int = 3) -> int:
    """The fingerprint of a UTF-8 text: each bit is 1 if most of its runs of ``size`` words have it set in their XXH64.

    A to Z count as lower case and words are joined by one space. Repeated
    runs count each time; fewer words make one shorter run; no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    run = min(size, len(words))
    starts = np.append(0, ends[: len(words) - run] + 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[run - 1 :].tolist(), strict=True)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def simhashes(docs: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (its bits as a long) of every row; a null text is empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_batches(batch.column(1)):
                found = np.array([simhash(t, size) for t in texts.cast(pa.large_binary()).to_pylist()], np.uint64)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def linked_fingerprints(points: DataFrame, reach: int) -> DataFrame:
    """Links (left, right) between the distinct values of ``fingerprint`` that differ in ``reach`` bits or fewer.

    Two values are connected over these links exactly if they are over all
    such pairs. The values are dealt to shards by a vantage-point tree; one
    near a border goes to both sides, so every close pair meets in a shard.
    """
    count = points.count()
    # Chosen by hash, so that a second run gets the same tree.
    sample = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(-(-count // SAMPLE) or 1)) == 0)
    values = np.array([r[0] for r in sample.select("fingerprint").collect()], np.int64).view(np.uint64)
    tree = build_tree(np.sort(values), max(1, len(values) * SHARD_ROWS // max(count, 1)), reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            shard, which = shards_of(tree, own, reach)
            yield pa.record_batch([pa.array(shard), batch.column(0).take(pa.array(which))], names=["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        own = shard.column("fingerprint").combine_chunks()
        left, right = near_links(own.to_numpy().view(np.uint64), reach)
        return pa.table({"left": own.take(pa.array(left)), "right": own.take(pa.array(right))})

    dealt = points.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(search, "left long, right long")


def simhash_groups(docs: DataFrame, size: int = 3, reach: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every document.

    Documents are linked when their fingerprints differ in at most ``reach``
    bits, those without words included, whose fingerprint is 0.
    ``component_id`` is the smallest key reachable over links. Rows that share a
    key are one document with several texts; rows with a null key are linked
    with nothing and have no component.
    """
    found = store(simhashes(docs, size, key, text), "simhashes")
    # Copies are folded first: however many there are, one stands for them in the search.
    points = store(found.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first")), "points")
    links = linked_fingerprints(points, reach)
    for end in ("left", "right"):
        links = links.join(points.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_id")), end)
    same = found.join(points, "fingerprint").where("id > first").select(F.col("id").alias("left"), F.col("first").alias("right"))
    groups = connected_components(links.select(F.col("left_id").alias("left"), F.col("right_id").alias("right")).union(same))
    result = found.join(groups, F.col("id") == F.col("node"), "left")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return result.select(F.col("id").alias(key), digits.alias("fingerprint"), F.coalesce("component", "id").alias("component_id"))


def drop_simhash_duplicates(docs: DataFrame, size: int = 3, reach: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that a document with a smaller key stands for; columns stay as they are."""
    name = free_name(docs, "dropped_key")
    dropped = simhash_groups(docs, size, reach, key, text).where(F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return docs.join(dropped, docs[key] == F.col(name), "left_anti")

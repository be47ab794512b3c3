"""Near-duplicate documents: MinHash bands, checked links, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.components import connected_components
from lethe.llm.encode import text_batches
from lethe.llm.tables import free_name, store
from lethe.llm.word_hashes import mix, powers, shingles, word_hashes, BASE
from lethe.session import ship_package

# Bands of 6 minima: a pair alike by 0.8 shares none of 32 bands once in 17,000 times.
BANDS, ROWS = 32, 6
# A pair whose signatures agree on less than the threshold minus this is dropped unread:
# 4 standard deviations below what a true link shows.
SIGNATURE_MARGIN = 0.12
# Members of a band in one block, on average; blocks are compared two by two.
BLOCK = 256


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Universal hash functions h -> a * h + b modulo 2 ** 32, with odd a."""
    draws = np.random.default_rng(20_240_117).integers(0, 1 << 32, (2, BANDS * ROWS, 1), np.uint32)
    return draws[0] | np.uint32(1), draws[1]


def minima(found: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    low, least = found.astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (family[0] * low[at : at + 2048] + family[1]).min(axis=1), out=least)
    return least


def _sets(docs: DataFrame, size: int, signatures: bool) -> DataFrame:
    """Per row of (id, text): shingle set size, with a set key, signature and bands, or else the set itself."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, weights = _hash_family(), powers(BASE, 1 << 10)[:ROWS]
        for batch in batches:
            for at, texts in text_batches(batch.column(1), 1 << 20):
                words, ends = word_hashes(texts)
                ids, starts = batch.column(0).slice(at, len(texts)), np.append(0, ends[:-1])
                sets = [shingles(words[a:b], size) for a, b in zip(starts, ends, strict=True)]
                counts = pa.array([len(s) for s in sets], pa.int64())
                if not signatures:
                    yield pa.record_batch([ids, counts, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["id", "n_shingles", "shingles"])
                    continue
                least = np.array([minima(s, family) for s in sets])
                bands = mix((least.reshape(len(sets), BANDS, ROWS).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64)).view(np.int64)
                keys = [f"{len(s)}-{int(s.sum(dtype=np.uint64)):x}-{int(mix(s).sum(dtype=np.uint64)):x}" for s in sets]
                columns = [ids, counts, pa.array(keys), pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary()), pa.array(list(bands), pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["id", "n_shingles", "set_key", "signature", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    more = "set_key string, signature binary, bands array<long>" if signatures else "shingles array<long>"
    return docs.mapInArrow(describe, f"id {kind}, n_shingles long, {more}")


def _alike(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (left, right, a, b) whose signatures a and b agree on a share of at least ``least`` minima."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= least))

    kind = pairs.schema["left"].dataType.simpleString()
    return pairs.select("left", "right", "a", "b").mapInArrow(compare, f"left {kind}, right {kind}")


def _mixed_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of bands that hold more than one component, with their component so far."""
    placed = members.join(groups, F.col("id") == F.col("node"), "left")
    placed = store(placed.select("id", "band", "value", F.coalesce("component", "id").alias("component")), "placed")
    mixed = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("band", "value"), ["band", "value"])


def _links_across(members: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links (left, right) that join components within bands.

    ``members`` are rows of id, band, value and component, ``described`` has
    signature, bands and shingles of each id. Large bands are cut into blocks
    by hash; each pair of blocks meets in one task, which returns only links.
    """
    sizes = members.groupBy("band", "value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, ["band", "value"]).withColumn("block", F.pmod(F.hash("id"), "blocks"))
    cells = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("id", "band", "value", "component", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    cells = cells.join(described.select("id", "signature", "bands", "shingles"), "id")

    def compare(cell: pa.Table) -> pa.Table:
        column = lambda name: cell.column(name).combine_chunks()
        ids, group, block = column("id"), column("component").to_numpy(), column("block").to_numpy()
        signatures = np.frombuffer(b"".join(column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = column("bands").flatten().to_numpy().reshape(len(ids), -1)[:, : column("band")[0].as_py()]
        lists = column("shingles")
        sets = [lists[i].values.to_numpy() for i in range(len(ids))]
        sizes, apart = np.array([len(x) for x in sets]), column("low")[0].as_py() != column("high")[0].as_py()
        group, left, right = np.unique(group, return_inverse=True)[1], [], []
        for i in range(len(ids) - 1):
            near = (signatures[i + 1 :] == signatures[i]).mean(axis=1) >= percent / 100 - SIGNATURE_MARGIN
            # A pair that an earlier band also holds was compared there; blocks meet themselves in cells of their own.
            near &= ~(bands[i + 1 :] == bands[i]).any(axis=1) & ((block[i + 1 :] != block[i]) == apart)
            for j in (np.flatnonzero(near) + i + 1).tolist():
                if group[i] == group[j] or 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]):
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    left.append(i)
                    right.append(j)
                    group[group == group[j]] = group[i]
        return pa.table({"left": ids.take(pa.array(left, pa.int64())), "right": ids.take(pa.array(right, pa.int64()))})

    kind = members.schema["id"].dataType.simpleString()
    return store(cells.groupBy("band", "value", "low", "high").applyInArrow(compare, f"left {kind}, right {kind}"), "linked-across")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    A document's set holds its distinct runs of ``size`` words; with fewer
    words the whole sequence is one run. Two documents are linked when the
    intersection of their sets is at least ``percent`` % of the union.
    ``component_id`` is the smallest key reachable over links, and only that
    document is ``kept``. Null texts and texts without words have an empty set
    and no links. Rows that share a key are one document with several texts;
    rows with a null key are linked with nothing and kept.

    Documents with equal sets are first folded into one. Each folded document
    is compared with the first member of every band it shares, and links join
    components. Bands that still hold several components are compared across
    them, block against block, so no pair that could join two components stays
    unread and no task gets more than two blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sets = store(_sets(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), size, signatures=True), "signatures")
    known = sets.where("id is not null and n_shingles > 0")
    folded = known.groupBy("set_key").agg(F.min("id").alias("first"))
    firsts = folded.select(F.col("first").alias("id"), "set_key")
    banded = known.join(firsts, ["id", "set_key"], "left_semi").select("id", "set_key", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = store(banded.join(shared, ["band", "value"]).select("id", "band", "value"), "members")

    involved = members.select("id").distinct()
    signatures = known.join(involved, "id", "left_semi").select("id", "set_key", "signature", "n_shingles").dropDuplicates(["id", "set_key"])
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(involved, "id", "left_semi")
    contents = store(_sets(texts, size, signatures=False), "sets").dropDuplicates(["id", "shingles"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (left, right) that are linked, by signature first and then by their full sets."""
        for end, name in (("left", "a"), ("right", "b")):
            pairs = pairs.join(signatures.select(F.col("id").alias(end), F.col("signature").alias(name), F.col("n_shingles").alias(f"n_{name}")), end)
        near = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        near = store(_alike(near, percent / 100 - SIGNATURE_MARGIN).distinct(), "alike")
        for end, name in (("left", "a"), ("right", "b")):
            near = near.join(contents.select(F.col("id").alias(end), F.col("shingles").alias(name)), end)
        common = F.size(F.array_intersect("a", "b"))
        return near.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("left", "right")

    # One member of each band is compared with all others there; most groups come together by that.
    pivots = members.groupBy("band", "value").agg(F.min("id").alias("right"))
    pairs = members.join(pivots, ["band", "value"]).where("id > right").select(F.col("id").alias("left"), "right").distinct()
    links = store(confirmed(pairs), "linked")
    rest = _links_across(_mixed_bands(members, connected_components(links)), known.join(contents.drop("n_shingles"), "id"), percent)
    same = known.join(folded, "set_key").where("id > first").select(F.col("id").alias("left"), F.col("first").alias("right"))
    groups = connected_components(same.union(links).union(rest))
    result = sets.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that a document with a smaller key stands for; columns stay as they are."""
    name = free_name(docs, "dropped_key")
    dropped = near_duplicates(docs, size, percent, key, text).where("not kept").select(F.col(key).alias(name)).distinct()
    return docs.join(dropped, docs[key] == F.col(name), "left_anti")

"""Moves that wait for each other, such as chains and swaps, carried out as if all happened at once.

Which requests can be carried out is settled first, by following each to the
last one it waits for: in every step each request looks twice as far ahead, so
a chain of a million moves takes twenty joins. Then all sources that stand in
another's way are renamed aside, and after that everything gets its new name.
Both steps run in parallel in any order, and a step that ended is never
repeated, so a stopped run is finished by running it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.actions.moves import save_plan
from lethe.actions.storage import Client, Tree
from lethe.functions.paths import explode_prefixes, parent_dir
from lethe.session import materialize, ship_package

PLACE_SCHEMA = "path string, is_there boolean, size long"


def _places(paths: DataFrame, tree: Tree, parallelism: int) -> DataFrame:
    """Whether something is at each path, and the size of files."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(tree)
        for b in batches:
            infos = client.info(list(b["path"]))
            there = [i.type != pafs.FileType.NotFound for i in infos]
            sizes = pd.array([i.size if i.type == pafs.FileType.File else None for i in infos], "Int64")
            yield pd.DataFrame({"path": b["path"], "is_there": there, "size": sizes})

    return paths.distinct().repartition(parallelism).mapInPandas(look, PLACE_SCHEMA)


def _sound(requests: DataFrame) -> DataFrame:
    """Requests that name their source and destination alone, neither beneath another's source."""
    alone = requests
    for end in ("src", "dst"):
        shared = requests.groupBy(end).count().where("count > 1").select(end)
        alone = alone.join(shared, end, "left_anti")
    ends = requests.select(F.explode(F.array("src", "dst")).alias("path")).distinct()
    above = explode_prefixes(ends, "path", "above", include_self=False)
    inside = above.join(requests.select(F.col("src").alias("above")), "above", "left_semi").select("path")
    for end in ("src", "dst"):
        alone = alone.join(inside.select(F.col("path").alias(end)), end, "left_anti")
    return alone.select("src", "dst")


def _settled(waiting: DataFrame) -> DataFrame:
    """``src`` and ``moved`` for requests (``src``, ``next``, ``moved``) that wait for the one whose source is ``next``.

    ``moved`` is null where it depends on the next one. What never ends is a
    cycle and can be carried out.
    """
    state = materialize(waiting)
    left = state.where("moved is null").count()
    while left:
        ahead = state.select(F.col("src").alias("next"), F.col("next").alias("after"), F.col("moved").alias("told"))
        open_ = state.where("moved is null").join(ahead, "next").select("src", F.col("after").alias("next"), F.col("told").alias("moved"))
        state = materialize(state.where("moved is not null").unionByName(open_))
        before, left = left, state.where("moved is null").count()
        if left == before:
            break
    return state.select("src", F.coalesce("moved", F.lit(True)).alias("moved"))


def plan_dependent_moves(spark: SparkSession, requests: DataFrame, tree: Tree, parallelism: int | None = None) -> DataFrame:
    """What becomes of each request: ``src``, ``dst``, ``moved``, ``bytes`` and ``aside``, the name its source takes in between.

    See :func:`move_dependent_paths` for the rules. ``aside`` is null for
    moves to a free place, which need no other name.
    """
    ship_package(spark)
    requests = materialize(requests.select("src", "dst").distinct())
    places = materialize(_places(requests.select(F.explode(F.array("src", "dst")).alias("path")), tree, parallelism or spark.sparkContext.defaultParallelism))
    sources, targets = (places.select(F.col("path").alias(end), F.col("is_there").alias(f"{end}_there"), *more) for end, more in (("src", ["size"]), ("dst", [])))
    sound = _sound(requests).where("src != dst").join(sources.where("src_there"), "src").join(targets, "dst")
    movers = materialize(sound)
    next_ = movers.select(F.col("src").alias("next"))
    waiting = movers.join(next_, F.col("dst") == F.col("next"), "left")
    moved = F.when(~F.col("dst_there"), True).when(F.col("next").isNull(), False)
    settled = _settled(waiting.select("src", "next", moved.alias("moved")))
    known = movers.join(settled, "src").select("src", "dst", "moved", F.when(F.col("moved"), F.col("size")).alias("bytes"), "dst_there")
    aside = F.concat(parent_dir("src"), F.lit("/.moving-"), F.substring(F.sha2("src", 256), 1, 32))
    rows = requests.join(known, ["src", "dst"], "left")
    return rows.select("src", "dst", F.coalesce("moved", F.lit(False)).alias("moved"), "bytes", F.when(F.col("moved") & F.col("dst_there"), aside).alias("aside"))


def _rename(spark: SparkSession, pairs: DataFrame, tree: Tree, done_dir: str, parallelism: int) -> None:
    """Rename ``a`` to ``b`` for all rows, unless an earlier run got to the end of it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(tree)
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"], strict=True):
                there = client.exists(b)
                if client.exists(a):
                    if there:
                        raise FileExistsError(f"{b} has appeared since the moves were planned; {a} stays until it is gone")
                    client.move(a, b)
                elif not there:
                    raise FileNotFoundError(f"{a} has vanished since the moves were planned")
            yield pd.DataFrame({"renamed": [len(batch)]})

    save_plan(spark, pairs.repartition(parallelism).mapInPandas(run, "renamed long"), done_dir)


def move_dependent_paths(spark: SparkSession, requests: DataFrame, tree: Tree, run_dir: str, parallelism: int | None = None) -> DataFrame:
    """Carry out requests (``src``, ``dst``) that may wait for each other; one row per request with ``moved`` and ``bytes``.

    A request is carried out if nothing is at its destination, or if what is
    there moves away by another request that is carried out; so a full cycle
    is, and a blocked move blocks all that wait for it. Requests that share a
    source or destination with another one, lie beneath another's source or
    have no source in storage aren't carried out. Repeated rows are one request.

    The decision is saved in ``run_dir`` before the first move, and a run that
    stopped is finished by calling this again with the same folder. If
    something appears at a destination meanwhile, the run stops and nothing is
    overwritten.
    """
    base, n = run_dir.rstrip("/"), parallelism or spark.sparkContext.defaultParallelism
    plan = save_plan(spark, plan_dependent_moves(spark, requests, tree, n), f"{base}/plan")
    ship_package(spark)
    moves = plan.where("moved")
    _rename(spark, moves.select(F.col("src").alias("a"), F.coalesce("aside", "dst").alias("b")), tree, f"{base}/aside", n)
    _rename(spark, moves.where("aside is not null").select(F.col("aside").alias("a"), F.col("dst").alias("b")), tree, f"{base}/placed", n)
    return plan.select("src", "dst", "moved", "bytes")

"""Column expressions over file system paths and storage locations.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation and simple predicates (prefix, suffix, equality)
still reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRASH_SEGMENT = ".Trash"
# Path prefixes that are compared one by one.
FEW_PREFIXES = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_path_text(p: str) -> str:
    """Collapse repeated '/' and drop a trailing '/', as plain Python text."""
    return re.sub(r"/+", "/", p).rstrip("/") if p else p


def parent_dir(path: Column | str) -> Column:
    """Text before the last '/'; '' for a root-level file such as '/x'."""
    c = _col(path)
    # By position: a pattern would have to allow for line breaks in names.
    parent = F.substring(c, F.lit(1), F.length(c) - F.length(base_name(c)) - F.lit(1))
    return F.when(~c.contains("/"), F.lit("")).otherwise(parent)


def base_name(path: Column | str) -> Column:
    """Last path segment: the text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def under(path: Column | str, prefix: str) -> Column:
    """True when ``path`` equals ``prefix`` or lies beneath it, segment-wise.

    ``prefix`` must already be normalised; '/user/u1' never covers '/user/u10'.
    """
    c = _col(path)
    return (c == F.lit(prefix)) | c.startswith(prefix + "/")


def under_any(path: Column | str, prefixes: Iterable[str]) -> Column | None:
    """Whether :func:`under` holds for one of ``prefixes``; ``None`` when there are none.

    A few prefixes are compared one by one, which the Parquet scan can do by
    itself. Of many, those of one depth make a set, in which the beginning of
    the path of that depth is looked up, so ten thousand cost about as much as ten.
    """
    prefixes = sorted(set(prefixes))
    if len(prefixes) <= FEW_PREFIXES:
        terms = [under(path, p) for p in prefixes]
    else:
        by_depth = groupby(sorted(prefixes, key=_depth), key=_depth)
        terms = [_begins_with_one_of(path, depth, list(same)) for depth, same in by_depth]
    return reduce(or_, terms) if terms else None


def _begins_with_one_of(path: Column | str, depth: int, names: list[str]) -> Column:
    """Whether the first ``depth`` segments of ``path`` are one of ``names``."""
    if not isinstance(path, str):
        return F.substring_index(path, "/", depth + 1).isin(names)
    # One text instead of a call for each name, which would take a millisecond each.
    quoted = ", ".join("'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in names)
    return F.expr(f"substring_index(`{path}`, '/', {depth + 1}) IN ({quoted})")


def _depth(path: str) -> int:
    return path.count("/")


def has_segment(path: Column | str, segment: str) -> Column:
    """True when one '/'-separated segment of ``path`` equals ``segment``."""
    wrapped = F.concat(F.lit("/"), _col(path), F.lit("/"))
    return wrapped.contains("/" + segment + "/")


def collapse_slashes(text: Column | str) -> Column:
    """Collapse runs of '/' into one and drop one trailing '/' unless the text is '/'."""
    collapsed = F.regexp_replace(_col(text), "/{2,}", "/")
    return F.when(collapsed == "/", collapsed).otherwise(F.regexp_replace(collapsed, "/$", ""))


def explode_prefixes(df: DataFrame, col: str, out: str, include_self: bool = True, root: str | None = None) -> DataFrame:
    """One row per directory prefix of ``col``: the input row repeated with ``out`` set.

    Prefixes are the texts before each '/'; with ``include_self`` the value
    itself is added. So '/a/b' gives '/a' and '/a/b' (or only '/a'). The root
    is left out unless ``root`` gives the text that stands for it, such as '/'
    or ''. The prefixes come from
    ``explode(sequence(...))`` and ``substring_index``, both generated code,
    so the cost per row is linear in the path depth.
    """
    c = F.col(col)
    segments = F.length(c) - F.length(F.replace(c, F.lit("/"), F.lit(""))) + F.lit(1)
    last = segments if include_self else segments - F.lit(1)
    ks = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    exploded = df.withColumn("_prefix_k", F.explode(ks))
    prefix = F.expr(f"substring_index(`{col}`, '/', _prefix_k)")
    prefixes = exploded.withColumn(out, prefix).drop("_prefix_k")
    if root is None:
        return prefixes.where(F.col(out) != "")
    prefixes = prefixes.withColumn(out, F.when(F.col(out) == "", F.lit(root)).otherwise(F.col(out)))
    return prefixes if include_self else prefixes.where(F.col(out) != F.col(col))


def outside_all(rows: DataFrame, col: str, places: DataFrame, root: str) -> DataFrame:
    """``rows`` whose path ``col`` lies beneath no ``path`` of ``places``; an equal path is not beneath.

    ``root`` is the text that stands for the root. Everything lies beneath it,
    so it is asked for once: a join on its name would bring all rows to one task.
    """
    above = places.select(F.col("path").alias("_above"))
    beneath = explode_prefixes(rows.select(col), col, "_above", include_self=False).join(above, "_above", "left_semi").select(col).distinct()
    whole = F.broadcast(above.where(F.col("_above") == root).limit(1))
    root_above = F.when(F.col(col).startswith("/") & (F.col(col) != root), root)
    return rows.join(beneath, col, "left_anti").join(whole, root_above == F.col("_above"), "left_anti")


def split_location(location: Column | str) -> tuple[Column, Column, Column]:
    """Split ``scheme://authority/path`` into (scheme, authority, normalised path).

    A location without '://' has NULL scheme and authority and its whole text
    as the path. The path has repeated '/' collapsed and a trailing '/' dropped
    unless it is '/'.
    """
    loc = _col(location)
    has_scheme = loc.contains("://")
    scheme = F.when(has_scheme, F.lower(F.substring_index(loc, "://", 1)))
    rest = F.when(has_scheme, F.substring(loc, F.instr(loc, "://") + F.lit(3), F.lit(1 << 30)))
    slash = F.instr(rest, "/")
    authority = F.when(has_scheme, F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1)).otherwise(rest))
    raw_path = F.when(
        has_scheme,
        F.when(slash > 0, F.substring(rest, slash, F.lit(1 << 30))).otherwise(F.lit("")),
    ).otherwise(loc)
    return scheme, authority, collapse_slashes(raw_path)


def cluster_path(location: Column | str, root_uri: str = "hdfs://cluster") -> Column:
    """Normalised path of a location that lies on the cluster named by ``root_uri``.

    The location must start with ``root_uri + '/'`` exactly (another scheme,
    cluster or port never matches); repeated '/' collapse and a trailing '/'
    is dropped. Other locations give NULL.
    """
    loc = _col(location)
    root = root_uri.rstrip("/")
    tail = F.substring(loc, F.lit(len(root) + 1), F.lit(1 << 30))
    collapsed = F.regexp_replace(tail, "/{2,}", "/")
    trimmed = F.regexp_replace(collapsed, "/$", "")
    return F.when(loc.startswith(root + "/"), trimmed)


def same_cluster_path(location: Column | str) -> Column:
    """Normalised path of a location whose scheme is 'hdfs' and authority exactly 'cluster'."""
    scheme, authority, path = split_location(location)
    return F.when((scheme == "hdfs") & (authority == "cluster"), path)

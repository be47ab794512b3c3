"""The retention policy: which files are old enough and unprotected enough to clean.

A policy is a frozen value. It validates its options when built, so a bad
option set raises before any plan is made, and turns them into native Spark
predicates. Path options match whole segments: '/user/dev1' covers
'/user/dev1/x' but never '/user/dev10'.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lethe.functions.paths import TRASH_SEGMENT, base_name, has_segment, normalise_path_text, under_any
from lethe.functions.times import known_time, retention_cutoff, text_of, utc

DEFAULT_ROOT_URI = "hdfs://cluster"


class PolicyError(ValueError):
    """Raised for an option set that must not drive a cleanup."""


def split_list(text: str | None) -> list[str]:
    """Split a comma list, trim entries and drop empty ones."""
    if text is None:
        return []
    return [e.strip() for e in text.split(",") if e.strip()]


def _paths(entries: tuple[str, ...], what: str) -> tuple[str, ...]:
    out = []
    for e in entries:
        e = e.strip()
        if not e:
            raise PolicyError(f"empty {what} entry")
        if not e.startswith("/"):
            raise PolicyError(f"{what} entry {e!r} is not an absolute path")
        out.append(normalise_path_text(e))
    return tuple(out)


@dataclass(frozen=True)
class RetentionPolicy:
    """Options of one cleanup run.

    ``as_of`` is the moment the inventory describes (UTC); files last read or
    written strictly before ``as_of - expire_days`` (to the minute) are old.
    """

    as_of: datetime
    expire_days: int
    target_paths: tuple[str, ...] = ()
    avoid_paths: tuple[str, ...] = ()
    avoid_suffixes: tuple[str, ...] = ()
    avoid_prefixes: tuple[str, ...] = ()
    avoid_databases: tuple[str, ...] = ()
    avoid_tables: tuple[str, ...] = ()
    root_uri: str = DEFAULT_ROOT_URI
    protect_trash: bool = field(default=True)

    def __post_init__(self) -> None:
        if isinstance(self.expire_days, bool) or not isinstance(self.expire_days, int):
            raise PolicyError("expire_days must be a whole number of days")
        if self.expire_days <= 0:
            raise PolicyError("expire_days must be positive")
        object.__setattr__(self, "as_of", utc(self.as_of))
        object.__setattr__(self, "target_paths", _paths(tuple(self.target_paths), "target path"))
        object.__setattr__(self, "avoid_paths", _paths(tuple(self.avoid_paths), "avoid path"))
        for name in ("avoid_suffixes", "avoid_prefixes"):
            entries = tuple(getattr(self, name))
            if any(not e for e in entries):
                raise PolicyError(f"empty entry in {name}")
            object.__setattr__(self, name, entries)
        object.__setattr__(self, "avoid_databases", tuple(d.strip().lower() for d in self.avoid_databases))
        object.__setattr__(self, "avoid_tables", tuple(t.strip().lower() for t in self.avoid_tables))
        root = self.root_uri
        if not re.fullmatch(r"hdfs://[^/]+", root or ""):
            raise PolicyError(f"bad root uri {root!r}")

    @property
    def cutoff(self) -> datetime:
        return retention_cutoff(self.as_of, self.expire_days)

    @property
    def cutoff_text(self) -> str:
        return text_of(self.cutoff)

    def with_options(self, **changes) -> RetentionPolicy:
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return RetentionPolicy(**values)

    # Predicates over inventory rows -----------------------------------------------------

    def protected(self, path: Column | str = "path") -> Column:
        """True for paths a protection covers: suffix, base-name prefix, avoid path or trash."""
        p = F.col(path) if isinstance(path, str) else path
        cond = F.lit(False)
        for s in self.avoid_suffixes:
            cond = cond | p.endswith(s)
        name = base_name(p)
        for pre in self.avoid_prefixes:
            cond = cond | name.startswith(pre)
        avoid = under_any(path, self.avoid_paths)
        if avoid is not None:
            cond = cond | avoid
        if self.protect_trash:
            cond = cond | has_segment(p, TRASH_SEGMENT)
        return cond

    def targeted(self, path: Column | str = "path") -> Column:
        """True for paths under a target, or for every path when no target is given."""
        cond = under_any(path, self.target_paths)
        return F.lit(True) if cond is None else cond

    def old_text(self, accesstime: str = "accesstime", modificationtime: str = "modificationtime") -> Column:
        """Both time texts sort before the cutoff text: implied by :meth:`old`, and
        cheap enough for the Parquet scan to use against row-group statistics."""
        cut_text = F.lit(self.cutoff_text)
        return (F.col(accesstime) < cut_text) & (F.col(modificationtime) < cut_text)

    def old(self, accesstime: str = "accesstime", modificationtime: str = "modificationtime") -> Column:
        """Both times known and strictly before the cutoff."""
        cut = F.lit(self.cutoff)
        return (
            self.old_text(accesstime, modificationtime)
            & (known_time(accesstime) < cut)
            & (known_time(modificationtime) < cut)
        )

    def eligible(self) -> Column:
        """A file row the safe rules allow to clean, as a filter condition.

        A plain conjunction, so the scan can take its simple terms (replication,
        text bounds, prefixes and suffixes) as pushed filters. The cheap terms
        come first; times are parsed only for rows that pass them. NULL counts
        as not eligible.
        """
        cut = F.lit(self.cutoff)
        return (
            (F.col("replication") > 0)
            & self.old_text()
            & self.targeted()
            & ~self.protected()
            & (known_time("accesstime") < cut)
            & (known_time("modificationtime") < cut)
        )

    def eligible_flag(self) -> Column:
        """:meth:`eligible` as a never-NULL boolean, for projecting as a column."""
        return F.coalesce(self.eligible(), F.lit(False))


def policy_from_options(
    row: dict,
    as_of: datetime,
    avoid_tables_extra: tuple[str, ...] = (),
) -> RetentionPolicy:
    """Build a policy from one stored option set (raw command-line text).

    Raises :class:`PolicyError` for a set that option validation rejects.
    """
    expire = row.get("expire")
    if expire is None:
        raise PolicyError("expire is missing")
    e = expire.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", e):
        raise PolicyError(f"expire {expire!r} is not an integer")
    root = row.get("hdfsroot") or DEFAULT_ROOT_URI
    return RetentionPolicy(
        as_of=as_of,
        expire_days=int(e),
        target_paths=tuple(split_list(row.get("target_path"))),
        avoid_paths=tuple(split_list(row.get("avoid_path"))),
        avoid_suffixes=tuple(split_list(row.get("avoid_suffix"))),
        avoid_prefixes=tuple(split_list(row.get("avoid_prefix"))),
        avoid_databases=tuple(split_list(row.get("avoid_dbs"))),
        avoid_tables=tuple(split_list(row.get("avoid_tbls"))) + tuple(avoid_tables_extra),
        root_uri=root,
    )

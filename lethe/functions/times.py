"""Time helpers for the inventory's text times and the catalog's epoch seconds.

Inventory times are wall-clock text ``yyyy-MM-dd HH:mm`` with no zone. They
are read as UTC, independent of the session time zone, by appending an
explicit offset before parsing. ``try_to_timestamp`` gives NULL instead of
raising under ANSI mode, and rejects unpadded fields and extra seconds.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DUMP_TIME_FORMAT = "yyyy-MM-dd HH:mm"
# Text form of a dump time, used to keep only exactly padded values.
DUMP_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
# Times before this instant mean "never recorded" (the epoch shifted by a zone).
KNOWN_TIME_FLOOR = datetime(1970, 1, 2, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(dt: datetime) -> datetime:
    """Attach UTC to a naive datetime; convert an aware one to UTC."""
    return dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc)


def text_of(dt: datetime) -> str:
    """Render a datetime in the dump's text form, in UTC."""
    return utc(dt).strftime("%Y-%m-%d %H:%M")


def retention_cutoff(as_of: datetime, expire_days: int) -> datetime:
    """``as_of`` minus ``expire_days`` calendar days, truncated to the minute (UTC).

    A period that reaches back beyond the first known time ends there, so
    that nothing is older, however long it is.
    """
    most = (utc(as_of) - KNOWN_TIME_FLOOR).days + 1
    cut = utc(as_of) - timedelta(days=min(expire_days, most))
    return max(cut, KNOWN_TIME_FLOOR).replace(second=0, microsecond=0)


def parse_dump_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` as wall-clock UTC; NULL when the text doesn't parse."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(DUMP_TIME_FORMAT + " Z"))
    return F.when(t.rlike(DUMP_TIME_REGEX), parsed)


KNOWN_TIME_FLOOR_TEXT = "1970-01-02 00:00"


def known_time(text: Column | str) -> Column:
    """Parsed time, or NULL when it doesn't parse or lies before 1970-01-02 (unknown).

    Well-formed text sorts like the time it names, so the floor is checked on
    the text and the value is parsed only once.
    """
    t = _col(text)
    return F.when(t >= F.lit(KNOWN_TIME_FLOOR_TEXT), parse_dump_time(t))


def is_known_text(text: Column | str) -> Column:
    """True when the text parses to a time on or after 1970-01-02."""
    return known_time(text).isNotNull()


def format_utc(ts: Column | str, fmt: str = DUMP_TIME_FORMAT) -> Column:
    """Render a timestamp as text in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day of a timestamp in UTC."""
    return F.hour(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def epoch_text(seconds: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm`` in UTC, seconds dropped."""
    return format_utc(F.timestamp_seconds(_col(seconds).cast("bigint")))


def day_range(begin: Column | str, end: Column | str) -> Column:
    """Every date from ``begin`` to ``end`` inclusive; empty when the range is reversed.

    ``sequence`` on its own would count down for a reversed range.
    """
    b, e = _col(begin), _col(end)
    return F.when(b <= e, F.sequence(b, e)).otherwise(F.array().cast("array<date>"))


def days_before(day: Column | str, n: int) -> Column:
    """The ``n`` dates before ``day`` (oldest first); empty when ``n`` <= 0."""
    d = _col(day)
    if n <= 0:
        return F.array().cast("array<date>")
    return F.sequence(F.date_sub(d, n), F.date_sub(d, 1))

"""Partition names (``k1=v1/k2=v2``) as ordered key/value pairs and SQL clauses.

Catalogs store partition values percent-escaped. Decoding turns each ``%XX``
into its byte and reads the bytes as UTF-8; ``+`` stays ``+`` (it is not a
space here) and a ``%`` that is not followed by two hex digits stays as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hive's marker for a NULL partition value; kept as a literal value.
DEFAULT_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes as UTF-8, leaving ``+`` and stray ``%`` untouched."""
    t = _col(text)
    protected = F.regexp_replace(t, "%(?![0-9A-Fa-f]{2})", "%25")
    protected = F.regexp_replace(protected, r"\+", "%2B")
    return F.try_url_decode(protected)


def partition_pairs(part_name: Column | str) -> Column:
    """``array<struct<key, value>>`` of decoded pairs, in name order.

    Each '/'-separated segment splits at its first '='; a segment without
    '=' has a NULL value.
    """
    segments = F.split(_col(part_name), "/")

    def pair(seg: Column) -> Column:
        eq = F.instr(seg, "=")
        key = F.when(eq > 0, F.substring(seg, F.lit(1), eq - 1)).otherwise(seg)
        value = F.when(eq > 0, F.substring(seg, eq + 1, F.lit(1 << 30)))
        return F.struct(percent_decode(key).alias("key"), percent_decode(value).alias("value"))

    return F.transform(segments, pair)


def quote_identifier(name: Column | str) -> Column:
    """Backquote an identifier, doubling any backquote inside it."""
    return F.concat(F.lit("`"), F.replace(_col(name), F.lit("`"), F.lit("``")), F.lit("`"))


def quote_string(value: Column | str) -> Column:
    """Single-quote a value, putting a backslash before each backslash and single quote."""
    escaped = F.regexp_replace(_col(value), r"([\\'])", r"\\$1")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def partition_clause(pairs: Column | str) -> Column:
    """Render pairs as ```k1`='v1', `k2`='v2'`` for a PARTITION (...) clause."""
    rendered = F.transform(
        _col(pairs),
        lambda p: F.concat(quote_identifier(p["key"]), F.lit("="), quote_string(F.coalesce(p["value"], F.lit("")))),
    )
    return F.array_join(rendered, ", ")


def qualified_name(dbname: Column | str, tbl_name: Column | str) -> Column:
    """``db.table`` as plain text."""
    return F.concat(_col(dbname), F.lit("."), _col(tbl_name))


def quoted_table(dbname: Column | str, tbl_name: Column | str) -> Column:
    """```db`.`table``` for use in DDL."""
    return F.concat(quote_identifier(dbname), F.lit("."), quote_identifier(tbl_name))

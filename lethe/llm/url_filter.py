"""Allowing or blocking URLs: given rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.tables import free_name, store

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The trees are fitted on at most this many labelled URLs, chosen by hash.
MAX_LABELLED = 20_000
TREES, DEPTH = 10, 4
LEXICAL = ["url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_rate", "section_rate"]


@dataclass(frozen=True)
class Rule:
    """A host and its subdomains, with paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A to Z in lower case) and path of a URL; both are empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of ``text`` and ``verdict`` of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.text)).alias("length"), F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,text:string,verdict:string>")


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _section() -> Column:
    """The first segment of the path."""
    return F.regexp_extract("path", "^/([^/]*)", 1)


def _features(rows: DataFrame) -> DataFrame:
    """Lexical features of ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c))) / size)
    return rows.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": count(F.col("path"), "/[^/]"),
            "labels": count(F.col("host"), r"[^.]+"),
            "digit_ratio": count(url, "[0-9]") / size,
            "entropy": F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
            "parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), "[^&]+"),
            "hyphens": count(F.col("host"), "-"),
            "suffix": _suffix(),
            "section": _section(),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees with the blocked share of each suffix and first path segment; or one verdict for all."""

    trees: Model | None
    suffixes: DataFrame | None
    sections: DataFrame | None
    blocked: float

    def blocked_urls(self, rows: DataFrame) -> DataFrame:
        """Add ``blocked`` (boolean) to rows with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return rows.withColumn("blocked", F.lit(self.blocked > 0.5))
        found = self._vectors(_features(rows))
        return self.trees.transform(found).withColumn("blocked", F.col("prediction") == 1).select(*rows.columns, "blocked")

    def _vectors(self, featured: DataFrame) -> DataFrame:
        rated = featured.join(self.suffixes, "suffix", "left").join(self.sections, "section", "left")
        return VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(rated.fillna(self.blocked, ["suffix_rate", "section_rate"]))


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit on rows of ``url``, ``host``, ``path`` and ``label`` (1.0: blocked).

    Without labels nothing is blocked; with labels of one kind all URLs get it.
    Suffixes and first path segments are rated over all rows; the trees are
    fitted on ``MAX_LABELLED`` distinct URLs at most.
    """
    kinds, mean = labelled.agg(F.count_distinct("label"), F.avg("label")).first()
    if kinds < 2:
        return UrlModel(None, None, None, mean or 0.0)
    parts = labelled.select("label", _suffix().alias("suffix"), _section().alias("section"))
    # Rare values stay near the overall share.
    rate = lambda by: parts.groupBy(by).agg(((F.sum("label") + 5 * mean) / (F.count("*") + 5)).alias(f"{by}_rate"))
    model = UrlModel(None, store(rate("suffix"), "suffixes"), store(rate("section"), "sections"), mean)
    sample = labelled.select("url", "host", "path", "label").distinct().orderBy(F.xxhash64("url"), "url", "label").limit(MAX_LABELLED)
    vectors = model._vectors(_features(store(sample, "labelled-urls")))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, labelCol="label", featuresCol="features").fit(vectors.coalesce(4))
    return UrlModel(trees, model.suffixes, model.sections, mean)


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest rule that fits decides. URLs that fit a rule are the labelled
    examples from which the trees learn to judge the others. A null URL or one
    without ``://`` has an empty host and path and is judged by the trees too.
    Columns named like an added one are replaced.
    """
    row = free_name(pages, "page_url")
    host, path = host_and_path(F.col(row))
    added = pages.withColumn(row, F.col(url)).withColumns({"host": host, "path": path})
    fit = free_name(added, "fitting_rule")
    ruled = added.withColumn(fit, longest_rule(F.col("host"), F.col("path"), rules))
    known = ruled.where(F.col(fit).isNotNull()).select(F.col(row).alias("url"), "host", "path", (F.col(f"{fit}.verdict") == "block").cast("double").alias("label"))
    model = fit_url_model(known)
    whole = F.struct(*[F.col(f"`{c}`") for c in ruled.columns]).alias("_page")
    judged = model.blocked_urls(ruled.select(F.col(row).alias("url"), "host", "path", whole))
    by_trees = F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))
    names = [c for c in added.columns if c not in (row, "rule", "verdict")]
    return judged.select(*[F.col(f"_page.`{c}`") for c in names], F.col(f"_page.{fit}.text").alias("rule"), F.coalesce(F.col(f"_page.{fit}.verdict"), by_trees).alias("verdict"))

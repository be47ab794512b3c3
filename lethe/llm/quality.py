"""Quality rules for documents: plain limits, then robust outliers per language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.outliers import robust_distances
from lethe.llm.tables import free_name, store

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.30
# Squared distance beyond which a document is an outlier. Each feature is scaled so that
# clean text stays within a few units of variance FLOOR, whatever its group.
FLOOR = 0.0025
MAX_DISTANCE = 30.0
FEATURES = ["f_length", "f_symbols", "f_lines", "f_repeats", "f_capitals", "f_marks"]


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the counts of every document's whole text.

    Words are runs of characters other than space and the controls 9 to 13.
    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of eight that occur twice or more;
    ``n_capitals`` and ``n_marks`` (exclamation and question marks). A null or
    empty text has 0 of each.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.regexp_count(content, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(F.filter(F.split(content, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.length(content) - count(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        count(SYMBOL).alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count("[!?]").alias("n_marks"),
        lines.alias("lines"),
        hashes.alias("hashes"),
    )
    none = F.array().cast("array<bigint>")
    runs = F.when(F.size("hashes") < WINDOW, none).otherwise(
        F.transform(F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    )
    rows = rows.withColumns({"runs": runs, "n_words": F.size("hashes").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}).drop("lines", "hashes")
    # Sorting the runs by hash brings equal ones together; only texts with equal runs are sorted.
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    twice = lambda x, i: F.coalesce(F.get("placed", i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get("placed", i + 1)["run"] == x["run"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("placed", twice), lambda x: x["at"]))
    rows = rows.withColumn("starts", starts).drop("placed")
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
    )["n"]
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts").withColumnRenamed("key", key)


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``key``, the counts of :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them repeated. The
    others are compared with documents of their language and source (nulls are
    a group of their own) and rejected when their transformed counts lie too far
    from the group's robust centre. The fewer documents a source has, the more
    its language counts in that, and the fewer a language has, the more the
    whole corpus. Rows that share a key are judged one by one.
    """
    group = F.struct(F.col(language).alias("language"), F.col(source).alias("source"))
    counts = text_statistics(docs.withColumn("_key", F.struct(F.col(key).alias("key"), group.alias("place"))), "_key", text)
    share = lambda name: F.coalesce(F.col(name) / F.greatest("word_chars", F.lit(1)), F.lit(0.0))
    words = F.greatest("n_words", F.lit(1))
    counts = counts.select("_key.key", F.to_json("_key.place").alias("place"), F.to_json(F.struct("_key.place.language")).alias("wide"), *[c for c in counts.columns if c != "_key"])
    counts = store(
        counts.withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words")),
                "f_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(0.1))) / 4,
                "f_symbols": F.sqrt(share("n_symbols")),
                "f_lines": F.sqrt(F.col("n_dup_lines") / words),
                "f_repeats": F.sqrt(F.col("n_repeat_words") / words) / 4,
                "f_capitals": F.sqrt(share("n_capitals")) / 2,
                "f_marks": F.sqrt(share("n_marks")),
            }
        ),
        "statistics",
    )
    good = counts.where("not base_failed").withColumn("corpus", F.lit("all"))
    judged = robust_distances(good, ["corpus", "wide", "place"], FEATURES, FLOOR)
    failed = counts.where("base_failed").withColumns({"corpus": F.lit("all"), "distance": F.lit(None).cast("double")})
    both = judged.unionByName(failed)
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return both.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"), *FEATURES)


def keep_good_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, columns unchanged.

    Of rows that share a key, all stay if any is kept.
    """
    name = free_name(docs, "good_key")
    good = judge_quality(docs, key, text, language, source).where("kept").select(F.col(key).alias(name)).distinct()
    return docs.join(good, docs[key].eqNullSafe(F.col(name)), "left_semi")

"""Ready-to-run corpus jobs over stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import bpe, fill_middle, line_runs, near_duplicates, packing, quality, simhash, syncmers, token_counts, token_files, url_filter, web_archives
from lethe.llm.neighbours import map_with_next
from lethe.llm.tables import new_folder

MAX_TOKENS = 4096
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over the context length.

    Starts a new cache, so that the counts come from these tables alone.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    # Sizes are taken first, so that the join of the counts doesn't carry the texts.
    docs = _table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), "text")
    counted = token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model"), new_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by runs of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, with the rule that decided, if any."""
    return url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and list what reading them gives."""
    target = new_folder(spark, "ids")
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 2, target)
    return token_files.read_token_files(files, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's training sequences by their binary lengths and list those read back, with a checksum of their ids."""
    stored = packing.write_sequences(pack(_table(spark, folder, "documents")), new_folder(spark, "sequences"))
    return stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack(docs: DataFrame) -> DataFrame:
    """Documents as training sequences of at most 4096 ids."""
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), 2, MAX_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, normalise them, and list the records read back."""
    target = new_folder(spark, "archives")
    records = web_archives.plan_records(_table(spark, folder, "pages"))
    index = web_archives.normalise_archives(web_archives.write_archives(records, target), target)
    return web_archives.read_records(index, target).drop("url", "payload")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    count = F.octet_length("ids") / 4
    return encoded.select("doc_id", count.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages of 50 words or more that stand in an earlier one deleted."""
    return line_runs.drop_repeated_lines(_table(spark, folder, "documents"))


def _compare_edit(text: str, following: str) -> tuple:
    changed = len(text) // 4
    edited = text[: len(text) - changed] + following[:changed]
    own, other, after = map(syncmers.fingerprint, (text, edited, following))
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, own, other, syncmers.likeness(own, other), syncmers.likeness(own, after)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next document."""
    columns = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_with_next(_table(spark, folder, "documents"), _compare_edit, columns)


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged for fill-in-the-middle training, and digests of the result and of the text restored from it."""
    found = fill_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_middle.restored_text("output", "form")
    return found.withColumns({"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored, 256)}).drop("output")


def simhash_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))

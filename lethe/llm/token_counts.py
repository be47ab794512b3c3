"""Token counts of whole texts, kept in a cache that later runs reuse.

Each text is known by the digest of its content, each tokenizer by the digest
of its file. Counts already stored are joined; only distinct texts without one
are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.encode import library_encoder, text_batches
from lethe.llm.tables import free_name
from lethe.session import ship_package

CACHE_SCHEMA = "text_digest string, n_tokens long"


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def tokenizer_version(tokenizer_file: str) -> str:
    """The kind of tokenizer and the digest of its file."""
    with open(tokenizer_file, "rb") as file:
        return f"{os.path.splitext(tokenizer_file)[1][1:]}-{hashlib.file_digest(file, 'sha256').hexdigest()[:32]}"


def _counter(tokenizer_file: str):
    if tokenizer_file.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        return lambda texts: [len(ids) for ids in model.encode(texts.to_pylist(), num_threads=1)]
    encoder = library_encoder(tokenizer_file)
    return lambda texts: [len(ids) for ids in encoder.encode(texts)]


def _count_misses(misses: DataFrame, tokenizer_file: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counter(tokenizer_file)
        for batch in batches:
            for at, texts in text_batches(batch.column(1), 4 << 20):
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(np.array(counts(texts), np.int64))], names=["text_digest", "n_tokens"])

    return misses.mapInArrow(count, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``: how many tokens the text has, without begin, end or other added tokens.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, readable on every node. ``cache`` is a
    shared folder, made if missing; each tokenizer version has its own
    sub-folder there. A null text counts as empty and has 0 tokens; repeated
    texts are encoded once. A stopped run leaves counts that the next one uses.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = f"{cache.rstrip('/')}/{tokenizer_version(tokenizer_file)}"
    digest, count = free_name(docs, "text_digest"), free_name(docs, "cached_tokens")
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.sha2(content, 256).alias("text_digest"), content.alias("content")).dropDuplicates(["text_digest"])
    if _exists(spark, folder):
        texts = texts.join(spark.read.schema(CACHE_SCHEMA).parquet(folder), "text_digest", "left_anti")
    _count_misses(texts, tokenizer_file).write.mode("append").parquet(folder)
    # Runs side by side may store a text twice, with the same count.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(folder).groupBy(F.col("text_digest").alias(digest)).agg(F.max("n_tokens").alias(count))
    joined = docs.withColumn(digest, F.sha2(content, 256)).join(counts, digest, "left")
    return joined.withColumn(name, F.col(count)).drop(digest, *([count] if count != name else []))

"""Encoding and decoding whole texts with a byte-level vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.encode import text_batches
from lethe.llm.pair_merges import pair_merger
from lethe.session import ship_package


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text made from them again.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library. The
    string of an added token in a text becomes that token. A null or empty
    text has no ids and decodes to an empty text; rows are never merged, so
    repeated or null keys come out as they went in.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, encoder = pair_merger(vocabulary)
        for batch in batches:
            for at, texts in text_batches(batch.column(1)):
                keys, encoded = batch.column(0).slice(at, len(texts)), encoder.encode(texts)
                for i in range(0, len(encoded), 1000):
                    some = encoded[i : i + 1000]
                    yield pa.record_batch([keys.slice(i, 1000), pa.array([x.astype("<u4").tobytes() for x in some], pa.binary()), pa.array([merger.decode(x) for x in some], pa.string())], names=["key", "ids", "decoded"])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string"
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)

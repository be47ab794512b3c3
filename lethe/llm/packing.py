"""Packing by binary lengths: no training sequence crosses two documents.

A document of n tokens is cut into pieces whose lengths are the powers of two
that sum to n, none longer than the context. Each piece is a sequence of its
own, and batches are drawn from sequences of one length, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.encode import library_encoder, text_batches
from lethe.session import ship_package


def binary_lengths(n: int, longest: int) -> list[int]:
    """Lengths that sum to n: as many of ``longest`` as fit, then smaller powers of two, falling."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, context: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document into sequences of binary length; one row per sequence.

    Returns ``key``, ``start`` (ids of the document before this piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id`` (unique) and ``offset``
    (always 0: a sequence holds one piece). A null text is empty and gives
    one sequence holding the end id. ``context`` must be a power of two.
    Rows are packed one by one, so repeated or null keys are packed as they come.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("context must be a power of two")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        for batch in batches:
            for at, texts in text_batches(batch.column(1), 8 << 20):
                row, start, length, ids, tokens = [], [], [], [], []
                for i, found in enumerate(encoder.encode(texts), at):
                    data = np.append(found, end_id).astype("<u4")
                    done = 0
                    for n in binary_lengths(len(data), context):
                        row.append(i)
                        start.append(done)
                        length.append(n)
                        ids.append(data[done : done + n].tobytes())
                        tokens.append(len(data))
                        done += n
                longs = [pa.array(x, pa.int64()) for x in (start, length, tokens)]
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), longs[0], longs[1], pa.array(ids, pa.binary()), longs[2]], names=["key", "start", "length", "ids", "doc_tokens"])

    packed = rows.mapInArrow(pack, schema).withColumnRenamed("key", key)
    return packed.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_sequences(packed: DataFrame, folder: str) -> DataFrame:
    """Store packed sequences with one sub-folder per length, and return them as read back from there.

    A batch of equal lengths is read by a filter on ``length``, which opens that sub-folder alone.
    """
    packed.write.partitionBy("length").parquet(folder)
    return packed.sparkSession.read.schema(packed.schema).parquet(folder).select(*packed.columns)

"""Web archives: write pages as WARC files, give every record its own gzip member, read records back.

Archives often arrive as one long gzip stream, which can only be read from the
start. The normaliser inflates such a stream once, writes each record as a
member of its own, and writes an index of where the records are beside it.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.files import new_file, open_store
from lethe.llm.tables import store
from lethe.session import ship_package

MIN_SHARED = 1000
CHUNK = 1 << 20
GZIP = zlib.MAX_WBITS | 16
ARCHIVE_BYTES = 256 << 20
INDEX = "path string, position long, length long"


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of the record that each page becomes.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest key keeps its payload; the others refer to it. A null payload is
    empty. A null key never stands for other pages.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = F.octet_length("payload") >= MIN_SHARED
    kept = rows.where(long).groupBy("digest").agg(F.max("id").alias("kept"))
    found = rows.join(kept, "digest", "left")
    return found.withColumn("refers_to", F.when(long & (F.coalesce(F.col("id") != F.col("kept"), F.col("kept").isNotNull())), F.col("kept"))).drop("kept")


def _head(id_: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if id_ is None else id_}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: text/html",
        f"Content-Length: {size if refers_to is None else 0}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {url}".replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Payload-Length: {size}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records as archives that are each one gzip stream; returns their ``path``."""
    ship_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = pack = None
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    filesystem, path = new_file(folder, ".warc.gz")
                    out, pack, size = filesystem.open_output_stream(path, compression=None), zlib.compressobj(1, wbits=GZIP), 0
                head = _head(row["id"], row["url"], row["digest"], len(row["payload"]), row["refers_to"])
                body = b"" if row["refers_to"] is not None else row["payload"]
                out.write(pack.compress(head + body + b"\r\n\r\n"))
                size += len(head) + len(body)
                if size >= ARCHIVE_BYTES:
                    out.write(pack.flush())
                    out.close()
                    yield pa.record_batch([pa.array([path])], names=["path"])
                    out = None
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.record_batch([pa.array([path])], names=["path"])

    return store(records.select("id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string"), "archives")


def _inflate(file) -> Iterator[bytes]:
    """The content of a gzip file, however many members it has, in pieces of bounded size."""
    stream = zlib.decompressobj(GZIP)
    while data := file.read(CHUNK):
        while data:
            yield stream.decompress(data, CHUNK)
            data = stream.unconsumed_tail
            if stream.eof:
                data = stream.unused_data
                stream = zlib.decompressobj(GZIP)


def split_members(file, out) -> Iterator[tuple[int, int]]:
    """Copy the records of ``file`` to ``out``, each as one gzip member; yields position and length of each."""
    pieces, held, position = _inflate(file), bytearray(), 0

    def more() -> None:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("the archive ends within a record")
        held.extend(piece)

    while True:
        while not held:
            piece = next(pieces, None)
            if piece is None:
                return
            held.extend(piece)
        seen = 0
        while (end := held.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(held) - 3)
            more()
        fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        left, pack, length = end + 8 + int(fields["Content-Length"]), zlib.compressobj(6, wbits=GZIP), 0
        while left:
            if not held:
                more()
            length += out.write(data) if (data := pack.compress(held[:left])) else 0
            used = min(left, len(held))
            left -= used
            del held[:used]
        length += out.write(pack.flush())
        yield position, length
        position += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``path`` with one gzip member per record.

    Returns ``path`` (of the new file), ``position`` and ``length`` of every
    record. The same index lies beside each file, as lines of JSON, under the
    file's name with ``.index`` added. Records are streamed, whatever their size.
    """
    spark = archives.sparkSession
    ship_package(spark)
    spread = archives.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                filesystem, path = new_file(folder, ".warc.gz")
                store_in, _ = open_store(folder)
                with (
                    store_in.open_input_file(source) as file,
                    filesystem.open_output_stream(path, compression=None) as out,
                    filesystem.open_output_stream(f"{path}.index", compression=None) as index,
                ):
                    found = []
                    for position, length in split_members(file, out):
                        index.write((json.dumps({"position": position, "length": length}) + "\n").encode())
                        found.append((position, length))
                        if len(found) == 10_000:
                            yield _places(path, found)
                            found = []
                if found:
                    yield _places(path, found)

    return store(spread.mapInArrow(rewrite, INDEX), "archive-index")


def _places(path: str, found: list[tuple[int, int]]) -> pa.RecordBatch:
    positions, lengths = zip(*found, strict=True)
    return pa.record_batch([pa.array([path] * len(found)), pa.array(positions, pa.int64()), pa.array(lengths, pa.int64())], names=["path", "position", "length"])


def read_records(index: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """``key``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` of indexed records.

    Each record is read by its place alone. The digest of a response is
    computed from its payload and must equal the stored one; a revisit has no
    payload of its own and gives what its header says of the full one.
    """

    def number(field: str | None) -> int | None:
        digits = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_store(folder)
        file = opened = None
        for batch in batches:
            rows, size = [], 0
            for path, position, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != opened:
                    if file is not None:
                        file.close()
                    file, opened = filesystem.open_input_file(path), path
                file.seek(position)
                head, _, rest = zlib.decompress(file.read(length), GZIP).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                payload, kind = rest[:-4], fields["WARC-Type"]
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record in {path} at {position}")
                n = len(payload) if kind == "response" else int(fields["X-Payload-Length"])
                rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), n, digest, kind, number(fields.get("WARC-Refers-To")), payload))
                size += len(payload)
                if size > 16 << 20:
                    yield _records(rows)
                    rows, size = [], 0
            if rows:
                yield _records(rows)
        if file is not None:
            file.close()

    return index.select("path", "position", "length").mapInArrow(read, "key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary").withColumnRenamed("key", key)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

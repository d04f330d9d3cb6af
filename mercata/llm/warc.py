"""Web archives (WARC, one gzip member per record) as DataFrames.

Reading is splittable although gzip is not: a task takes a byte range, looks for
gzip's magic bytes, and accepts a candidate only if it decodes to a record's
header. It owns the records that start in its range and reads past the end to
finish the last one, so every record is read once, whatever the split size.

Writing makes one archive per partition. Each is written beside its final name
and then put in place, so a task that runs again replaces its own archive.

Defined cases: null payloads are written as empty ones; repeated rows
are written as records of their own; members that are no
WARC record, or are cut off, are passed over; a folder without archives gives an
empty table.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import path_exists

MAGIC = b"\x1f\x8b\x08"
STEP = 1 << 16

RECORD = "record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes bigint, refers_to string, payload binary"


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to (record_id, payload, ...) rows.

    Of equal payloads of at least ``least_bytes``, the smallest ``record_id``
    stands for all; the others refer to it. Without one, ``refers_to`` is null.
    """
    hashed = records.withColumn("payload_digest", F.sha2(F.coalesce("payload", F.lit(b"")), 256))
    long = hashed.filter(F.length("payload") >= least_bytes)
    shared = long.groupBy("payload_digest").agg(F.min("record_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    joined = hashed.join(shared, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("record_id") != F.col("_first"), F.col("_first"))).drop("_first", "_n")


def encode_record(row: dict, level: int) -> bytes:
    """A gzip member with one response, or a revisit that leaves out the payload."""
    payload = row["payload"] or b""
    clean = lambda text: re.sub(r"[\r\n]+", " ", str(text))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if row["refers_to"] is not None else http + payload
    fields = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"],
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Refers-To": None if row["refers_to"] is None else f"<urn:record:{row['refers_to']}>",
        "WARC-Profile": None if row["refers_to"] is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {clean(v)}\r\n" for k, v in fields.items() if v is not None)
    packed = zlib.compressobj(level, wbits=31)
    return packed.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n") + packed.compress(body + b"\r\n\r\n") + packed.flush()


def write_warc(records: DataFrame, folder: str, level: int = 4) -> None:
    """Write (record_id, uri, date, payload, payload_digest, refers_to) rows as archives below ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        draft, n = f"{path}/.{name}-{uuid.uuid4().hex}", 0
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    out.write(encode_record(batch.slice(k, 1).to_pylist()[0], level))
                n += batch.num_rows
        store.move(draft, f"{path}/{name}")
        yield pa.record_batch([pa.array([name]), pa.array([n])], names=["name", "records"])

    columns = records.select("record_id", "uri", "date", "payload", "payload_digest", "refers_to")
    columns.mapInArrow(write, "name string, records bigint").write.format("noop").mode("overwrite").save()


def decode_record(data: bytes) -> dict | None:
    """The fields of one decoded member, or None if it is no WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    name = lambda key: re.sub(r"^<(urn:record:)?|>$", "", fields[key]) if key in fields else None
    payload = rest[: int(fields.get("content-length", 0))]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size = int(told[1]) if told else len(payload)
    return {
        "record_id": name("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": size,
        "refers_to": name("warc-refers-to"),
        "payload": payload,
    }


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in the byte range."""
    data = file.read_at(end - start + len(MAGIC) - 1, start)
    at = data.find(MAGIC)
    while at >= 0:
        decoder, out, upto = zlib.decompressobj(31), bytearray(), at
        try:
            while not decoder.eof:
                piece = data[upto : upto + STEP] if upto < len(data) else file.read_at(STEP, start + upto)
                if not piece:
                    raise zlib.error("cut off")
                out += decoder.decompress(piece)
                upto += len(piece)
                if out[:5] != b"WARC/"[: len(out)]:
                    raise zlib.error("no record")
            upto -= len(decoder.unused_data)
            yield bytes(out)
        except zlib.error:
            upto = at + 1
        at = data.find(MAGIC, upto)


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 16 << 20, most_tasks: int = 20_000) -> DataFrame:
    """All records of the ``*.warc.gz`` archives below ``folder``; none if the folder does not exist.

    Archives are read in ranges of ``split_bytes``. A task reads one range, or several in turn where that would make more than ``most_tasks``.

    ``payload_bytes`` and ``payload_digest`` are what the record declares; a
    revisit declares those of the record it refers to and has no payload itself.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], RECORD)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes))
    splits = files.select("path", "length", F.explode(starts.cast("array<bigint>")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(k, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for k, t in (f.split() for f in RECORD.split(", "))])
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for data in members(file, split["start"], min(split["start"] + split_bytes, split["length"])):
                        if row := decode_record(data):
                            rows.append(row)
                            held += len(data)
                        if held > split_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(min(max(1, splits.count()), most_tasks)).mapInArrow(read, RECORD)

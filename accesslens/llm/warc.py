"""Web pages written as WARC archives, and read back.

Records are range-sorted between bounds that follow from the table alone, so the
same table always gives the same files.  Each writer fills files up to a compressed size under temporary names and gives
them their final names when they are complete.  A manifest, written by Spark
once all tasks have succeeded, lists the files that count; readers start from
it, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

FILE_BYTES = 64 << 20
#: A writer gets about this much payload, and more where that would take too many writers.
WRITER_BYTES = 16 << 20
MOST_WRITERS = 10_000
#: Places sampled to find where a writer's range ends.
SAMPLES = 20
#: Crawl time is not among a page's columns, and the clock would change reruns.
DATE = "1970-01-01T00:00:00Z"
RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_PLACES = "array<struct<last: boolean, id: bigint, digest: string>>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as any executor reaches it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record_id(page_id: int | None, digest: str, repeat: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{repeat}').urn}>"


def _digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _record(page: dict, repeat: int) -> bytes:
    """One record: a response with its payload, or a revisit of the page that has it."""
    sha1 = b32encode(bytes.fromhex(page["digest"])).decode()
    is_revisit = page["first_id"] != page["page_id"] or repeat > 0
    length = page["payload_bytes"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    if not is_revisit:
        block += page["payload"]
    head = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], sha1, repeat),
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(page["first_id"], sha1, 0)}
        head["WARC-Refers-To-Page-ID"] = page["first_id"]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _Shard:
    """The files of one writer: each grows under a temporary name until it is full."""

    def __init__(self, path: str, number: int, file_bytes: int):
        self.store, self.folder = _storage(path)
        self.number, self.file_bytes, self.rolled, self.out = number, file_bytes, 0, None

    def write(self, record: bytes) -> Iterator[dict]:
        if self.out is None:
            self.temporary = f"{self.folder}/_{self.number:05d}-{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member without a time stamp
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.size, self.records = self.size + len(data), self.records + 1
        if self.size >= self.file_bytes:
            yield self.close()

    def close(self) -> dict:
        self.out.close()
        name = f"{self.number:05d}-{self.rolled:05d}.warc.gz"
        self.store.move(self.temporary, f"{self.folder}/{name}")
        self.out, self.rolled = None, self.rolled + 1
        return {"file": name, "records": self.records, "bytes": self.size}

    def abandon(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.delete_file(self.temporary)


def _writers(rows: DataFrame) -> tuple[int, Column]:
    """How many writers the rows need, and the number of each row's writer, in order of page and digest.

    The ranges are bounded by rows that a hash chooses, so they are the same for
    every write of a table, whatever its partitions.
    """
    size = rows.agg(F.count("*").alias("n"), F.sum("payload_bytes").alias("bytes")).first()
    writers = min(MOST_WRITERS, (size.bytes or 0) // WRITER_BYTES + 1)
    place = F.struct(
        F.col("page_id").isNull().alias("last"), F.coalesce("page_id", F.lit(0)).alias("id"), F.col("digest").alias("digest")
    )
    chosen = F.pmod(F.xxhash64("page_id", "digest"), F.lit(max(1, size.n // (SAMPLES * writers)))) == 0
    sample = sorted(tuple(r.place) for r in rows.where(chosen).select(place.alias("place")).distinct().collect())
    ends = [sample[len(sample) * k // writers] for k in range(1, writers)] if sample else []
    bounds = F.from_json(F.lit(json.dumps([dict(zip(("last", "id", "digest"), e)) for e in ends])), _PLACES)
    # A binary search: the steps halve, and each is taken if the bound there is not above the row.
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(writers.bit_length()))))
    return writers, F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= place, at + step).otherwise(at)
    )


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``path``, a new folder.

    The payload is the html in UTF-8, null being empty.  Of equal payloads of
    ``least_bytes`` or more, the row with the smallest page_id is a response
    and the others revisit it; a row that repeats page_id and payload revisits
    the first.  A null page_id comes after all others.  Other columns are
    ignored, and an empty table gives an empty manifest.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    writers, writer = _writers(rows)
    # Rows without payload mark the revisits.  They sort before the pages that they
    # mark, so whole pages are shuffled once and never joined.
    ids = rows.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    marks = ids.join(first.drop("n"), "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
    rows = rows.unionByName(marks, allowMissingColumns=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, marked, last, repeat = _Shard(path, TaskContext.get().partitionId(), file_bytes), {}, None, 0
        try:
            for page in (page for batch in batches for page in batch.to_pylist()):
                key = (page["page_id"], page["digest"])
                if page["payload"] is None:
                    marked = {key: page["first_id"]}
                    continue
                page["first_id"] = marked.get(key, page["page_id"])
                repeat = repeat + 1 if key == last and page["payload_bytes"] >= least_bytes else 0
                last = key
                for done in shard.write(_record(page, repeat)):
                    yield pa.RecordBatch.from_pylist([done])
            if shard.out is not None:
                yield pa.RecordBatch.from_pylist([shard.close()])
        finally:
            shard.abandon()

    store, folder = _storage(path)
    store.create_dir(folder, recursive=True)
    (
        rows.repartitionById(writers, writer)
        .sortWithinPartitions(F.asc_nulls_last("page_id"), "digest", F.asc_nulls_first("payload_bytes"), "url")
        .mapInArrow(write, "file string, records long, bytes long")
        .write.json(f"{path}/manifest")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the files that the manifest lists.

    ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``refers_to`` (the page that a revisit
    points to) and ``payload`` (null for revisits).  A payload that does not
    match its digest fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _storage(path)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with gzip.GzipFile(fileobj=store.open_input_file(f"{folder}/{name}")) as file:
                    rows, size = [], 0
                    for row in _records(file):
                        rows.append(row)
                        size += row["payload_bytes"] + 1000
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    manifest = spark.read.schema("file string, records long, bytes long").json(f"{path}/manifest")
    files = manifest.count()
    tasks = min(files, max(int(spark.conf.get("spark.sql.shuffle.partitions")), files // 16))
    # A given number of tasks keeps Spark from joining these few short rows into one task.
    return manifest.repartition(max(tasks, 1)).mapInArrow(read, from_arrow_schema(RECORDS))


def _head(file) -> dict[str, str]:
    lines = iter(lambda: file.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines if b": " in line)


def _records(file) -> Iterator[dict]:
    while file.readline():  # the version line
        head = _head(file)
        block = file.read(int(head["Content-Length"]))
        file.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest, response = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
        if response and (len(payload) != length or _digest(payload) != digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        page, refers_to = head.get("WARC-Page-ID"), head.get("WARC-Refers-To-Page-ID")
        yield {
            "page_id": page and int(page),
            "url": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"],
            "payload_bytes": length,
            "payload_digest": digest,
            "refers_to": refers_to and int(refers_to),
            "payload": payload if response else None,
        }

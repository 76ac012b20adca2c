"""WARC archives written from and read into a table of payload chunks.

Between a table of pages, whose rows hold whole payloads, and the archives a payload is a
run of rows ``(record_id, chunk_no, data)`` of at most ``CHUNK_BYTES`` each.  The writer
streams chunks into gzip members, one per record; the reader streams them out
again, each row carrying the SHA-256 and length of the payload up to and including
that chunk, so the last row of a record holds the digest of the whole.

Repeated payloads are stored once: of records with equal payloads of at least
``LEAST_SHARED`` bytes the one with the smallest identifier is a response and the
others are revisit records that refer to it.

Each task writes files under names of its own and reports them in a manifest
table, which Spark commits; files of lost or repeated tasks are in no manifest and
are never read.  Defined cases: a null payload is empty; a null URL leaves its
header out; a null identifier comes back as null; rows that repeat an identifier are each written; an empty table gives
an empty manifest.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fresh_folder, stored

CHUNK_BYTES = 1 << 20
LEAST_SHARED = 100

# A task starts a new archive once one has grown to this size.
ARCHIVE_BYTES = 1 << 30

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("record_id string, record_type string, refers_to string, uri string, chunk_no int, "
          "data binary, payload_bytes long, payload_digest string, last boolean")


def with_roles(records: DataFrame) -> DataFrame:
    """Adds digest, size, record_type and refers_to to rows of (id, uri, payload)."""
    rows = records.withColumns({"payload_digest": F.sha2("payload", 256),
                                "payload_bytes": F.octet_length("payload").cast("long")})
    shared = (rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return rows.join(shared, "payload_digest", "left").withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("first"))}).drop("first")


def chunked(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of rows from ``with_roles``; a record's chunks follow each other in order.

    Every row also tells the whole payload's size and digest, which the record's
    header states before the first byte.
    """
    last = F.expr(f"cast(greatest(payload_bytes - 1, 0) div {chunk_bytes} as int)")
    revisit = F.col("record_type") == "revisit"
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    # numbers first: each row then cuts its own chunk out of the payload
    numbered = records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.when(revisit, F.lit(0)).otherwise(last))))
    return numbered.select(
        F.coalesce(urn("id"), F.lit("urn:page:")).alias("record_id"), "record_type",
        urn("refers_to").alias("refers_to"), F.col("uri").cast("string").alias("uri"), "payload_bytes",
        "payload_digest", last.alias("last_chunk"), "chunk_no", F.when(revisit, F.lit(b"")).otherwise(
            F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))).alias("data"))


def header(row: dict, date: str) -> bytes:
    """Everything of a record that stands before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    lines = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date)]
    if row["uri"]:
        lines.append(("WARC-Target-URI", quote(row["uri"], safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        lines += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{row['refers_to']}>")]
    lines += [("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(http) + (0 if revisit else row["payload_bytes"]))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the chunk table to gzipped WARC files under ``folder``; returns the stored manifest.

    The manifest has one row per file: archive, records.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, member, archive, records = None, None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                            done.append((archive, records))
                        archive, records = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{base}/{archive}", compression=None)
                    records += 1
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(header(row, date)))
                out.write(member.compress(row["data"]))
                if row["record_type"] == "revisit" or row["chunk_no"] == row["last_chunk"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            done.append((archive, records))
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{folder}/{a}" for a, _ in done], pa.string()),
                                          "records": pa.array([n for _, n in done], pa.int64())})

    return stored(chunks.mapInArrow(run, "archive string, records long"), "warc-manifest")


def stated_digest(warc: dict[str, str]):
    """The hash that a record states for its payload, and how it is written; None if there is none we know."""
    name, _, value = warc.get("warc-payload-digest", "").partition(":")
    if name.lower() == "sha256":
        return hashlib.sha256(), value.lower(), lambda h: h.hexdigest()
    if name.lower() == "sha1":  # the usual form, in base 32
        return hashlib.sha1(), value.upper(), lambda h: base64.b32encode(h.digest()).decode()
    return None


def records_of(archive: str, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of one archive; fails if a payload differs from its stated digest.

    Archives of any origin will do: records that hold no page (of the archive itself, of
    requests, of metadata) are passed over.
    """
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:

        def fields() -> tuple[dict[str, str], int]:
            """Names and values up to an empty line, and how many bytes they took."""
            found, size = {}, 0
            while line := stream.readline():
                size += len(line)
                if not line.strip():
                    break
                name, _, value = line.decode("utf-8", "replace").partition(":")
                found[name.lower()] = value.strip()
            return found, size

        while line := stream.readline():
            if not line.strip():
                continue
            warc, _ = fields()
            size, http = int(warc["content-length"]), {}
            if warc["warc-type"] not in ("response", "resource", "revisit"):
                while size > 0 and (data := stream.read(min(chunk_bytes, size))):
                    size -= len(data)
                continue
            if warc.get("content-type", "").startswith("application/http") and size:
                status = len(stream.readline())
                http, taken = fields()
                size -= status + taken
            row = {"record_id": warc["warc-record-id"].strip("<>"), "record_type": warc["warc-type"],
                   "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
                   "uri": warc.get("warc-target-uri")}
            if row["record_type"] == "revisit":
                yield row | {"chunk_no": 0, "data": b"", "payload_bytes": int(http.get("content-length", 0)),
                             "payload_digest": warc.get("warc-payload-digest", "").partition(":")[2], "last": True}
                continue
            digest, seen, number, stated = hashlib.sha256(), 0, 0, stated_digest(warc)
            while True:
                data = stream.read(min(chunk_bytes, size - seen))
                digest.update(data)
                if stated:
                    stated[0].update(data)
                seen += len(data)
                if seen == size and stated and stated[2](stated[0]) != stated[1] or not data and seen < size:
                    raise ValueError(f"{archive}: the payload of {row['record_id']} is damaged")
                yield row | {"chunk_no": number, "data": data, "payload_bytes": seen,
                             "payload_digest": digest.hexdigest(), "last": seen == size}
                number += 1
                if seen == size:
                    break


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives in a manifest, one task per archive.

    ``payload_bytes`` and ``payload_digest`` run up to and including each chunk; for
    revisits, which have no payload of their own, they are those of the original.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("uri", pa.string()), ("chunk_no", pa.int32()), ("data", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])
        for archive in (a.as_py() for batch in batches for a in batch.column(0)):
            rows, held = [], 0
            for row in records_of(archive, chunk_bytes):
                rows.append(row)
                held += len(row["data"])
                if held >= 4 * chunk_bytes or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    archives = manifest.select("archive")
    return archives.repartition(max(1, archives.count())).mapInArrow(run, CHUNKS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return one row per page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = with_roles(pages.select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")))
    manifest = write_archives(chunked(records), fresh_folder(spark, "warc"))
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return read_archives(manifest).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))

"""Token-id files of independent zstandard frames with a seek table.

A file is a row of frames, each compressed on its own and holding the 32-bit ids
of whole documents, followed by a skippable frame with the size and checksum of
every frame (the layout of the zstandard seekable format).  Any zstandard tool can
decompress the file; ``read_documents`` decompresses only the frames that hold the
documents asked for.

Files cover ascending, disjoint ranges of identifiers.  An index table tells where
each document lies; as Spark commits it, files of lost or repeated tasks are never
read.  Defined cases: a null or empty text has only the end id; rows that repeat an
identifier are written one after the other; an empty table gives an empty index.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, fresh_folder, stored
from .tokens import ROWS_AT_ONCE, encoder

# A frame is closed once it holds this many bytes of ids.
FRAME_BYTES = 1 << 20

# Numbers fixed by the seekable format: the skippable frame's and the table's mark,
# and the flag that every entry has a checksum.
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The trailing frame, from (compressed size, size, checksum) of each frame."""
    body = b"".join(struct.pack("<III", *f) for f in frames) + struct.pack("<IBI", len(frames), CHECKSUMS, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int, int]]:
    """(place, compressed size, size, checksum) of each frame."""
    size = file.size()
    file.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 12 * count)
    table, place = [], 0
    for frame in struct.iter_unpack("<III", file.read(12 * count)):
        table.append((place, *frame))
        place += frame[0]
    return table


def write_documents(rows: DataFrame, folder: str, end_id: int, key: str = "doc_id", text: str = "text",
                    vocabulary: str | None = None) -> DataFrame:
    """Encode all documents and write them in ascending order of ``key``.

    Returns the stored index: id, file, frame, at (byte in the frame), n_tokens and
    before (ids of earlier documents in the file).
    """
    ordered = (rows.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    kind = ordered.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        words, compressor = encoder(vocabulary), zstandard.ZstdCompressor(level=3)
        name, out, frame, frames, before = f"{uuid.uuid4().hex}.ids.zst", None, bytearray(), [], 0

        def close_frame() -> None:
            packed = compressor.compress(bytes(frame))
            out.write(packed)
            frames.append((len(packed), len(frame), checksum(bytes(frame))))
            frame.clear()

        for batch in batches:
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}", compression=None)
            index = []
            for ids in (i for part in range(0, batch.num_rows, ROWS_AT_ONCE)
                        for i in words.encode_column(batch.column("text").slice(part, ROWS_AT_ONCE), end_id).to_pylist()):
                index.append((len(frames), len(frame), len(ids) // 4, before))
                before += len(ids) // 4
                frame += ids
                if len(frame) >= FRAME_BYTES:
                    close_frame()
            columns = [pa.array(c, pa.int64()) for c in zip(*index)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f"{folder}/{name}"] * len(index), pa.string()), *columns],
                ["id", "file", "frame", "at", "n_tokens", "before"])
        if out:
            if frame:
                close_frame()
            out.write(seek_table(frames))
            out.close()

    return stored(ordered.mapInArrow(
        run, f"id {kind}, file string, frame long, at long, n_tokens long, before long"), "token-index")


def read_documents(index: DataFrame) -> DataFrame:
    """The ids of the documents in ``index`` (any rows of a written index), as column ``ids``.

    Each frame is decompressed once and checked against its checksum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, opened, table, held, frame = None, None, [], None, b""
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = []
                for name, number, at, n in zip(*(part.column(c).to_pylist() for c in ("file", "frame", "at", "n_tokens"))):
                    if name != opened:
                        store, path = fs.FileSystem.from_uri(name)
                        file, opened, held = store.open_input_file(path), name, None
                        table = read_seek_table(file)
                    if number != held:
                        place, packed, size, stated = table[number]
                        file.seek(place)
                        frame, held = zstandard.ZstdDecompressor().decompress(file.read(packed), size), number
                        if checksum(frame) != stated:
                            raise ValueError(f"{name}: frame {number} is damaged")
                    ids.append(frame[at: at + 4 * n])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 [*part.schema.names, "ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(partitions, "file", F.expr("frame div 16")).sortWithinPartitions("file", "frame", "at")
            .mapInArrow(run, f"{fields}, ids binary"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and describe each document's ids."""
    index = write_documents(documents(spark, data_dir), fresh_folder(spark, "tokens"), end_id=1)
    # one row per file: ids in all files with smaller identifiers
    earlier = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.min("id").alias("least"), F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return read_documents(index).join(files, "file").select(
        F.col("id").alias("doc_id"), (F.col("offset") + F.col("before")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

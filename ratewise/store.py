"""Materialised intermediate tables.

Long jobs (cleaning, hold-outs, model fits) write their results once as Parquet
under the shared work folder and later jobs read them back.  This cuts the
lineage, so a lost executor recomputes at most one stage instead of the whole
chain, and it lets many reports share one prepared table.

A table's folder name is a digest of everything that determines its content:
the input files (path, size and modification time), the parameters and a
version string of the code that builds it.  A folder appears whole, once written,
and is reused when its ``_SUCCESS`` marker exists; nothing is deleted.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from pathlib import Path
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .session import work_root


def _source_digest() -> str:
    """Digest of the package's source: any code change gives new table folders."""
    root = Path(__file__).resolve().parent
    h = hashlib.sha256()
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


CODE_VERSION = _source_digest()

_LOCK = threading.Lock()

# Files that a task may hold open while it writes a table of several folders.
MOST_FILES = 8
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_MIXED_BUCKETS = "spark.sql.sources.bucketing.autoBucketedScan.enabled"

# Titles repeat, but those of a large catalogue outgrow Parquet's usual dictionary of 1 MB, and
# then every row would hold its title in full.  Version 2 stores times and ids as differences.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(32 << 20), "parquet.writer.version": "v2"}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def input_fingerprint(spark: SparkSession, path: str) -> list:
    """Size and modification time of a file; of a folder, its files' number, total size and newest time."""
    try:
        fs, p = _hadoop_path(spark, path)
        if not fs.exists(p):
            return [path, None]
        status, name = fs.getFileStatus(p), str(fs.makeQualified(p).toString())
        if status.isFile():
            return [name, int(status.getLen()), int(status.getModificationTime())]
        # only the listing is read, not the files
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return [name, *map(str, files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())]
    except Exception:  # no JVM gateway (e.g. a remote session): path only
        return [path, None]


class Conflict(RuntimeError):
    """Another job wrote the next version since this one looked."""


class VersionLog:
    """Numbered entries in a folder, each a small JSON file; the newest one counts.

    Creating an entry's file fails if it exists, so of two jobs that write the same
    number one is told so, and nothing is overwritten.  What an entry refers to is
    complete before the entry is written: readers never see half of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        fs, home = _hadoop_path(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(home)] if fs.exists(home) else []
        return sorted(int(n.removeprefix("version-")) for n in names if n.startswith("version-"))

    def newest(self) -> tuple[int, dict] | None:
        for version in reversed(self.versions()):
            line = self.spark.read.text(f"{self.path}/version-{version:09d}").first()
            if line:  # a job that was stopped while writing leaves an empty file
                return version, json.loads(line[0])
        return None

    def append(self, entry: dict, version: int) -> None:
        fs, place = _hadoop_path(self.spark, f"{self.path}/version-{version:09d}")
        fs.mkdirs(place.getParent())
        if fs.exists(place):
            raise Conflict(f"version {version} of {self.path} exists")
        file = fs.create(place, False)  # fails if the file appeared meanwhile
        file.write(json.dumps(entry).encode())
        file.close()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _open_files(spark: SparkSession):
    """Let a task write to one file per folder at once, instead of sorting its rows by folder first.

    Beyond ``MOST_FILES`` folders a task, Spark sorts the rest.
    """
    before = spark.conf.get(_WRITERS, None)
    return _setting(spark, _WRITERS, str(MOST_FILES) if before in (None, "0") else before)


def digest(obj) -> str:
    return hashlib.sha256(json.dumps(obj, sort_keys=True, default=str).encode()).hexdigest()[:20]


def _table_name(path: str) -> str:
    return f"ratewise_{digest(path)}"


class TableStore:
    """Write-once Parquet tables under ``<work root>/tables``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        # ``ratewise.store.root`` may name a sub-folder of the shared work root
        # (e.g. one per experiment); tables are only reused within one root.
        root = root or spark.conf.get("ratewise.store.root", None) or work_root(spark)
        self.root = root.rstrip("/") + "/tables"
        self._memo: dict[str, DataFrame] = {}

    def materialise(self, name: str, key, build: Callable[[], DataFrame],
                    partition_by: tuple[str, ...] = (), buckets: tuple[str, int] | None = None) -> DataFrame:
        """Return the stored table for ``(name, key)``, building it if needed.

        ``partition_by`` lays the table out in one folder per value, so readers
        filtering on those columns only list and scan the matching folders.
        ``buckets``, a column and a number, deals the rows into so many buckets by that
        column.  Grouping by it, and joining tables dealt alike, then needs no shuffle.
        """
        path = f"{self.root}/{name}-{digest([CODE_VERSION, key, *(buckets or [])])}"
        with _LOCK:
            if path in self._memo:
                return self._memo[path]
        if path_exists(self.spark, path + "/_SUCCESS"):
            try:
                schema = self.spark.read.parquet(path).schema
            except AnalysisException:  # an empty partitioned table has no file that tells its schema
                schema = build().schema
        else:
            # written beside its place and moved there whole, so that a stopped
            # attempt leaves nothing that later sessions would have to avoid
            target = f"{path}-{uuid.uuid4().hex[:8]}"
            # a task that copies a table in buckets reads, and so writes, one bucket only
            with _open_files(self.spark), _setting(self.spark, _MIXED_BUCKETS, "false"):
                built = build()
                writer = built.write.mode("errorifexists").options(**COMPACT)
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                if buckets:
                    column, number = buckets
                    entry = _table_name(target)
                    writer.bucketBy(number, column).option("path", target).saveAsTable(entry)
                    self.spark.sql(f"DROP TABLE {entry}")  # the entry only: files at a path of their own stay
                else:
                    writer.parquet(target)
            fs, place = _hadoop_path(self.spark, path)
            if fs.exists(place) or not fs.rename(_hadoop_path(self.spark, target)[1], place):
                path, place = target, path
            # the schema is known, so an empty table can be read back, too
            schema = built.schema
        df = self._read(path, schema, partition_by, buckets)
        with _LOCK:
            self._memo[path] = df
        return df

    def _read(self, path: str, schema: StructType, partition_by: tuple[str, ...],
              buckets: tuple[str, int] | None) -> DataFrame:
        if not buckets:
            return self.spark.read.schema(schema).parquet(path)
        # only a table that the session knows by name is read in buckets
        entry = _table_name(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {entry} ({columns}) USING parquet {parts}"
                       f"CLUSTERED BY ({buckets[0]}) INTO {buckets[1]} BUCKETS LOCATION '{path}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(entry)
        return self.spark.table(entry)

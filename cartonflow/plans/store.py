"""Versioned tables, outboxes and quarantines on shared storage.

Parquet has no MERGE or UPDATE, so a changed table is written as a new
numbered version beside the old one and becomes current once Spark has
committed it (its ``_SUCCESS`` marker exists).  Readers always pick the
highest committed version, so a run that stops before committing leaves the
previous version in place, and no run overwrites a version being read.
A lease file, created only if absent, keeps one writer per table at a time; the
lease of a run that died runs out.

Outboxes and quarantines are append-only; appends skip rows whose key is
already present, so rerunning a job does not duplicate them.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession

from cartonflow.session import store_root


def key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (keys may hold NULL parts)."""
    r = right.select(*[right[k].alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_input(cls, spark: SparkSession, base: str, scope: str = "batch") -> "TableStore":
        """Store of the runs over one input folder (a sub-folder per input and scope)."""
        where = base if "://" in base else os.path.abspath(base)
        key = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{store_root(spark)}/{key}/{scope}")

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    # ------------------------------------------------------------ file system

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # ------------------------------------------------------------ versions

    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _version_numbers(self, name: str, committed: bool) -> list[int]:
        out = []
        for child in self.children(self.table_dir(name)):
            if child.startswith("v=") and child[2:].isdigit():
                n = int(child[2:])
                if not committed or self.exists(f"{self.table_dir(name)}/{child}/_SUCCESS"):
                    out.append(n)
        return sorted(out)

    def committed_versions(self, name: str) -> list[int]:
        return self._version_numbers(name, committed=True)

    def current_version(self, name: str) -> int | None:
        v = self.committed_versions(name)
        return v[-1] if v else None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v={version}"

    def read_current(self, name: str, schema=None) -> DataFrame | None:
        v = self.current_version(name)
        if v is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.version_path(name, v))

    def next_version(self, name: str) -> int:
        v = self._version_numbers(name, committed=False)
        return (v[-1] + 1) if v else 1

    def publish(self, name: str, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version; it is current once the write commits."""
        v = version if version is not None else self.next_version(name)
        path = self.version_path(name, v)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    @contextlib.contextmanager
    def lock(self, name: str, lease_hours: float = 12):
        """Hold the single-writer lock of ``name`` for the duration of the block.

        Leases are numbered files.  The next number is free once the newest
        lease is gone or older than ``lease_hours``, which no run may exceed.
        Of several runs that try for one number, the first to create it wins.
        """
        folder = f"{self.root}/locks/{name}"
        newest = max((int(c) for c in self.children(folder) if c.isdigit()), default=0)
        if newest:
            fs, p = self._fs(f"{folder}/{newest}")
            if fs.exists(p) and time.time() - fs.getFileStatus(p).getModificationTime() / 1000 < lease_hours * 3600:
                raise RuntimeError(f"another run holds the writer lock of {name} ({folder}/{newest})")
        path = f"{folder}/{newest + 1}"
        fs, p = self._fs(path)
        try:
            out = fs.create(p, False)
        except Exception as e:
            raise RuntimeError(f"another run holds the writer lock of {name} ({path})") from e
        out.close()
        try:
            yield
        finally:
            fs.delete(p, False)

    # ------------------------------------------------------------ append-only

    def _append(self, kind: str, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        path = f"{self.root}/{kind}/{name}"
        new = df
        if self.exists(f"{path}/_SUCCESS") or self.children(path):
            seen = self.spark.read.schema(df.schema).parquet(path).select(*keys)
            new = key_join(df, seen, keys, "left_anti")
        new.write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append_outbox(self, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        """Append rows whose key is not yet in the outbox; return the whole outbox."""
        return self._append("outbox", name, df, keys)

    def read_outbox(self, name: str) -> DataFrame | None:
        path = self.outbox_path(name)
        return self.spark.read.parquet(path) if self.exists(f"{path}/_SUCCESS") else None

    def quarantine(self, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        """Append rejected rows (with their reason) to the quarantine of ``name``."""
        return self._append("quarantine", name, df, keys)

    def outbox_path(self, name: str) -> str:
        return f"{self.root}/outbox/{name}"

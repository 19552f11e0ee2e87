"""A saved table that is replaced by whole versions, never rewritten in place.

Parquet files cannot be updated, and overwriting a folder deletes the old
files before the new ones are complete.  A versioned table keeps each
version in its own sub-folder and marks it readable only after Spark's job
commit has finished, by writing a small marker file.  Readers take the newest
marked version, so a stop at any point leaves the previous version in force
and a re-run simply writes the next version again.

Each version also records the ids of the loads merged into it, which lets a
merge job recognise a load it has already applied.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED.json"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system."""
    fs, p, _ = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


class VersionedTable:
    """A Parquet table at root whose versions live in root/v=<n>."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_dir(self, n: int) -> str:
        return f"{self.root}/v={n:08d}"

    def _meta(self, n: int) -> dict | None:
        text = read_text(self.spark, f"{self._version_dir(n)}/{MARKER}")
        return json.loads(text) if text else None

    def current_version(self) -> int | None:
        versions = sorted(int(d[2:]) for d in _list_dirs(self.spark, self.root) if d.startswith("v="))
        for n in reversed(versions):
            if self._meta(n) is not None:
                return n
        return None

    def meta(self) -> dict:
        """What was recorded with the current version; empty before the first."""
        n = self.current_version()
        return self._meta(n) if n is not None else {}

    def exists(self) -> bool:
        return self.current_version() is not None

    def applied_loads(self) -> set[str]:
        return set(self.meta().get("loads", []))

    def read(self, schema=None) -> DataFrame:
        n = self.current_version()
        if n is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._version_dir(n))

    def commit(self, df: DataFrame, load_id: str | None = None, extra: dict | None = None,
               partition_by: list[str] | None = None) -> int:
        """Write df as the next version; return its number.

        A version folder left without a marker by an earlier stop is skipped
        over, not reused, so nothing written before is deleted.
        """
        versions = [int(d[2:]) for d in _list_dirs(self.spark, self.root) if d.startswith("v=")]
        current = self.current_version()
        n = max(versions, default=-1) + 1
        loads = sorted(self.applied_loads() | ({load_id} if load_id else set()))
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(self._version_dir(n))
        write_text(self.spark, f"{self._version_dir(n)}/{MARKER}",
                   json.dumps({"version": n, "previous": current, "loads": loads, **(extra or {})}))
        return n

"""Jobs that can be stopped and run again: finished stages are found and reused.

A job's folder holds each stage's results, every time in a folder of their own, and a
journal with one small file for each finished stage.  An entry is written after the
stage's results are complete, so what a stop left half-written never counts.  It names
what the stage was made of: its settings and the files or earlier stages it read.  A
later run reuses a stage made of the same things and makes all others anew.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexpulse.sources import tables
from hexpulse.sources.versioned import read_text, write_text


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever files under path are added, removed or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    n, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{path}:{n}:{mixed}"


class StageJournal:
    """The finished stages of a job in folder; run lists those of this run, with whether they were reused."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        found = tables.list_files(spark, f"{self.folder}/journal", "") if tables.path_exists(spark, f"{self.folder}/journal") else []
        self.entries = [json.loads(read_text(spark, path)) for path in found]
        self.run: list[tuple[str, bool]] = []

    def latest(self, stage: str) -> dict | None:
        """What was noted of the stage's latest results; path is their folder."""
        return next((e for e in reversed(self.entries) if e["stage"] == stage), None)

    def step(self, stage: str, made_of: list, make: Callable[[str], dict]) -> dict:
        """The stage's entry for what it is made of.

        Without one, make(path) writes the results to a new folder and returns what to note.
        """
        key = hashlib.sha256(json.dumps([stage, *map(str, made_of)]).encode()).hexdigest()
        entry = next((e for e in reversed(self.entries) if e["key"] == key and tables.path_exists(self.spark, e["path"])), None)
        self.run.append((stage, entry is not None))
        if entry is None:
            path = f"{self.folder}/{stage}/{uuid.uuid4().hex}"
            entry = {"stage": stage, "key": key, "path": path, **make(path)}
        if entry is not self.latest(stage):
            write_text(self.spark, f"{self.folder}/journal/{len(self.entries):06d}.json", json.dumps(entry))
            self.entries.append(entry)
        return entry

    def key(self, stage: str) -> str:
        """Stands for the stage's latest results in what a later stage is made of."""
        return self.latest(stage)["key"]

    def table(self, stage: str, made_of: list, build: Callable[[], DataFrame],
              as_csv: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """A stage that saves one table, and on request rows of it as CSV with a header, and reads the table back."""

        def make(path: str) -> dict:
            df = build()
            df.write.parquet(f"{path}/table")
            if as_csv:
                tables.write_csv(as_csv(self.spark.read.schema(df.schema).parquet(f"{path}/table")), f"{path}/csv")
            return {"schema": df.schema.json()}

        entry = self.step(stage, made_of, make)
        return self.spark.read.schema(StructType.fromJson(json.loads(entry["schema"]))).parquet(f"{entry['path']}/table")

"""Merging a new load of pings into a saved daily cell table.

The store keeps two things under one folder:

* ``landed/``: every placed ping of every applied load (device, cell, day),
  partitioned by day, one attempt folder per load;
* ``daily/``: the daily table as a versioned table partitioned by day.  A
  version holds only the days that its load touched; its metadata tells which
  version holds each other day, and lists the applied loads and their landed
  folders.

A merge recounts only the cell-days the new load touches: the landed rows of
earlier loads are read for the touched days only (partition pruning) and
semi-joined to the touched keys, then counted together with the new rows,
so a device seen in both loads counts once.  Untouched cell-days keep their
saved values.  The new version is committed last; a load already listed in
the current version is skipped, so a re-run after a stop counts nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from hexpulse.operators import activity
from hexpulse.sources import tables
from hexpulse.sources.versioned import VersionedTable

PLACED = StructType([StructField("device_id", LongType()), StructField("hex_id", StringType()),
                     StructField("day", DateType())])
# Landed folders of several loads are read under their common root, whose levels are columns too.
LANDED = StructType([*PLACED.fields, StructField("load", StringType()), StructField("attempt", StringType())])
VERSIONED_DAILY = StructType([*tables.DAILY_ACTIVITY.fields, StructField("v", StringType())])
KEYS = ["hex_id", "day"]
#: Days whose files one task keeps open while it saves pings; that many take no more memory than a sort.
#: A task that meets more days sorts the rest of its pings by day.
OPEN_DAYS = 32
#: Spark's setting for it; at 0, its default, a task always sorts all its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class DailyStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.daily = VersionedTable(spark, f"{self.root}/daily")
        self.features = VersionedTable(spark, f"{self.root}/features")
        self._landed_here: list[str] = []  # folders that this object made, and so may remove

    def _land(self, placed: DataFrame, load_id: str) -> str:
        path = f"{self.root}/landed/load={load_id}/attempt={uuid.uuid4().hex}"
        before = self.spark.conf.get(OPEN_FILES, "0")
        self.spark.conf.set(OPEN_FILES, OPEN_DAYS)
        try:
            placed.select("device_id", "hex_id", "day").write.partitionBy("day").parquet(path)
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        self._landed_here.append(path)
        return path

    def _landed_rows(self, meta: dict, days: list) -> DataFrame:
        """The landed pings of some days, without folders whose rows were replaced."""
        wanted = {f"day={day}" for day in days}
        folders = [f for load in meta["landed"] for f in tables.list_files(self.spark, load, "day=", files=False) if f.rsplit("/", 1)[1] in wanted]
        replaced = {f.removeprefix("file:") for f in meta.get("replaced", [])}
        folders = [f for f in folders if f.removeprefix("file:") not in replaced]
        if not folders:
            return self.spark.createDataFrame([], PLACED)
        return (self.spark.read.schema(LANDED).option("basePath", f"{self.root}/landed").parquet(*folders)
                .select(*PLACED.fieldNames()))

    def _commit(self, daily: DataFrame, load_id: str | None, landed: list[str], earlier_days: dict[str, int],
                replaced: list[str] = ()) -> None:
        daily = daily.select("hex_id", "day", "device_count", "record_count").hint("rebalance", F.col("day"))
        self.daily.commit(daily, load_id, {"landed": landed, "earlier_days": earlier_days, "replaced": list(replaced)}, ["day"])

    def read(self) -> DataFrame:
        """The daily table: the newest version's days, and other days from the version that wrote them last."""
        meta = self.daily.meta()
        folders = [self.daily._version_dir(meta["version"]),
                   *[f"{self.daily._version_dir(v)}/day={day}" for day, v in meta["earlier_days"].items()]]
        found = self.spark.read.schema(VERSIONED_DAILY).option("basePath", self.daily.root).parquet(*folders)
        return found.select(*tables.DAILY_ACTIVITY.fieldNames())

    def applied(self) -> set[str]:
        return self.daily.applied_loads()

    def merge(self, placed: DataFrame, load_id: str) -> DataFrame:
        """Merge placed pings (device_id, hex_id, day) of one load; return the daily table."""
        if load_id in self.applied():
            return self.read()
        meta = self.daily.meta()
        earlier = meta.get("landed", [])
        new_path = self._land(placed, load_id)
        new_rows = self.spark.read.schema(PLACED).parquet(new_path)
        if not meta:
            self._commit(activity.daily_activity(new_rows), load_id, [new_path], {})
            return self.read()
        touched = new_rows.select(*KEYS).distinct()
        days = [r["day"] for r in new_rows.select("day").distinct().collect()]
        old_rows = self._landed_rows(meta, days).join(touched, KEYS, "left_semi")
        recount = activity.daily_activity(new_rows.unionByName(old_rows))
        self._replace(meta, days, touched, recount, load_id, [*earlier, new_path], meta.get("replaced", []))
        return self.read()

    def _replace(self, meta: dict, days: list, touched: DataFrame, recount: DataFrame, load_id: str | None,
                 landed: list[str], replaced: list[str]) -> None:
        """Commit a version in which the touched cell-days of some days are counted anew."""
        kept = self.read().where(F.col("day").isin(days)).join(touched, KEYS, "left_anti")
        written = dict.fromkeys(self._days(meta["version"]), meta["version"]) | meta["earlier_days"]
        self._commit(kept.unionByName(recount.select(*kept.columns)), load_id, landed,
                     {day: v for day, v in written.items() if day not in set(map(str, days))}, replaced)

    def save_features(self) -> DataFrame:
        """Save the per-cell features of the daily table as it is now."""
        self.features.commit(activity.cell_features(self.read()))
        return self.features.read()

    def forget(self, devices: DataFrame) -> list[str]:
        """Erase devices (device_id) from the saved pings and correct the daily table and saved features.

        Only days that hold such devices are written again, and only the pings of such
        devices are counted: their counts are taken off the saved ones.  The new version is
        committed first, then folders with the old rows are removed if this object
        made them; the others are returned, for their owner to remove.  They no longer
        count, and the same request can be repeated at any time.
        """
        meta, devices = self.daily.meta(), devices.where("device_id is not null").select("device_id").distinct().persist(StorageLevel.DISK_ONLY)
        devices.count()  # once they are kept, Spark knows their size and need not shuffle all pings to join a short list
        known = self._landed_rows(meta, [*self._days(meta["version"]), *meta["earlier_days"]])
        erased = tables.materialize(activity.daily_activity(known.join(devices, "device_id", "left_semi")))
        days = [r["day"] for r in erased.select("day").distinct().collect()]
        replaced = meta.get("replaced", [])
        if days:
            new_path = self._land(self._landed_rows(meta, days).join(devices, "device_id", "left_anti"), f"kept-{uuid.uuid4().hex}")
            recount = self._without(erased, days, self.spark.read.schema(PLACED).parquet(new_path))
            wanted = {f"day={day}" for day in days}
            replaced = sorted({*replaced, *[f for load in meta["landed"] for f in tables.list_files(self.spark, load, "day=", files=False)
                                            if f.rsplit("/", 1)[1] in wanted]})
            self._replace(meta, days, erased.select(*KEYS), recount, None, [*meta["landed"], new_path], replaced)
        devices.unpersist()
        if self.features.exists():
            self.save_features()
        own = tuple(f"{path.removeprefix('file:')}/" for path in self._landed_here)
        left = [f for f in replaced if tables.path_exists(self.spark, f)]
        for folder in [f for f in left if f.removeprefix("file:").startswith(own)]:
            tables.remove_folder(self.spark, folder)
            left.remove(folder)
        return left

    def _without(self, erased: DataFrame, days: list, left: DataFrame) -> DataFrame:
        """The saved cell-days that erased counts, less its counts; those without any ping left are dropped.

        A device is erased from all its cell-days, so distinct devices can be subtracted too.
        """
        gone = erased.select(*KEYS, F.col("device_count").alias("gone_devices"), F.col("record_count").alias("gone_records"))
        nameless = left.where("device_id is null").select(*KEYS).distinct().withColumn("nameless", F.lit(True))
        saved = self.read().where(F.col("day").isin(days)).join(gone, KEYS).join(nameless, KEYS, "left")
        return saved.where("record_count > gone_records or nameless").select(
            *KEYS, (F.col("device_count") - F.col("gone_devices")).alias("device_count"),
            (F.col("record_count") - F.col("gone_records")).alias("record_count"))

    def _days(self, version: int) -> list[str]:
        """The days that a version wrote."""
        folders = tables.list_files(self.spark, self.daily._version_dir(version), "day=", files=False)
        return [folder.rsplit("day=", 1)[1] for folder in folders]

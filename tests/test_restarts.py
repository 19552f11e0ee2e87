"""Jobs that run again over a folder, after a stop or with new files, and files written exactly."""

from __future__ import annotations

import csv
import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hexpulse.functions.columns import is_cell_id, normalized_cell
from hexpulse.operators import activity
from hexpulse.plans import features
from hexpulse.plans.upsert import DailyStore
from hexpulse.sources import tables
from tests.helpers import rows_of


def _daily(spark, path):
    pings = spark.read.parquet(path)
    return rows_of(activity.daily_activity(activity.placed_pings(pings)).select(
        "hex_id", "day", "device_count", "record_count").collect())


def _partials(spark, odd):
    return spark.read.parquet(f"{odd}/daily_partials.parquet")


def test_shards_are_appended_whole_and_once(spark, odd, scratch, monkeypatch):
    partials, path = _partials(spark, odd), f"{scratch}/table"
    low, high = partials.agg(F.min("shard_no"), F.max("shard_no")).first()
    shard = partials.where(F.col("shard_no") == high)
    assert tables.append_shard(spark, path, partials.where(F.col("shard_no") == low))
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "_file_system", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.append_shard(spark, path, shard)
    shard.limit(4).write.partitionBy("shard_no").parquet(f"{path}/_aside/stopped")  # what a stopped append may leave
    read = lambda: rows_of(spark.read.schema(tables.DAILY_PARTIALS).parquet(path).select(*shard.columns).collect())
    first = read()
    assert tables.append_shard(spark, path, shard) and read() == first + rows_of(shard.collect())
    assert not tables.append_shard(spark, path, shard.limit(1).withColumn("record_count", F.lit(7).cast("long")))
    assert read() == first + rows_of(shard.collect())


def test_one_wrong_file_is_named(spark, odd, scratch):
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    pings.repartition(3).write.parquet(f"{scratch}/pings.parquet")
    assert tables.read_table(spark, scratch, "pings").count() == pings.count()
    pings.drop("lat").coalesce(1).write.mode("append").parquet(f"{scratch}/pings.parquet")
    with pytest.raises(tables.SchemaMismatch, match="part-.*parquet: missing column lat"):
        tables.read_table(spark, scratch, "pings")
    with open(f"{scratch}/pings.parquet/text.parquet", "w") as out:
        out.write("no Parquet")
    found = tables.check_files(spark, f"{scratch}/pings.parquet", tables.PINGS).collect()
    assert len(found) == 20 and sum(r.status == "ok" for r in found) == 15
    assert {(r.column_name, r.n_rows) for r in found if r.status == "missing"} == {("lat", pings.count())}
    assert sum(r.status == "unreadable" and r.n_rows is None for r in found) == 4


def test_forgotten_devices_leave_no_trace(spark, odd, scratch):
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    gone = F.coalesce(F.col("device_id") % 5 == 0, F.lit(False))
    counted = lambda df: rows_of(activity.daily_activity(activity.placed_pings(df)).select("hex_id", "day", "device_count", "record_count").collect())
    store = DailyStore(spark, scratch)
    store.merge(activity.placed_pings(pings.where("coalesce(timestamp, 0) % 2 = 0")), "even")
    store.merge(activity.placed_pings(pings.where("timestamp % 2 = 1")), "odd")
    store.save_features()
    later = DailyStore(spark, scratch)  # did not make the folders, so it names them
    left = later.forget(pings.where(gone))
    assert left and rows_of(later.read().collect()) == counted(pings.where(~gone))
    assert store.forget(pings.where(gone)) == [] and rows_of(store.read().collect()) == counted(pings.where(~gone))
    saved = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/landed")
    assert saved.where(gone).isEmpty() and not saved.isEmpty()
    assert rows_of(store.features.read().collect()) == rows_of(activity.cell_features(store.read()).collect())
    store.merge(activity.placed_pings(pings.where(~gone).limit(50)), "again")  # later loads count on what is left
    assert rows_of(store.read().collect()) == counted(pings.where(~gone).unionByName(pings.where(~gone).limit(50)))


def test_equal_devices_give_equal_estimates(spark):
    rows = spark.range(20_000).selectExpr("id as device_id", "'a' as hex_id", "date'2025-03-03' as day")
    found = {activity.approx_daily_activity(rows.repartition(n)).first().device_count_est for n in (1, 3, 7)}
    assert len(found) == 1 and abs(found.pop() - 20_000) < 800


def test_compacted_csv_is_in_shard_order(spark, odd, scratch):
    _partials(spark, odd).repartition(6).write.parquet(f"{scratch}/daily_partials.parquet")
    features.compact_shards(spark, scratch, f"{scratch}/out")
    (name,) = [f for f in os.listdir(f"{scratch}/out/compacted_csv") if f.endswith(".csv")]
    with open(f"{scratch}/out/compacted_csv/{name}", newline="") as lines:
        shards = [int(r["shard_no"]) for r in csv.DictReader(lines)]
    assert shards == sorted(shards) and len(shards) == _partials(spark, odd).count()


def test_csv_keeps_spaces_and_reports_bad_numbers(spark, scratch):
    rows = spark.createDataFrame([(" 88ab ", 0.5), ("\tx", None)], tables.CELL_LABELS)
    tables.write_csv(rows, f"{scratch}/csv")
    assert rows_of(tables.read_csv_checked(spark, f"{scratch}/csv", tables.CELL_LABELS).collect()) == rows_of(rows.collect())
    with open(f"{scratch}/bad.csv", "w") as out:
        out.write("hex_id,cost_of_living\na,0.5\nb,0;5\n")
    with pytest.raises(Exception, match="cost_of_living is not a double: 0;5"):
        tables.read_csv_checked(spark, f"{scratch}/bad.csv", tables.CELL_LABELS).collect()


def test_cell_ids_have_exactly_fifteen_digits(spark):
    good = "882a100d65fffff"
    texts = spark.createDataFrame([(good,), (good + "\n",), ("\t" + good.upper() + " \r\n",), (good + "f",)], "id string")
    assert [r[0] for r in texts.select(is_cell_id("id")).collect()] == [True, False, False, False]
    assert [r[0] for r in texts.select(is_cell_id(normalized_cell("id"))).collect()] == [True, True, True, False]


def test_forgetting_counts_only_the_pings_it_erases(spark, scratch, monkeypatch):
    load = lambda *rows: spark.createDataFrame(rows, "device_id long, hex_id string, day string").withColumn("day", F.to_date("day"))
    store = DailyStore(spark, scratch)
    store.merge(load((1, "a", "2025-03-01"), (1, "a", "2025-03-01"), (2, "a", "2025-03-01"), (2, "a", "2025-03-01"),
                     (None, "a", "2025-03-01"), (1, "b", "2025-03-01"), (None, "b", "2025-03-01"), (1, "c", "2025-03-01"),
                     (2, "d", "2025-03-01"), (None, "e", "2025-03-01"), (2, "a", "2025-03-02"), (1, None, "2025-03-02")), "first")
    store.merge(load((1, "a", "2025-03-01"), (3, "a", "2025-03-01")), "second")
    counted, count = [], activity.daily_activity
    monkeypatch.setattr(activity, "daily_activity", lambda placed: counted.extend(r.device_id for r in placed.collect()) or count(placed))
    for _ in range(2):
        store.forget(load((1, "x", "2025-03-09"), (1, "y", "2025-03-09"), (None, "a", "2025-03-01"), (9, "a", "2025-03-01")))
        assert sorted((r.hex_id or "", str(r.day), r.device_count, r.record_count) for r in store.read().collect()) == [
            ("", "2025-03-02", 1, 1),  # a cell-day without a cell keeps its counts
            ("a", "2025-03-01", 2, 3), ("a", "2025-03-02", 1, 1), ("b", "2025-03-01", 0, 0), ("d", "2025-03-01", 1, 1), ("e", "2025-03-01", 0, 0)]
    assert counted == [1] * 6


def test_pings_are_saved_without_a_sort_by_day(spark, scratch, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: seen.append(("/landed/" in path, int(spark.conf.get(setting)))) or write(self, path, *a, **b))
    # Two pings a day in one task, on more days than it keeps files open for; every ninth has no device.
    placed = spark.range(0, 90, 1, 1).select(F.when(F.col("id") % 9 > 0, F.col("id") % 7).alias("device_id"), F.lit("a").alias("hex_id"),
                                             F.date_add(F.lit("2025-03-01"), (F.col("id") % 45).cast("int")).alias("day"))
    store = DailyStore(spark, scratch)
    got = store.merge(placed, "all").collect()
    assert rows_of(got) == rows_of(activity.daily_activity(placed).select("hex_id", "day", "device_count", "record_count").collect())
    assert rows_of(spark.read.parquet(store.daily.meta()["landed"][0]).select(*placed.columns).collect()) == rows_of(placed.collect())
    assert [files > 0 for landed, files in seen if landed] == [True] and int(spark.conf.get(setting)) == 0


def test_forgetting_a_few_devices_does_not_shuffle_all_pings(spark, scratch, monkeypatch):
    store, land, plans = DailyStore(spark, scratch), DailyStore._land, []
    placed = spark.range(60).select((F.col("id") % 6).alias("device_id"), F.lit("a").alias("hex_id"), F.lit("2025-03-01").cast("date").alias("day"))
    store.merge(placed, "all")
    monkeypatch.setattr(DailyStore, "_land", lambda self, kept, load_id: plans.append(
        kept._jdf.queryExecution().executedPlan().toString()) or land(self, kept, load_id))
    store.forget(spark.createDataFrame([(1,), (1,), (None,), (4,)], "device_id long"))
    assert [(r.device_count, r.record_count) for r in store.read().collect()] == [(4, 40)]
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]

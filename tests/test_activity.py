"""Daily activity and cell features: hand-computed cases and a brute-force check."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hexpulse.functions.columns import clip_unit, epoch_to_day, label_present
from hexpulse.operators import activity
from hexpulse.plans import features

# Made-up placed pings: letters stand for cells.
EDGE_ROWS = [
    (0, 1, "A", 0), (1, 1, "A", 10), (2, 2, "A", 86399), (3, 1, "A", 20), (4, 1, "A", 86400),
    (5, None, "A", 86401), (6, 3, "B", -1), (7, 3, "B", None), (8, None, "C", 0),
]


@pytest.fixture
def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, "row_pos long, device_id long, hex_id string, timestamp long")
    return df.where(F.col("timestamp").isNotNull()).withColumn("day", epoch_to_day("timestamp"))


def _triples(df):
    return {r["hex_id"]: (r["device_count"], r["record_count"], r["unique_days"]) for r in df.collect()}


def test_exact_features_by_hand(edge):
    feats = activity.cell_features(activity.daily_activity(edge))
    assert _triples(feats) == {"A": (3, 5, 2), "B": (1, 1, 1), "C": (0, 0, 1)}


def test_batched_features_by_hand(edge):
    batched = edge.withColumn("batch_no", F.floor(F.col("row_pos") / 3))
    parts = activity.daily_activity(batched, keys=("batch_no",))
    assert _triples(activity.batched_features(parts)) == {"A": (4, 5, 3), "B": (1, 1, 1), "C": (0, 0, 1)}


def test_epoch_to_day_is_utc_in_any_zone(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (-1,), (None,)], "ts long")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_to_day("ts")).collect()]
        assert got == [datetime.date(1970, 1, 1), datetime.date(1970, 1, 1), datetime.date(1970, 1, 2),
                       datetime.date(1969, 12, 31), None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clip_and_presence(spark):
    df = spark.createDataFrame([(-1.0,), (0.5,), (2.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(clip_unit("x")).collect()] == [0.0, 0.5, 1.0, None, None]
    labels = spark.createDataFrame([("0.3",), ("",), (None,), ("NaN",)], "v string")
    assert [r[0] for r in labels.select(label_present("v")).collect()] == [True, False, False, False]


PLACED = """
SELECT row_pos, device_id, hex_id,
       CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS day
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND NOT isinf(lat) AND NOT isinf(lon) AND timestamp IS NOT NULL
"""

DAILY = f"""
WITH placed AS ({PLACED})
SELECT hex_id, day, CAST(COUNT(DISTINCT device_id) AS BIGINT) AS device_count,
       CAST(COUNT(device_id) AS BIGINT) AS record_count
FROM placed GROUP BY hex_id, day
"""

CELLS = f"""
WITH d AS ({DAILY})
SELECT hex_id, CAST(SUM(device_count) AS BIGINT) AS device_count, CAST(SUM(record_count) AS BIGINT)
       AS record_count, CAST(COUNT(*) AS BIGINT) AS unique_days FROM d GROUP BY hex_id
"""

TOTALS = f"""
WITH placed AS ({PLACED}), d AS ({DAILY})
SELECT d.day, CAST(COUNT(*) AS BIGINT) AS active_cells, CAST(SUM(record_count) AS BIGINT) AS pings,
       CAST((SELECT COUNT(DISTINCT device_id) FROM placed WHERE placed.day = d.day) AS BIGINT) AS devices,
       CAST(SUM(device_count) AS BIGINT) AS device_days
FROM d GROUP BY d.day
"""


def batched_sql(batch_rows: int) -> str:
    return f"""
WITH placed AS ({PLACED}),
b AS (SELECT floor(row_pos / {batch_rows}) AS batch_no, hex_id, day,
             COUNT(DISTINCT device_id) AS device_count, COUNT(device_id) AS record_count
      FROM placed GROUP BY ALL)
SELECT hex_id, CAST(SUM(device_count) AS BIGINT) AS device_count, CAST(SUM(record_count) AS BIGINT)
       AS record_count, CAST(COUNT(*) AS BIGINT) AS unique_days FROM b GROUP BY hex_id
"""


def test_index_keyed_daily_equals_text_keyed(spark, odd):
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    got = activity.daily_activity_of_pings(pings)
    want = activity.daily_activity(activity.placed_pings(pings))
    cols = ["hex_id", "day", "device_count", "record_count"]
    assert got.columns == want.columns
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == \
        sorted(map(tuple, want.select(cols).collect()), key=str)


def test_index_keyed_batches_and_totals_equal_text_keyed(spark, odd):
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    got = activity.batched_daily_partials(pings, 7)
    positioned = activity.with_positions(pings).withColumn(
        "batch_no", F.floor(F.col("position") / F.lit(7)).cast("bigint"))
    want = activity.daily_activity(activity.placed_pings(positioned, keep=("batch_no",)), keys=("batch_no",))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    by_index = activity.daily_totals(activity.placed_cells(pings), cell_col="_cell")
    by_text = activity.daily_totals(activity.placed_pings(pings))
    assert sorted(map(tuple, by_index.collect()), key=str) == sorted(map(tuple, by_text.collect()), key=str)


def test_index_keyed_approx_equals_text_keyed(spark, odd):
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    for fn in (activity.approx_daily_activity, activity.approx_cell_features):
        got = fn(activity.placed_cells(pings), cell_col="_cell")
        want = fn(activity.placed_pings(pings))
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_inflation_compares_batched_with_exact_features(spark, odd):
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    exact = {r.hex_id: r for r in activity.cell_features(activity.daily_activity_of_pings(pings)).collect()}
    batched = {r.hex_id: r for r in activity.batched_features(activity.batched_daily_partials(pings, 50)).collect()}
    found = activity.feature_inflation(pings, 50).collect()
    assert {r.hex_id for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        e, b = exact[r.hex_id], batched[r.hex_id]
        assert (r.exact_device_count, r.exact_unique_days) == (e.device_count, e.unique_days)
        assert (r.batched_device_count, r.batched_unique_days) == (b.device_count, b.unique_days)
        assert (r.extra_device_count, r.extra_days) == (b.device_count - e.device_count, b.unique_days - e.unique_days)
    assert any(r.extra_days for r in found)


def test_upsert_writes_only_the_days_of_its_load(spark, scratch):
    from hexpulse.plans.upsert import DailyStore

    store = DailyStore(spark, f"{scratch}/store")
    load = lambda *rows: spark.createDataFrame(rows, "device_id long, hex_id string, day string").withColumn("day", F.to_date("day"))
    store.merge(load((1, "a", "2025-03-01"), (1, "a", "2025-03-02"), (2, "b", "2025-03-02")), "first")
    store.merge(load((1, "a", "2025-03-02"), (3, "a", "2025-03-02"), (3, "c", "2025-03-03")), "second")
    store.merge(load((1, "a", "2025-03-01")).limit(0), "without rows")
    got = store.merge(load((4, "c", "2025-03-03")), "last")
    assert sorted((r.hex_id, str(r.day), r.device_count, r.record_count) for r in got.collect()) == [
        ("a", "2025-03-01", 1, 1), ("a", "2025-03-02", 2, 3), ("b", "2025-03-02", 1, 1), ("c", "2025-03-03", 2, 2)]
    assert [store._days(v) for v in range(4)] == [["2025-03-01", "2025-03-02"], ["2025-03-02", "2025-03-03"], [], ["2025-03-03"]]


def test_daily_totals_scan_pings_once(spark, odd):
    plan = features.daily_totals(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1

"""The split left join equals a plain left outer join, hot keys included."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hexpulse.operators import labels
from tests.helpers import rows_of

# Made-up cells: "hot" is repeated on the right far more than any other key,
# "x" has no match, and null keys appear on both sides.
LEFT = [("hot", 1), ("hot", 2), ("a", 3), ("x", 4), (None, 5), ("a", 6)]
RIGHT = [("hot", float(i)) for i in range(200)] + [("a", 0.5), ("a", None), (None, 9.0), ("b", 1.0)]


def test_left_join_matches_plain_left_join(spark):
    left = spark.createDataFrame(LEFT, "hex_id string, v long")
    right = spark.createDataFrame(RIGHT, "hex_id string, w double")
    got = labels.left_join(left, right).select("hex_id", "v", "w")
    con = duckdb.connect()
    con.register("l", pd.DataFrame(LEFT, columns=["hex_id", "v"]))
    con.register("r", pd.DataFrame(RIGHT, columns=["hex_id", "w"]))
    want = con.sql("SELECT l.hex_id, l.v, r.w FROM l LEFT JOIN r ON l.hex_id = r.hex_id").fetchall()
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(want)
    assert got.count() == 2 * 200 + 2 * 2 + 1 + 1


def test_left_join_keeps_right_types(spark):
    left = spark.createDataFrame([("x", 1)], "hex_id string, v long")
    right = spark.createDataFrame([("y", 2.0, True)], "hex_id string, w double, f boolean")
    out = labels.left_join(left, right)
    assert dict(out.dtypes) == {"hex_id": "string", "v": "bigint", "w": "double", "f": "boolean"}
    assert [tuple(r) for r in out.select("hex_id", "v", "w", "f").collect()] == [("x", 1, None, None)]


def test_left_join_refuses_clashing_columns(spark):
    left = spark.createDataFrame([("x", 1)], "hex_id string, v long")
    right = spark.createDataFrame([("x", 2)], "hex_id string, v long")
    with pytest.raises(ValueError, match="rename"):
        labels.left_join(left, right)


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_right_key_is_split(spark):
    # A third of the right rows share one key; thresholds are lowered so a
    # small table counts as skewed and no side is broadcast.
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        left = spark.range(200).select(
            F.concat(F.lit("c"), F.col("id").cast("string")).alias("hex_id"), F.col("id").alias("v"))
        right = spark.range(60000).select(
            F.when(F.col("id") % 3 == 0, F.lit("c0"))
            .otherwise(F.concat(F.lit("c"), (F.col("id") % 500).cast("string"))).alias("hex_id"),
            F.col("id").cast("double").alias("w"))
        joined = labels.left_join(left, right)
        assert len(joined.collect()) == left.join(right, "hex_id", "left").count()
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

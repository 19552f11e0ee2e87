"""Plan shape of the ping aggregation: pruning, pushdown and shuffle keys."""

from __future__ import annotations

import re

from hexpulse.operators import activity


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_ping_features_prune_push_and_key_on_index(spark, sf0001, capsys):
    pings = spark.read.parquet(f"{sf0001}/pings.parquet")
    plan = _plan(activity.cell_features(activity.daily_activity_of_pings(pings)), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["device_id", "lat", "lon", "timestamp"]
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "IsNotNull(timestamp)" in pushed and "IsNotNull(lat)" in pushed
    lines = plan.splitlines()
    udf = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    filt = next(i for i, line in enumerate(lines) if re.search(r"\bFilter\b", line))
    assert udf < filt, "the cell function must run after the row filter"
    # The first shuffles are keyed on the 64-bit index, the text id is made after them.
    exchanges = [line for line in lines if "Exchange hashpartitioning(" in line]
    on_index = [line for line in exchanges if "hashpartitioning(_cell" in line]
    assert len(exchanges) == 3 and len(on_index) == 2
    assert any("device_id" in line for line in on_index)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

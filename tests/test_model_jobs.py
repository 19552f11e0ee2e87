"""Model and ingest jobs whole, on small tables, compared with plain computations."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hexpulse.operators import forest, sampling
from hexpulse.operators.forest import FEATURES, LABEL, ForestSettings
from hexpulse.plans import features, training
from hexpulse.sources import tables
from hexpulse.sources.journal import StageJournal
from tests.helpers import rows_of

GRID = [ForestSettings(n, depth, split, 1) for n in (3, 6) for depth in (2, None) for split in (2, 12)]


def plain_training_rows(spark, folder):
    """Every label row, and the features of its cell; what is missing is zero."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    known = {r.hex_id: tuple(r[f] for f in FEATURES) for r in read("hex_features")}
    return [(r.hex_id, known.get(r.hex_id, (0, 0, 0)), 0.0 if r[LABEL] is None or math.isnan(r[LABEL]) else r[LABEL])
            for r in read("cell_labels")]


def test_feature_vectors_are_the_labelled_rows(spark, sf0001):
    found = [(r.hex_id, tuple(r.features), r.label) for r in training.feature_vectors(spark, sf0001).collect()]
    assert Counter(found) == Counter(plain_training_rows(spark, sf0001))


def test_described_trees_are_those_of_the_exported_forest(spark, sf0001, scratch):
    leaves = Counter(r.tree for r in training.export_forest(spark, sf0001, scratch).where("left is null").collect())
    trees = training.forest_fit(spark, sf0001).collect()
    assert {t.tree: t.n_leaves for t in trees} == leaves and max(t.depth for t in trees) <= 10


def test_cross_validation_scores_each_fold_with_the_others(spark, sf0001):
    found = {r.fold: (r.n_validation, r.mse) for r in training.cross_validated_mse(spark, sf0001).collect()}
    folded = training.kfold_assign(spark, sf0001)
    assert {f: n for f, (n, _) in found.items()} == {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    held, others = folded.where("fold = 0"), folded.where("fold != 0")
    error = forest.mse(forest.score(forest.fit_forest(others), held))
    assert found[0][1] == pytest.approx(error, rel=0.2)  # the rows' layout, which decides the trees, differs


def test_tuning_marks_and_uses_the_best_candidate(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(forest, "tuning_grid", lambda: GRID)
    scores = {}
    for r in training.grid_fold_scores(spark, sf0001).collect():
        scores.setdefault((r.n_estimators, r.max_depth, r.min_samples_split), []).append(r.mse)
    assert len(scores) == len(GRID) and all(len(s) == 5 for s in scores.values())
    tuned = training.tune_from_daily(spark, sf0001, scratch).collect()
    means = {(r.n_estimators, r.max_depth, r.min_samples_split): r.mean_mse for r in tuned}
    assert means == pytest.approx({c: sum(s) / 5 for c, s in scores.items()})
    (best,) = [r for r in tuned if r.is_best]
    assert best.mean_mse == min(means.values())
    predicted = training.refit_best_and_predict(spark, sf0001, scratch).collect()
    assert len(predicted) >= spark.read.parquet(f"{sf0001}/cell_targets.parquet").count()
    assert all(0 <= r[LABEL] <= 1 for r in predicted)
    refitted = StageJournal(spark, scratch).latest("best_forest")["settings"]
    assert (refitted["n_estimators"], refitted["max_depth"], refitted["min_samples_split"]) == (
        best.n_estimators, best.max_depth, best.min_samples_split)


def test_single_stage_is_judged_on_a_tenth(spark, sf001, scratch):
    (found,) = training.evaluate_single_stage(spark, sf001, scratch).collect()
    assert found.n_validation == -(-(found.n_train + found.n_validation) // 10) and 0 < found.rmse < 1


def test_self_training_from_other_features(spark, sf0001, scratch):
    targets = Counter(r.hex_id for r in spark.read.parquet(f"{sf0001}/cell_targets.parquet").collect())
    batched = training.predict_two_stage_batched(spark, sf0001, f"{scratch}/batched", batch_rows=10 ** 9).collect()
    # One batch that holds all pings gives the exact features.
    assert rows_of(batched) == rows_of(training.predict_two_stage(spark, sf0001, f"{scratch}/exact").collect())
    resumed = training.predict_two_stage_from_partials(spark, sf0001, f"{scratch}/partials").collect()
    for rows in (batched, resumed):
        assert Counter(r.hex_id for r in rows) == targets and all(0 <= r[LABEL] <= 1 for r in rows)


def test_stage_one_scores_keep_inactive_targets(spark, sf0001, scratch):
    found = training.targets_stage_one_dump(spark, sf0001, scratch).collect()
    active = {r.hex_id: tuple(r[f] for f in FEATURES) for r in features.build_cell_features(spark, sf0001, f"{scratch}/features").collect()}
    assert Counter(r.hex_id for r in found) == Counter(
        r.hex_id for r in spark.read.parquet(f"{sf0001}/cell_targets.parquet").collect())
    assert all(tuple(r[f] for f in FEATURES) == active.get(r.hex_id, (None,) * 3) for r in found)


def test_ingest_keeps_usable_pings_and_sets_others_aside(spark, odd, scratch):
    def usable(r):
        return None not in (r.device_id, r.lat, r.lon, r.timestamp) and abs(r.lat) <= 90 and abs(r.lon) <= 180

    pings = spark.read.schema(tables.PINGS).parquet(f"{odd}/pings.parquet").collect()
    landed = features.ingest_pings(spark, odd, scratch).select("device_id", "lat", "lon", "timestamp", F.datediff("day", F.lit("1970-01-01")).alias("d")).collect()
    assert Counter(map(tuple, landed)) == Counter((r.device_id, r.lat, r.lon, r.timestamp, r.timestamp // 86400) for r in pings if usable(r))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == sum(not usable(r) for r in pings)


def test_copies_of_one_row_are_numbered_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = spark.range(0, 40_000, 1, 8).select(F.lit("same").alias("hex_id"), F.lit(1).alias("n"))
        numbered = sampling.with_ordinal(rows, [F.col("hex_id"), F.col("n")])
        parts = numbered.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.countDistinct("ordinal").alias("numbers")).collect()
        assert max(p.rows for p in parts) <= 20_000 and sum(p.numbers for p in parts) == 40_000
        assert numbered.columns == ["hex_id", "n", "ordinal"] and numbered.agg(F.max("ordinal")).first()[0] == 39_999
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

"""Split, folds and the forest: exact sizes, determinism and sane predictions."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hexpulse.operators import forest, labels, sampling
from hexpulse.plans import training


def _rows(spark, n=210):
    # Made-up training rows with a label that depends on the features.
    return spark.range(n).select(
        F.format_string("88%013x", F.col("id")).alias("hex_id"),
        (F.col("id") % 17).alias("device_count"), (F.col("id") % 29 + 1).alias("record_count"),
        (F.col("id") % 5 + 1).alias("unique_days"), ((F.col("id") % 29) / 40.0).alias("cost_of_living"))


def test_split_and_fold_sizes(spark):
    split = sampling.holdout_split(_rows(spark))
    assert split.where("is_validation").count() == 21
    folds = sampling.kfold_assign(split.where(~F.col("is_validation")))
    sizes = sorted((r["fold"], r["count"]) for r in folds.groupBy("fold").count().collect())
    assert sizes == [(0, 38), (1, 38), (2, 38), (3, 38), (4, 37)]


def test_split_ignores_partitioning(spark):
    a = {r["hex_id"] for r in sampling.holdout_split(_rows(spark).repartition(1)).where("is_validation").collect()}
    b = {r["hex_id"] for r in sampling.holdout_split(_rows(spark).repartition(7)).where("is_validation").collect()}
    assert a == b


def test_forest_is_deterministic_and_beats_the_mean(spark):
    rows = _rows(spark)
    small = forest.ForestSettings(n_estimators=20)
    m1 = forest.fit_forest(rows.repartition(3), small)
    m2 = forest.fit_forest(rows.repartition(5), small)
    p1 = [r["score"] for r in forest.score(m1, rows).orderBy("hex_id").collect()]
    p2 = [r["score"] for r in forest.score(m2, rows).orderBy("hex_id").collect()]
    assert p1 == p2
    mse = forest.mse(forest.score(m1, rows))
    var = rows.agg(F.var_pop("cost_of_living")).first()[0]
    assert mse < var


def test_settings_translation():
    s = forest.ForestSettings()
    assert s.rows_to_split() == 10 and s.features_per_split() == 1 and s.mllib_depth() == 10
    assert forest.ForestSettings(max_depth=None).mllib_depth() == 30
    grid = forest.tuning_grid()
    assert len(grid) == 216 and len({c.forest_key() for c in grid}) == 96


def test_tree_chunks_share_trees(spark):
    rows = sampling.kfold_assign(_rows(spark, 60))
    grid = [forest.ForestSettings(n_estimators=n, max_depth=3) for n in (4, 10)]
    scores = forest.fold_scores(rows, grid, k=5, parallelism=2)
    assert set(scores) == {c.forest_key() for c in grid}
    for values in scores.values():
        assert [f for f, _, _ in values] == [0, 1, 2, 3, 4]
        assert all(m >= 0 for _, _, m in values)


def test_staged_errors_are_those_of_fitted_forests(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_TOGETHER", 30)
    monkeypatch.setattr(forest, "TREES_TOGETHER", 5)
    rows = _rows(spark, 120)
    prepared = forest.prepare(rows)
    full = forest.ForestSettings(n_estimators=12, max_depth=None, min_samples_split=2, min_samples_leaf=1)
    errors = forest.staged_errors(forest.fit_prepared(prepared, full), rows, [1, 12], [0, 3, 30], [2, 20])
    for split in (2, 20):
        model = forest.fit_prepared(prepared, replace(full, min_samples_split=split))
        assert errors[12, 30, split] == pytest.approx(forest.mse(forest.score(model, rows)))
    assert errors[12, 30, 2] < errors[12, 30, 20] < errors[12, 0, 2] == errors[12, 0, 20]
    assert errors[12, 30, 2] < errors[12, 3, 2] and errors[1, 30, 2] > errors[12, 30, 2]


def test_only_nodes_with_enough_rows_are_split(spark):
    rows = _rows(spark).unionByName(_rows(spark, 20).withColumn("cost_of_living", F.lit(5.0)))
    model = forest.fit_forest(rows, forest.ForestSettings(n_estimators=15))
    nodes = forest.saved_nodes(spark, model).collect()
    split, leaves = [n for n in nodes if n.left is not None], [n for n in nodes if n.left is None]
    assert min(n.n_rows for n in split) >= 10 and min(n.n_rows for n in leaves) in (2, 3, 4)
    count = {(n.tree, n.node): n.n_rows for n in nodes}
    assert all(count[n.tree, n.left] + count[n.tree, n.right] == n.n_rows for n in split)
    assert len(nodes) == 2 * len(split) + 15 == sum(t.numNodes for t in model.trees)


def test_exported_nodes_score_like_the_forest(spark, sf0001, scratch):
    trees = {}
    for n in training.export_forest(spark, sf0001, scratch).collect():
        trees.setdefault(n.tree, {})[n.node] = n
    feats = spark.read.parquet(f"{sf0001}/hex_features.parquet").limit(20)
    scored = {r.hex_id: r.cost_of_living for r in training.score_all_cells(spark, sf0001).collect()}

    def reached(tree, row):
        node = tree[0]
        while node.prediction is None:
            node = tree[node.left if row[node.feature] <= node.threshold else node.right]
        return node.prediction

    assert len(trees) == 300
    for row in feats.collect():
        assert scored[row.hex_id] == pytest.approx(sum(reached(t, row) for t in trees.values()) / 300)


def test_copies_of_one_cell_spread_over_partitions(spark):
    rows = _rows(spark, 10).withColumn("hex_id", F.lit("same"))
    rows = rows.crossJoin(spark.range(40)).drop("id")
    sizes = [len(p) for p in forest.prepare(rows, partitions=4).select("hex_id").rdd.glom().collect()]
    assert len(sizes) == 4 and max(sizes) < 200


def test_pseudo_labels_keep_true_labels(spark):
    feats = spark.createDataFrame([("a", 1, 2, 1), ("b", 1, 2, 1), ("c", 1, 2, 1)],
                                  "hex_id string, device_count long, record_count long, unique_days long")
    scored = feats.withColumn("score", F.when(F.col("hex_id") == "a", 0.4)
                              .when(F.col("hex_id") == "b", 1.3).otherwise(-0.1))
    labs = spark.createDataFrame([("a", 0.7), ("d", 0.2)], "hex_id string, cost_of_living double")
    got = {r["hex_id"]: (r["cost_of_living"], r["is_pseudo"])
           for r in labels.pseudo_labels(scored, labs).collect()}
    assert got == {"a": (0.7, False), "b": (1.0, True), "c": (0.0, True)}


def test_predictions_cover_every_target(spark, sf0001, scratch):
    preds = training.predict_from_saved_features(spark, sf0001, scratch)
    n_targets = spark.read.parquet(f"{sf0001}/cell_targets.parquet").count()
    rows = preds.collect()
    assert len(rows) >= n_targets
    assert all(r["cost_of_living"] is not None and 0.0 <= r["cost_of_living"] <= 1.0 for r in rows)

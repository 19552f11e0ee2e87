"""Trees grown within tasks: the best cuts, the limits, and errors like those of MLlib's forests."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexpulse.operators import forest, sampling, trees
from hexpulse.plans import training


def _table(n):
    # Made-up rows.
    r = np.random.default_rng(7)
    x = np.column_stack([r.integers(0, 30, n), r.integers(0, 9, n), r.random(n)]).astype(float)
    return x, x[:, 0] / 40 + r.random(n) / 5


def test_the_root_is_cut_where_the_squared_error_is_least():
    x, y = _table(90)
    nodes = trees.grow(x, y, np.arange(12), seed=5, depth=4, leaf=3, tried=3).set_index(["tree", "node"])
    for tree in range(12):
        drawn = np.repeat(np.arange(len(y)), np.random.default_rng([5, tree]).poisson(1.0, len(y)))
        errors = {}
        for f in range(3):
            for cut in trees.thresholds(x[:, f]):
                sides = [y[drawn][side] for side in (x[drawn, f] <= cut, x[drawn, f] > cut)]
                if min(map(len, sides)) >= 3:
                    errors[f, cut] = sum(((s - s.mean()) ** 2).sum() for s in sides)
        root = nodes.loc[tree, 0]
        assert errors[root.feature, root.threshold] == pytest.approx(min(errors.values()))
        assert root.n_rows == len(drawn) and root.prediction == pytest.approx(y[drawn].mean())


@pytest.mark.parametrize("at_once", [100, 10 ** 6])
def test_trees_keep_to_depth_and_leaf_size(monkeypatch, at_once):
    monkeypatch.setattr(trees, "ROWS_AT_ONCE", at_once)
    x, y = _table(300)
    nodes = trees.grow(x, y, np.arange(20, 26), seed=1, depth=5, leaf=4, tried=1)
    assert set(nodes["tree"]) == set(range(20, 26))
    for _, tree in nodes.groupby("tree"):
        tree, level = tree.set_index("node"), {0: 0}
        for number, node in tree.sort_index().iterrows():
            if node["threshold"] == node["threshold"]:
                left, right = int(node["left"]), int(node["right"])
                assert tree.n_rows[left] + tree.n_rows[right] == node["n_rows"]
                level[left] = level[right] = level[number] + 1
        assert sorted(level) == sorted(tree.index) and max(level.values()) == 5 and tree.n_rows.min() >= 4


def test_thresholds_of_many_values_share_out_the_rows():
    values = np.r_[np.zeros(500), np.arange(1, 2001)]
    cuts = trees.thresholds(values)
    assert 200 < len(cuts) < trees.MAX_BINS and cuts[0] == 0.5
    assert trees.thresholds(np.array([1.0, 1.0, 4.0])).tolist() == [2.5] and not len(trees.thresholds(np.ones(3)))


def test_no_rows_drawn_give_a_tree_without_splits():
    nodes = trees.grow(np.ones((1, 3)), np.ones(1), np.arange(40), seed=2, depth=3, leaf=1, tried=1)
    assert len(nodes) == 40 and set(nodes["n_rows"]) >= {0, 1} and nodes["left"].isna().all()
    for tree in range(40):
        assert len(trees.grow(np.ones((1, 3)), np.ones(1), np.array([tree]), seed=2, depth=3, leaf=1, tried=1)) == 1


def test_tuning_collects_no_deep_forest_in_the_driver(spark, monkeypatch):
    rows = spark.range(400).select(
        F.format_string("88%013x", F.col("id")).alias("hex_id"), (F.col("id") % 17).alias("device_count"),
        (F.col("id") % 29 + 1).alias("record_count"), (F.col("id") % 5 + 1).alias("unique_days"),
        (F.col("id") % 29 / 40 + F.pmod(F.xxhash64("id"), F.lit(100)) / 500).alias("cost_of_living"))
    folded = sampling.kfold_assign(rows)
    settings = forest.ForestSettings(60, None, 2, 2)
    grid = [settings, replace(settings, max_depth=3)]
    monkeypatch.setattr(forest, "ROWS_TO_GROW", 0)
    fitted = forest.fold_scores(folded, grid)
    monkeypatch.undo()
    monkeypatch.setattr(forest, "fit_prepared", lambda *_: pytest.fail("fitted in the driver"))
    grown = forest.fold_scores(folded.repartition(3), grid)
    assert grown == {k: [(f, n, pytest.approx(e)) for f, n, e in v] for k, v in forest.fold_scores(folded, grid).items()}
    mean = lambda scores: {key: sum(e for _, _, e in folds) / len(folds) for key, folds in scores.items()}
    assert mean(grown) == pytest.approx(mean(fitted), rel=0.1)


def test_sums_over_cut_trees_follow_each_row_down():
    x, y = _table(200)
    nodes = trees.grow(x, y, np.arange(7), seed=3, depth=9, leaf=1, tried=1)
    depths, splits = [2, 9], [2, 12]
    found, inner = trees.staged_sums(nodes, x[:25], depths, splits), nodes.set_index(["tree", "node"]).to_dict("index")
    for row, sums in zip(x, found):
        for setting, total in enumerate(sums):
            depth, split, expected = depths[setting // 2], splits[setting % 2], 0
            for tree in range(7):
                at, level = inner[tree, 0], 0
                while at["threshold"] == at["threshold"] and level < depth and at["n_rows"] >= split:
                    at, level = inner[tree, int(at["left"] if row[int(at["feature"])] <= at["threshold"] else at["right"])], level + 1
                expected += at["prediction"]
            assert total == pytest.approx(expected)


@pytest.mark.parametrize("at_once", [500, 10 ** 6])
def test_rows_that_go_down_growing_trees_end_where_the_nodes_send_them(monkeypatch, at_once):
    monkeypatch.setattr(trees, "ROWS_AT_ONCE", at_once)
    x, y = _table(260)
    held, depths, splits = np.r_[x[200:], x[200:205], [[-1.0, 99.0, 0.5]]], [0, 3, 40], [4, 5, 20]
    found = trees.grown_sums(x[:200], y[:200], np.arange(30, 41), 3, 2, 1, held, depths, splits)
    nodes = trees.grow(x[:200], y[:200], np.arange(30, 41), seed=3, depth=40, leaf=2, tried=1)
    assert found == pytest.approx(trees.staged_sums(nodes, held, depths, splits)) and found.shape == (66, 9)


def _training_rows(spark):
    return spark.range(400).select(
        F.format_string("88%013x", F.col("id")).alias("hex_id"), (F.col("id") % 17).alias("device_count"),
        (F.col("id") % 29 + 1).alias("record_count"), (F.col("id") % 5 + 1).alias("unique_days"),
        (F.col("id") % 29 / 40 + F.pmod(F.xxhash64("id"), F.lit(100)) / 500).alias("cost_of_living"))


def test_a_table_of_nodes_scores_rows_as_a_model_does(spark, monkeypatch, tmp_path):
    rows, settings = _training_rows(spark), forest.ForestSettings(300, None, 10, 2)
    fitted = forest.mse(forest.score(forest.fit_forest(rows, settings), rows))
    monkeypatch.setattr(forest, "fit_prepared", lambda *_: pytest.fail("fitted in the driver"))
    forest.save_model(forest.grow_forest(rows, settings), str(tmp_path))
    nodes = forest.load_model(spark, str(tmp_path))
    assert nodes.select("tree").distinct().count() == 300 and nodes.where("left is not null and n_rows < 10").isEmpty()
    assert forest.mse(forest.score(nodes, rows)) == pytest.approx(fitted, rel=0.15)
    odd = spark.createDataFrame([("a", None, 3, 1), ("b", 0, 3, 1), ("b", 0, 3, 1)], "hex_id string, device_count long, record_count long, unique_days long")
    scored = forest.clipped_score(nodes, odd).collect()
    assert sorted(r.hex_id for r in scored) == ["a", "b", "b"] and len({r.cost_of_living for r in scored}) == 1
    assert {r.device_count for r in scored} == {None, 0}


def test_tuned_forests_stay_out_of_the_driver(spark, monkeypatch, tmp_path):
    rows, data, grid = _training_rows(spark), str(tmp_path), [forest.ForestSettings(30, depth, 2, 1) for depth in (2, None)]
    rows.select("hex_id", F.lit("2025-03-03").cast("date").alias("timestamp"), "device_count", "record_count", F.lit(0).cast("long").alias("shard_no")
                ).write.parquet(f"{data}/daily_partials.parquet")
    rows.select("hex_id", "cost_of_living").write.parquet(f"{data}/cell_labels.parquet")
    rows.limit(9).select("hex_id", F.lit("x").alias("district")).write.parquet(f"{data}/cell_targets.parquet")
    monkeypatch.setattr(forest, "tuning_grid", lambda: grid)
    monkeypatch.setattr(forest, "fit_prepared", lambda *_: pytest.fail("fitted in the driver"))
    assert sum(r.is_best for r in training.tune_from_daily(spark, data, f"{data}/tuned").collect()) == 1
    assert training.refit_best_and_predict(spark, data, f"{data}/refitted").count() == 9


def test_the_best_forest_is_fitted_on_the_rows_of_the_search(spark, monkeypatch, tmp_path):
    rows, data, splits, split = _training_rows(spark), str(tmp_path), [], sampling.holdout_split
    rows.select("hex_id", F.lit("2025-03-03").cast("date").alias("timestamp"), "device_count", "record_count", F.lit(0).cast("long").alias("shard_no")
                ).write.parquet(f"{data}/daily_partials.parquet")
    rows.select("hex_id", "cost_of_living").write.parquet(f"{data}/cell_labels.parquet")
    monkeypatch.setattr(sampling, "holdout_split", lambda rows: splits.append(rows) or split(rows))
    monkeypatch.setattr(forest, "tuning_grid", lambda: [forest.ForestSettings(30, depth, 2, 1) for depth in (2, None)])
    first = training.tune_from_daily(spark, data, f"{data}/tuned").collect()
    assert len(splits) == 1 and training.tune_from_daily(spark, data, f"{data}/tuned").collect() == first and len(splits) == 1


def test_retrained_forests_stay_out_of_the_driver(spark, monkeypatch, tmp_path):
    rows, data, grid = _training_rows(spark), str(tmp_path), [forest.ForestSettings(30, depth, 2, 1) for depth in (2, None)]
    for name, columns in (("features", ["hex_id", *forest.FEATURES]), ("labels", ["hex_id", "cost_of_living"])):
        rows.select(*columns).write.option("header", True).csv(f"{data}/{name}")
    monkeypatch.setattr(forest, "fit_prepared", lambda *_: pytest.fail("fitted in the driver"))
    stages = training.tune_and_retrain_from_files(spark, f"{data}/features", f"{data}/labels", f"{data}/retrained", grid).collect()
    assert [(s.n_train, s.n_validation) for s in stages] == [(360, 40)] * 2 and all(0 < s.rmse < 0.3 for s in stages)

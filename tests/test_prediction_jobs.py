"""Prediction jobs on pings whose cells carry labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hexpulse.operators import activity
from hexpulse.operators.forest import ForestSettings
from hexpulse.plans import refresh, training
from hexpulse.sources import tables
from hexpulse.sources.journal import StageJournal

SMALL = ForestSettings(n_estimators=20)


@pytest.fixture(scope="module")
def csv_files(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("files"))
    for name in ("cell_labels", "cell_targets"):
        tables.write_csv(spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").repartition(1), f"{folder}/{name}")
    return folder


def test_single_stage_predicts_every_target(spark, sf001, scratch):
    rows = training.predict_single_stage(spark, sf001, f"{scratch}/out").collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/cell_targets.parquet").count()
    assert len({r.cost_of_living for r in rows}) > 5 and all(0 <= r.cost_of_living <= 1 for r in rows)


def test_forests_beat_the_mean(spark, sf001, scratch):
    rmse = {r.method: r.rmse for r in training.compare_training_stages(spark, sf001, scratch).collect()}
    assert rmse["single_stage"] < rmse["mean"] and rmse["two_stage"] < rmse["mean"]


def test_own_files_and_settings(spark, sf001, csv_files, scratch):
    targets = [r.hex_id for r in spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .csv(f"{csv_files}/cell_targets").collect()]
    found = training.predict_from_files(spark, f"{sf001}/area_pings.parquet", f"{csv_files}/cell_labels",
                                        f"{csv_files}/cell_targets", f"{scratch}/out", settings=SMALL)
    assert sorted(r.hex_id for r in found.collect()) == sorted(targets)
    journal = StageJournal(spark, f"{scratch}/out")
    written = spark.read.option("header", True).csv(f"{journal.latest('predictions')['path']}/csv").collect()
    assert [r.hex_id for r in written] == targets
    assert all(journal.latest(f"stage_{n}_forest")["rmse"] >= 0 for n in ("one", "two"))


def test_wrong_files_fail(spark, sf001, csv_files, scratch):
    pings, labels, targets = f"{sf001}/area_pings.parquet", f"{csv_files}/cell_labels", f"{csv_files}/cell_targets"
    with pytest.raises(tables.SchemaMismatch):
        training.predict_from_files(spark, pings, targets, targets, f"{scratch}/a", settings=SMALL)
    with open(f"{scratch}/labels.csv", "w") as out:
        out.write("hex_id,cost_of_living\n882a861647fffff,high\n")
    with pytest.raises(Exception, match="cost_of_living is not a double: high"):
        training.predict_from_files(spark, pings, f"{scratch}/labels.csv", targets, f"{scratch}/b", settings=SMALL)


def test_refresh_merges_a_load_once(spark, sf001, scratch):
    pings = spark.read.parquet(f"{sf001}/area_pings.parquet")
    early = "coalesce(timestamp, 0) < 1742000000"
    service = refresh.PredictionService(spark, scratch)
    service.start(pings.where(early), tables.read_table(spark, sf001, "cell_labels"))
    targets = tables.read_table(spark, sf001, "cell_targets")
    first = sorted(map(tuple, service.refresh(pings.where(f"not ({early})"), "late", targets).collect()))
    again = sorted(map(tuple, service.refresh(pings.where(f"not ({early})"), "late", targets).collect()))
    assert first == again and len(first) == targets.count() and any(r[4] for r in first)
    assert all(r[5] == r[6] for r in first if not r[4])
    exact = {r.hex_id: (r.device_count, r.record_count, r.unique_days) for r in activity.cell_features(
        activity.daily_activity_of_pings(pings)).collect()}
    assert all(r[1:4] == exact.get(r[0], (0, 0, 0)) for r in first)


def test_stopped_job_goes_on_and_redoes_what_changed(spark, sf001, scratch):
    names = ("area_pings", "cell_labels", "cell_targets")
    paths, other = [f"{sf001}/{n}.parquet" for n in names], f"{scratch}/labels.parquet"
    spark.read.parquet(paths[1]).withColumn("cost_of_living", 1 - F.col("cost_of_living")).write.parquet(other)
    whole = sorted(map(tuple, training.predict_single_stage(spark, sf001, f"{scratch}/whole").collect()))

    def run(labels=paths[1], until="predictions"):
        journal = StageJournal(spark, f"{scratch}/out")
        return sorted(map(tuple, training.single_stage_job(journal, paths[0], labels, paths[2], until).collect())), [r for _, r in journal.run]

    run(until="daily_activity")
    spark.range(3).write.parquet(f"{scratch}/out/cell_features/half-written/table")  # what a stop may leave
    assert run() == (whole, [True, False, False, False, False])
    changed, reused = run(other)
    assert changed != whole and reused == [True, True, False, True, False]
    assert run(other) == (changed, [True] * 5) and run() == (whole, [True] * 5)
    assert StageJournal(spark, f"{scratch}/out").latest("predictions")["schema"]


def test_self_training_goes_on_after_the_first_forest(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(training.forest, "RETRAIN_FOREST", SMALL)
    with monkeypatch.context() as stopped:
        stopped.setattr(training, "stage_two_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            training.retrain_from_features(spark, sf0001, scratch)
    rows = training.retrain_from_features(spark, sf0001, scratch).collect()
    assert [(r.stage, r.rmse >= 0, r.n_validation) for r in rows] == [(r.stage, True, -(-(r.n_train + r.n_validation) // 10)) for r in rows]
    assert len(StageJournal(spark, scratch).entries) == 4


def test_tuning_on_own_files(spark, sf0001, scratch):
    for name in ("hex_features", "cell_labels"):
        tables.write_csv(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{scratch}/{name}")
    grid = [ForestSettings(n, 3, split, 2) for n in (2, 4) for split in (4, 9)]
    first, second = training.tune_and_retrain_from_files(spark, f"{scratch}/hex_features", f"{scratch}/cell_labels", f"{scratch}/out", grid).collect()
    errors = StageJournal(spark, f"{scratch}/out").latest("candidate_errors")
    scored = {(r.n_estimators, r.min_samples_split): r.mean_mse for r in spark.read.parquet(f"{errors['path']}/table").collect()}
    assert len(scored) == 4 and scored[first.n_estimators, first.min_samples_split] == min(scored.values())
    assert first[1:5] == second[1:5]

"""Training and prediction jobs: one forest, self-training, tuning.

The training tables are small next to the pings (one row per labelled cell
or per active cell), but nothing is pulled to the driver except fitted
models, split sizes and metric values.  Every table that feeds more than one
step is written or checkpointed once, so a later step never re-runs the
cell assignment over the pings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hexpulse.operators import activity, forest, labels, sampling
from hexpulse.operators.forest import FEATURES, LABEL, ForestSettings
from hexpulse.plans import features as jobs
from hexpulse.sources import tables
from hexpulse.sources.journal import StageJournal, fingerprint


class NoTrainingRows(RuntimeError):
    """No labelled row is left to train on."""


#: Fits a forest on rows: forest.fit_forest, or forest.grow_forest for many deep trees.
Fit = Callable[[DataFrame, ForestSettings], RandomForestRegressionModel | DataFrame]


@dataclass
class FittedStage:
    model: RandomForestRegressionModel | DataFrame
    n_train: int
    n_validation: int
    rmse: float | None


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or tables.run_dir(spark, job)


def fit_on_split(rows: DataFrame, settings: ForestSettings = forest.PREDICTION_FOREST,
                 seed: int = sampling.DEFAULT_SEED, fit: Fit = forest.fit_forest) -> FittedStage:
    """Hold out ceil(10%) of rows by the seed, fit on the rest, score the held-out part.

    rmse is the root mean squared error of unclipped predictions on the
    held-out rows (None when there are none).
    """
    split = sampling.holdout_split(rows.select("hex_id", *FEATURES, LABEL), seed=seed)
    train = split.where(~F.col("is_validation"))
    held = split.where(F.col("is_validation"))
    n_val = held.count()
    n_train = train.count()
    if n_train == 0:
        raise NoTrainingRows("no rows left to fit the forest on")
    model = fit(train, settings)
    rmse = forest.rmse_of(forest.score(model, held)) if n_val else None
    return FittedStage(model, n_train, n_val, rmse)


def stage_two_rows(stage_one: RandomForestRegressionModel | DataFrame, featured: DataFrame,
                   label_rows: DataFrame) -> DataFrame:
    """Every featured cell with its true label, or else its clipped stage-one score."""
    scored = tables.materialize(forest.score(stage_one, featured.select("hex_id", *FEATURES), "score"))
    return tables.materialize(labels.pseudo_labels(scored, label_rows, "score"))


def self_training(stage_one_rows: DataFrame, featured: DataFrame, label_rows: DataFrame,
                  settings: ForestSettings = forest.PREDICTION_FOREST,
                  seed: int = sampling.DEFAULT_SEED) -> tuple[FittedStage, FittedStage]:
    """Fit on labelled rows, pseudo-label every featured cell, fit a fresh forest."""
    first = fit_on_split(stage_one_rows, settings, seed)
    second_rows = stage_two_rows(first.model, featured, label_rows)
    second = fit_on_split(second_rows, settings, seed)
    return first, second


def saved_fit(journal: StageJournal, stage: str, made_of: list, rows: DataFrame, settings: ForestSettings,
              fit: Fit = forest.fit_forest) -> FittedStage:
    """fit_on_split as a stage of a job; its entry in the journal has the validation error."""

    def make(path: str) -> dict:
        fitted = fit_on_split(rows, settings, fit=fit)
        forest.save_model(fitted.model, path)
        return {"n_train": fitted.n_train, "n_validation": fitted.n_validation, "rmse": fitted.rmse}

    entry = journal.step(stage, [*made_of, settings], make)
    model = forest.load_model(journal.spark, entry["path"])
    return FittedStage(model, entry["n_train"], entry["n_validation"], entry["rmse"])


def saved_self_training(journal: StageJournal, featured: DataFrame, label_rows: DataFrame, sources: list,
                        settings: ForestSettings = forest.PREDICTION_FOREST,
                        fit: Fit = forest.fit_forest) -> tuple[FittedStage, FittedStage]:
    """self_training on all label rows, with every step saved; sources stand for the features and the labels.

    The second stage's validation labels include labels predicted by the first.
    """
    rows = journal.table("labels_with_features", sources, lambda: labels.labels_with_features(label_rows, featured))
    first = saved_fit(journal, "stage_one_forest", [journal.key("labels_with_features")], rows, settings, fit)
    second_rows = journal.table("pseudo_labels", [*sources, journal.key("stage_one_forest")],
                                lambda: stage_two_rows(first.model, featured, label_rows))
    return first, saved_fit(journal, "stage_two_forest", [journal.key("pseudo_labels")], second_rows, settings, fit)


def ordered_targets(spark: SparkSession, path: str) -> DataFrame:
    return labels.with_target_order(tables.read_parquet_checked(spark, path, tables.CELL_TARGETS))


TARGET_ORDER = ["_target_file", "_target_row"]


def saved_predictions(journal: StageJournal, made_of: list, scored: Callable[[], DataFrame]) -> DataFrame:
    """Predictions as the job's last stage, also as CSV in target order."""
    saved = journal.table("predictions", made_of, scored, lambda df: df.orderBy(*TARGET_ORDER).select("hex_id", LABEL))
    return saved.select("hex_id", LABEL)


def predict_targets(model: RandomForestRegressionModel | DataFrame, targets: DataFrame, featured: DataFrame) -> DataFrame:
    """One row per target row (per feature match): hex_id, clipped prediction,
    and the target's stored position.  Targets without features score as 0, 0, 0."""
    joined = labels.targets_with_features(targets, featured)
    scored = forest.clipped_score(model, joined, LABEL)
    return scored.select("hex_id", LABEL, "_target_file", "_target_row")


def stage_one_dump(model: RandomForestRegressionModel | DataFrame, targets: DataFrame, featured: DataFrame) -> DataFrame:
    """Targets with their features (null when inactive) and clipped stage-one score."""
    joined = labels.targets_with_features(targets, featured)
    scored = forest.score(model, joined, "_score")
    has = F.col("device_count").isNotNull()
    return scored.select("hex_id", *FEATURES,
                         F.when(has, forest.clip_unit("_score")).alias("stage1_prediction"),
                         "_target_file", "_target_row")


def saved_stage_one_scores(journal: StageJournal, made_of: list, first: FittedStage, targets: DataFrame, featured: DataFrame) -> DataFrame:
    """stage_one_dump as a stage of a job that has the stage stage_one_forest, also as CSV in target order."""
    columns = ["hex_id", *FEATURES, "stage1_prediction"]
    return journal.table("targets_stage_one", [*made_of, journal.key("stage_one_forest")], lambda: stage_one_dump(first.model, targets, featured),
                         lambda df: df.orderBy(*TARGET_ORDER).select(*columns)).select(*columns)


# Single-stage prediction ----------------------------------------------------

SINGLE_STAGE = ["daily_activity", "cell_features", "features_with_labels", "targets_with_features", "predictions"]


def single_stage_job(journal: StageJournal, pings_path: str, labels_path: str, targets_path: str,
                     until: str = SINGLE_STAGE[-1]) -> DataFrame:
    """One forest on the labelled active cells, from Parquet files of pings, labels and targets.

    Runs the stages of SINGLE_STAGE up to a given one and returns its table.  Fails
    when no active cell has a usable label.
    """
    spark, pings, given, wanted = journal.spark, *[fingerprint(journal.spark, p) for p in (pings_path, labels_path, targets_path)]
    daily = journal.table("daily_activity", [pings], lambda: activity.daily_activity_of_pings(
        tables.read_parquet_checked(spark, pings_path, tables.PINGS)), lambda df: df.orderBy("hex_id", "day"))
    if until == "daily_activity":
        return daily
    featured = journal.table("cell_features", [journal.key("daily_activity")], lambda: activity.cell_features(daily))
    if until == "cell_features":
        return featured
    labelled = journal.table("features_with_labels", [journal.key("cell_features"), given], lambda: labels.features_with_labels(
        featured, tables.read_parquet_checked(spark, labels_path, tables.CELL_LABELS)), lambda df: df)
    if until == "features_with_labels":
        return labelled
    targets = journal.table("targets_with_features", [journal.key("cell_features"), wanted], lambda: labels.targets_with_features(
        ordered_targets(spark, targets_path), featured), lambda df: df.orderBy(*TARGET_ORDER).select("hex_id", *FEATURES))
    if until == "targets_with_features":
        return targets

    def scored() -> DataFrame:
        model = fit_on_split(usable_rows(labelled)).model
        return forest.clipped_score(model, targets, LABEL).select("hex_id", LABEL, *TARGET_ORDER)

    return saved_predictions(journal, [journal.key("features_with_labels"), journal.key("targets_with_features"),
                                       forest.PREDICTION_FOREST], scored)


def usable_rows(labelled: DataFrame) -> DataFrame:
    """The rows with a label; fails if there are none."""
    rows = labelled.where(F.col(LABEL).isNotNull())
    if rows.isEmpty():
        raise NoTrainingRows("no active cell has a usable label")
    return rows


def _area_files(data_dir: str) -> list[str]:
    return [tables.table_path(data_dir, name) for name in ("area_pings", "cell_labels", "cell_targets")]


def predict_single_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features from raw pings, one forest on the labelled cells, clipped
    predictions for every target row, written as CSV in target order.

    Fails when no active cell carries a usable label.  Run again on the same
    out_dir, it goes on after the last finished stage.
    """
    return single_stage_job(StageJournal(spark, _out(spark, "predict_single_stage", out_dir)), *_area_files(data_dir))


def evaluate_single_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out error of the single-stage forest on its own tenth."""
    journal = StageJournal(spark, _out(spark, "evaluate_single_stage", out_dir))
    stage = fit_on_split(usable_rows(single_stage_job(journal, *_area_files(data_dir), until="features_with_labels")))
    return _metric_frame(spark, [(stage.n_train, stage.n_validation, stage.rmse)],
                         [("n_train", LongType()), ("n_validation", LongType()), ("rmse", DoubleType())])


def _metric_frame(spark: SparkSession, rows: list[tuple], fields: list[tuple]) -> DataFrame:
    schema = StructType([StructField(n, t, True) for n, t in fields])
    return spark.createDataFrame(rows, schema)


# Two-stage self-training ----------------------------------------------------

def two_stage_predictions(journal: StageJournal, featured: DataFrame, label_rows: DataFrame, targets: DataFrame,
                          sources: list, settings: ForestSettings = forest.PREDICTION_FOREST) -> DataFrame:
    """Self-training from given per-cell features; every stage is saved and reused when the job runs again.

    targets has hex_id and _target_file and _target_row, by which results are
    ordered.  sources stand for the features, the labels and the targets.
    """
    first, second = saved_self_training(journal, featured, label_rows, sources[:2], settings)
    saved_stage_one_scores(journal, [sources[0], sources[2]], first, targets, featured)
    return saved_predictions(journal, [sources[0], sources[2], journal.key("stage_two_forest")],
                             lambda: predict_targets(second.model, targets, featured))


def _two_stage_from(journal: StageJournal, data_dir: str, featured: DataFrame) -> DataFrame:
    """two_stage_predictions for the saved labels and targets of data_dir, from the stage cell_features."""
    spark, (_, labels_path, targets_path) = journal.spark, _area_files(data_dir)
    return two_stage_predictions(
        journal, featured, tables.read_table(spark, data_dir, "cell_labels"), ordered_targets(spark, targets_path),
        [journal.key("cell_features"), fingerprint(spark, labels_path), fingerprint(spark, targets_path)])


def saved_features(journal: StageJournal, pings_path: str, resolution: int = activity.DEFAULT_RESOLUTION) -> DataFrame:
    """Exact per-cell features of a ping file, as a stage of a job."""
    return journal.table("cell_features", [fingerprint(journal.spark, pings_path), resolution], lambda: activity.cell_features(
        activity.daily_activity_of_pings(tables.read_parquet_checked(journal.spark, pings_path, tables.PINGS), resolution)))


def predict_two_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Self-training from raw pings: predictions for every target row."""
    journal = StageJournal(spark, _out(spark, "predict_two_stage", out_dir))
    return _two_stage_from(journal, data_dir, saved_features(journal, tables.table_path(data_dir, "pings")))


def predict_from_files(spark: SparkSession, pings_path: str, labels_path: str, targets_path: str,
                       out_dir: str | None = None, resolution: int = 8,
                       settings: ForestSettings = forest.PREDICTION_FOREST) -> DataFrame:
    """Self-training prediction on the caller's own files.

    Pings are Parquet; labels (hex_id, cost_of_living) and targets (hex_id) are
    CSV with a header, in which other columns are ignored.  Fails on a missing
    column or a label that is no number.  Predictions, each stage's validation
    error and the side files go to out_dir; run again on it, the job reuses
    every stage whose files and settings are the same.
    """
    journal = StageJournal(spark, _out(spark, "predict_from_files", out_dir))
    label_rows = tables.read_csv_checked(spark, labels_path, tables.CELL_LABELS)
    targets = tables.read_csv_checked(spark, targets_path, StructType([StructField("hex_id", StringType())]),
                                      position=("_target_file", "_target_row"))
    featured = saved_features(journal, pings_path, resolution)
    return two_stage_predictions(journal, featured, label_rows, tables.materialize(targets), [
        journal.key("cell_features"), fingerprint(spark, labels_path), fingerprint(spark, targets_path)], settings)


def compare_training_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of the plain mean, one forest and self-training on the same held-out cells.

    A seeded tenth of the labelled active cells is held out with all label rows;
    for every fit these cells are unlabelled.
    """
    out = _out(spark, "compare_training_stages", out_dir)
    feats = jobs.cell_features_from_pings(spark, tables.read_table(spark, data_dir, "area_pings"), out)
    label_rows = tables.materialize(tables.read_table(spark, data_dir, "cell_labels"))
    usable = tables.materialize(labels.features_with_labels(feats, label_rows).where(F.col(LABEL).isNotNull()))
    cells = sampling.holdout_split(usable.select("hex_id").distinct())
    held_cells = tables.materialize(cells.where("is_validation").select("hex_id"))
    n_cells, n_held = cells.count(), held_cells.count()
    if n_cells < 2:
        raise NoTrainingRows("fewer than two active cells have a usable label")
    held = usable.join(held_cells, "hex_id", "left_semi")
    fit_rows = usable.join(held_cells, "hex_id", "left_anti")
    fit_labels = label_rows.join(held_cells, "hex_id", "left_anti")
    mean = fit_rows.agg(F.avg(LABEL)).first()[0]
    single = fit_on_split(fit_rows)
    _, second = self_training(labels.labels_with_features(fit_labels, feats), feats, fit_labels)
    errors = {"mean": forest.rmse_of(held.withColumn("score", F.lit(mean))),
              "single_stage": forest.rmse_of(forest.score(single.model, held)),
              "two_stage": forest.rmse_of(forest.score(second.model, held))}
    return _metric_frame(spark, [(method, n_cells - n_held, n_held, rmse) for method, rmse in errors.items()],
                         [("method", StringType()), ("n_fit_cells", LongType()), ("n_heldout_cells", LongType()),
                          ("rmse", DoubleType())])


def targets_stage_one_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The self-training job's side file of targets with their stage-one score."""
    journal = StageJournal(spark, _out(spark, "targets_stage_one_dump", out_dir))
    featured = saved_features(journal, tables.table_path(data_dir, "pings"))
    _, labels_path, targets_path = _area_files(data_dir)
    sources = [journal.key("cell_features"), fingerprint(spark, labels_path)]
    rows = journal.table("labels_with_features", sources, lambda: labels.labels_with_features(
        tables.read_table(spark, data_dir, "cell_labels"), featured))
    first = saved_fit(journal, "stage_one_forest", [journal.key("labels_with_features")], rows, forest.PREDICTION_FOREST)
    return saved_stage_one_scores(journal, [journal.key("cell_features"), fingerprint(spark, targets_path)], first,
                                  ordered_targets(spark, targets_path), featured)


def predict_two_stage_batched(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              batch_rows: int = jobs.DEFAULT_BATCH_ROWS) -> DataFrame:
    """Self-training on features from fixed-size ingest batches, as the low-memory job runs."""
    journal = StageJournal(spark, _out(spark, "predict_two_stage_batched", out_dir))
    pings = fingerprint(spark, tables.table_path(data_dir, "pings"))
    partials = journal.table("batched_partials", [pings, batch_rows], lambda: activity.batched_daily_partials(
        tables.read_table(spark, data_dir, "pings"), batch_rows))
    featured = journal.table("cell_features", [journal.key("batched_partials")], lambda: activity.batched_features(partials))
    return _two_stage_from(journal, data_dir, featured)


def features_of_partials(journal: StageJournal, data_dir: str) -> DataFrame:
    """Per-cell features from saved daily partials, as a stage of a job."""
    path = tables.table_path(data_dir, "daily_partials")
    return journal.table("cell_features", [fingerprint(journal.spark, path)], lambda: activity.features_from_partials(
        tables.read_table(journal.spark, data_dir, "daily_partials")))


def predict_two_stage_from_partials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Self-training restarted from saved daily partials."""
    journal = StageJournal(spark, _out(spark, "predict_two_stage_from_partials", out_dir))
    return _two_stage_from(journal, data_dir, features_of_partials(journal, data_dir))


def retrain_from_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-stage self-training with 500-tree forests from saved features; one row per stage."""
    journal = StageJournal(spark, _out(spark, "retrain_from_features", out_dir))
    stages = saved_self_training(
        journal, tables.read_table(spark, data_dir, "hex_features"), tables.read_table(spark, data_dir, "cell_labels"),
        [fingerprint(spark, tables.table_path(data_dir, name)) for name in ("hex_features", "cell_labels")], forest.RETRAIN_FOREST)
    return _metric_frame(spark, [(i, s.n_train, s.n_validation, s.rmse) for i, s in enumerate(stages, 1)],
                         [("stage", IntegerType()), ("n_train", LongType()), ("n_validation", LongType()), ("rmse", DoubleType())])


def predict_from_saved_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One forest on the labelled saved features; predictions for every target row."""
    journal = StageJournal(spark, _out(spark, "predict_from_saved_features", out_dir))
    featured = tables.read_table(spark, data_dir, "hex_features")
    paths = [tables.table_path(data_dir, name) for name in ("hex_features", "cell_labels", "cell_targets")]

    def scored() -> DataFrame:
        labelled = labels.features_with_labels(featured, tables.read_table(spark, data_dir, "cell_labels"))
        return predict_targets(fit_on_split(usable_rows(labelled)).model, ordered_targets(spark, paths[2]), featured)

    return saved_predictions(journal, [*[fingerprint(spark, p) for p in paths], forest.PREDICTION_FOREST], scored)


# Model building blocks on saved features -------------------------------------

def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.labels_with_features(tables.read_table(spark, data_dir, "cell_labels"),
                                       tables.read_table(spark, data_dir, "hex_features"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as a three-number feature array and a label."""
    return forest.feature_vectors(_training_rows(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the seeded 90/10 validation flag."""
    return sampling.holdout_split(_training_rows(spark, data_dir)).select(
        "hex_id", *FEATURES, LABEL, "is_validation")


def _fitting_part(rows: DataFrame) -> DataFrame:
    return sampling.holdout_split(rows).where(~F.col("is_validation")).select("hex_id", *FEATURES, LABEL)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitting part of the training rows cut into five seeded folds."""
    return sampling.kfold_assign(_fitting_part(_training_rows(spark, data_dir))).select(
        "hex_id", *FEATURES, LABEL, "fold")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the fitting part and describe each tree."""
    model = forest.fit_forest(_fitting_part(_training_rows(spark, data_dir)))
    return spark.createDataFrame(forest.describe_trees(model), forest.TREE_SCHEMA)


def export_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nodes of the forest of forest_fit, saved as a table from which other tools can score cells.

    Rows whose feature is at most the threshold go to the left child.  A split node
    has no prediction; a leaf has nothing else besides its number of training rows.
    """
    model = forest.fit_forest(_fitting_part(_training_rows(spark, data_dir)))
    names = F.array(*map(F.lit, FEATURES))
    nodes = forest.saved_nodes(spark, model).select(
        "tree", "node", F.get(names, F.col("feature")).alias("feature"), "threshold", "left", "right", "n_rows",
        F.when(F.col("left").isNull(), F.col("prediction")).alias("prediction"))
    path = tables.write_parquet(nodes, f"{_out(spark, 'export_forest', out_dir)}/nodes")
    return spark.read.parquet(path)


def score_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped prediction for every saved feature row."""
    model = forest.fit_forest(_fitting_part(_training_rows(spark, data_dir)))
    return forest.clipped_score(model, tables.read_table(spark, data_dir, "hex_features")).select(
        "hex_id", LABEL)


def _parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def cross_validated_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold validation error of the prediction forest's settings."""
    folded = tables.materialize(sampling.kfold_assign(_fitting_part(_training_rows(spark, data_dir))))
    scores = forest.fold_scores(folded, [forest.PREDICTION_FOREST], parallelism=_parallelism(spark))
    rows = [(f, n, m) for f, n, m in scores[forest.PREDICTION_FOREST.forest_key()]]
    return _metric_frame(spark, rows, [("fold", IntegerType()), ("n_validation", LongType()),
                                       ("mse", DoubleType())])


# Tuning ------------------------------------------------------------------------

CANDIDATE_FIELDS = [("n_estimators", IntegerType()), ("max_depth", IntegerType()),
                    ("min_samples_split", IntegerType()), ("min_samples_leaf", IntegerType()),
                    ("max_features", StringType())]


def _candidate_values(c: ForestSettings) -> tuple:
    return (c.n_estimators, c.max_depth, c.min_samples_split, c.min_samples_leaf, c.max_features)


def tuning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows from saved partials: every label row with summed partial features."""
    feats = activity.features_from_partials(tables.read_table(spark, data_dir, "daily_partials"))
    return labels.labels_with_features(tables.read_table(spark, data_dir, "cell_labels"), feats)


def grid_search(spark: SparkSession, fitting: DataFrame, grid: list[ForestSettings]) -> dict[tuple, list[tuple[int, int, float]]]:
    """Fold scores of every grid candidate on the fitting part of the rows, as {forest_key: [(fold, n, mse)]}."""
    folded = tables.materialize(sampling.kfold_assign(fitting))
    return forest.fold_scores(folded, grid, parallelism=_parallelism(spark))


def grid_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate's validation MSE on every fold (216 x 5 rows)."""
    grid = forest.tuning_grid()
    scores = grid_search(spark, tables.materialize(_fitting_part(tuning_rows(spark, data_dir))), grid)
    rows = [(*_candidate_values(c), f, n, m) for c in grid for f, n, m in scores[c.forest_key()]]
    return _metric_frame(spark, rows, [*CANDIDATE_FIELDS, ("fold", IntegerType()),
                                       ("n_validation", LongType()), ("mse", DoubleType())])


SCORED_FIELDS = StructType([StructField(n, t) for n, t in [("candidate", IntegerType()), *CANDIDATE_FIELDS, ("mean_mse", DoubleType())]])


def tune(journal: StageJournal, fitting: DataFrame, made_of: list, grid: list[ForestSettings]) -> tuple[DataFrame, Row]:
    """(mean error of every candidate, the best one's row) from a grid search, as the stage candidate_errors.

    fitting is the part of the rows to fit on.  Ties go to the first candidate.
    """

    def search() -> DataFrame:
        scores = grid_search(journal.spark, fitting, grid)
        folds = [scores[c.forest_key()] for c in grid]
        means = [(i, *_candidate_values(c), sum(m for _, _, m in f) / len(f)) for i, (c, f) in enumerate(zip(grid, folds))]
        return journal.spark.createDataFrame(pa.table(list(map(pa.array, zip(*means))), SCORED_FIELDS.names), SCORED_FIELDS)

    scored = journal.table("candidate_errors", [*made_of, grid], search, lambda df: df.orderBy("candidate"))
    return scored, scored.orderBy(F.nanvl("mean_mse", F.lit(float("inf"))), "candidate").first()


def tune_from_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean five-fold MSE of every grid candidate; the best one is marked, and refitted on all fitting rows."""
    journal = StageJournal(spark, _out(spark, "tune_from_daily", out_dir))
    scored, best, _ = _tuned_forest(journal, data_dir)
    return scored.select(*[n for n, _ in CANDIDATE_FIELDS], "mean_mse", (F.col("candidate") == best).alias("is_best"))


def saved_fitting_part(journal: StageJournal, made_of: list, rows: Callable[[], DataFrame]) -> DataFrame:
    """The 90% part of rows as a stage of a job, on which it tunes and then fits."""
    return journal.table("fitting_rows", made_of, lambda: _fitting_part(rows()))


def _tuned_forest(journal: StageJournal, data_dir: str) -> tuple[DataFrame, int, RandomForestRegressionModel | DataFrame]:
    """The candidates' errors, the best one, and its forest, from saved partials and labels."""
    sources = [fingerprint(journal.spark, tables.table_path(data_dir, name)) for name in ("daily_partials", "cell_labels")]
    rows = journal.table("labels_with_features", sources, lambda: tuning_rows(journal.spark, data_dir))
    fitting, grid = saved_fitting_part(journal, [journal.key("labels_with_features")], lambda: rows), forest.tuning_grid()
    scored, best = tune(journal, fitting, [journal.key("fitting_rows")], grid)
    settings = grid[best["candidate"]]

    def refit(path: str) -> dict:
        forest.save_model(forest.grow_forest(fitting, settings), path)
        return {"settings": dict(zip([n for n, _ in CANDIDATE_FIELDS], _candidate_values(settings))), "mean_mse": best["mean_mse"]}

    entry = journal.step("best_forest", [journal.key("fitting_rows"), settings], refit)
    return scored, best["candidate"], forest.load_model(journal.spark, entry["path"])


def refit_best_and_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune on saved partials, refit the winner, and predict every target row."""
    journal = StageJournal(spark, _out(spark, "refit_best_and_predict", out_dir))
    _, _, model = _tuned_forest(journal, data_dir)
    featured, path = features_of_partials(journal, data_dir), tables.table_path(data_dir, "cell_targets")
    return saved_predictions(journal, [journal.key("best_forest"), journal.key("cell_features"), fingerprint(spark, path)],
                             lambda: predict_targets(model, ordered_targets(spark, path), featured))


def tune_and_retrain_from_files(spark: SparkSession, features_path: str, labels_path: str, out_dir: str | None = None,
                                grid: list[ForestSettings] | None = None) -> DataFrame:
    """Tune the forest on the caller's own files and grid, then retrain both stages with the winning settings.

    Features (hex_id and FEATURES) and labels (hex_id, cost_of_living) are CSV with a
    header, in which other columns are ignored.  Fails on a missing column or a label
    that is no number.  Returns each stage's settings and validation error; every
    candidate's mean error and the forests are saved in out_dir.
    """
    journal, grid = StageJournal(spark, _out(spark, "tune_and_retrain", out_dir)), grid or forest.tuning_grid()
    featured = tables.materialize(tables.read_csv_checked(spark, features_path, tables.HEX_FEATURES))
    label_rows = tables.materialize(tables.read_csv_checked(spark, labels_path, tables.CELL_LABELS))
    sources = [fingerprint(spark, features_path), fingerprint(spark, labels_path)]
    fitting = saved_fitting_part(journal, sources, lambda: labels.labels_with_features(label_rows, featured))
    _, best = tune(journal, fitting, [journal.key("fitting_rows")], grid)
    settings = grid[best["candidate"]]
    stages = saved_self_training(journal, featured, label_rows, sources, settings, forest.grow_forest)
    return _metric_frame(spark, [(i, *_candidate_values(settings)[:4], s.n_train, s.n_validation, s.rmse) for i, s in enumerate(stages, 1)],
                         [("stage", IntegerType()), *CANDIDATE_FIELDS[:4], ("n_train", LongType()), ("n_validation", LongType()), ("rmse", DoubleType())])

"""Random-forest regression of the cost-of-living index on cell activity.

The model is Spark MLlib's ``RandomForestRegressor``.  Its settings are
stated the way a scikit-learn user states them (trees, maximum depth, rows
needed to split, rows per leaf, features tried per split) and translated:

* MLlib has no "rows needed to split".  Forests are fitted with the leaf size
  alone, and then every node with too few rows becomes a leaf (see ``prune``).
* ``sqrt`` and ``log2`` of 3 features round down to 1 feature per split;
  MLlib would round up to 2, so the count is passed explicitly.
* An unlimited depth becomes MLlib's maximum of 30; a warning tells when a tree
  of a fitted model reaches it.

Tuning needs many thousand deep trees, which would fill the driver; there, tasks grow
the trees under the same rules (see ``trees``), and a forest is a table of nodes.

MLlib draws bootstrap weights by partition and splits nodes in groups that fit
its budget for statistics.  So the training rows are laid out by their seeded
position in a number of partitions set by their count, and the budget is fixed;
the same input and seed then give the same trees on any cluster.
"""

from __future__ import annotations

import itertools
import math
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hexpulse.functions.columns import clip_unit
from hexpulse.operators import trees
from hexpulse.operators.sampling import shuffle_order, with_ordinal
from hexpulse.sources.tables import path_exists, run_dir

FEATURES = ["device_count", "record_count", "unique_days"]
LABEL = "cost_of_living"
MLLIB_MAX_DEPTH = 30
# Training rows per fit partition; the count follows the data, not the
# cluster, so the same input always gets the same layout and trees.
ROWS_PER_FIT_PARTITION = 50_000
# Memory for split statistics in each task of a fit; part of what decides the trees.
STATISTICS_MB = 64


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters; the defaults are those of the prediction jobs."""

    n_estimators: int = 300
    max_depth: int | None = 10
    min_samples_split: int = 10
    min_samples_leaf: int = 2
    max_features: str = "sqrt"
    seed: int = 42

    def features_per_split(self, n_features: int = len(FEATURES)) -> int:
        if self.max_features == "sqrt":
            return max(1, int(math.sqrt(n_features)))
        if self.max_features == "log2":
            return max(1, int(math.log2(n_features)))
        return max(1, min(n_features, int(self.max_features)))

    def rows_to_split(self) -> int:
        """Rows that a node needs to be split: two leaves' worth at least."""
        return max(self.min_samples_split, 2 * self.min_samples_leaf)

    def mllib_depth(self) -> int:
        return MLLIB_MAX_DEPTH if self.max_depth is None else min(self.max_depth, MLLIB_MAX_DEPTH)

    def forest_key(self) -> tuple[int, int, int, int, int]:
        """Settings that give the same forest share this key."""
        return (self.n_estimators, self.mllib_depth(), self.rows_to_split(), self.min_samples_leaf, self.features_per_split())

    def estimator(self, features_col: str = "features", label_col: str = LABEL) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=features_col, labelCol=label_col, predictionCol="prediction",
            numTrees=self.n_estimators, maxDepth=self.mllib_depth(),
            minInstancesPerNode=self.min_samples_leaf,
            featureSubsetStrategy=str(self.features_per_split()),
            maxBins=256, impurity="variance", bootstrap=True, subsamplingRate=1.0,
            cacheNodeIds=True, maxMemoryInMB=STATISTICS_MB, seed=self.seed)


PREDICTION_FOREST = ForestSettings()
RETRAIN_FOREST = replace(PREDICTION_FOREST, n_estimators=500)

# Tuning grid: trees, maximum depth (None = unlimited), rows to split, rows per
# leaf, features per split; candidates are numbered in this nesting order.
GRID_TREES = (100, 300, 500, 1000)
GRID_DEPTHS = (10, 20, None)
GRID_SPLITS = (2, 5, 10)
GRID_LEAVES = (1, 2, 4)
GRID_FEATURES = ("sqrt", "log2")


def tuning_grid(seed: int = 42) -> list[ForestSettings]:
    return [ForestSettings(t, d, s, l, f, seed) for t, d, s, l, f in itertools.product(
        GRID_TREES, GRID_DEPTHS, GRID_SPLITS, GRID_LEAVES, GRID_FEATURES)]


_FILLED = [f"_filled_{c}" for c in FEATURES]


def _assembler(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")


def assemble(rows: DataFrame) -> DataFrame:
    """Add the unscaled feature vector [device_count, record_count, unique_days]."""
    return _assembler(FEATURES).transform(rows.withColumns({c: F.col(c).cast("double") for c in FEATURES}))


def feature_vectors(rows: DataFrame) -> DataFrame:
    """Training rows as (hex_id, features array<double>, label)."""
    return assemble(rows).select(
        "hex_id", vector_to_array("features").alias("features"), F.col(LABEL).alias("label"))


def fit_partitions(n_rows: int) -> int:
    return max(1, math.ceil(n_rows / ROWS_PER_FIT_PARTITION))


def prepare(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows in a fixed layout, with the feature vector.

    Rows go to partitions by their seeded position, so copies of one cell
    spread over all of them.  The result is cached because a tuning run fits
    many forests on the same rows.
    """
    cols = ["hex_id", *FEATURES, LABEL]
    if partitions is None:
        partitions = fit_partitions(rows.count())
    placed = with_ordinal(rows.select(*cols), shuffle_order(cols), "_position")
    return assemble(placed.repartition(partitions, "_position").sortWithinPartitions("_position")).cache()


def fit_prepared(prepared: DataFrame, settings: ForestSettings = PREDICTION_FOREST) -> RandomForestRegressionModel:
    model = settings.estimator().fit(prepared)
    if settings.rows_to_split() > 2 * settings.min_samples_leaf:
        model = prune(prepared.sparkSession, model, settings.rows_to_split())
    if settings.max_depth is None and any(tree.depth >= MLLIB_MAX_DEPTH for tree in model.trees):
        warnings.warn(f"a tree of unlimited depth was stopped at {MLLIB_MAX_DEPTH} levels", stacklevel=2)
    return model


def fit_forest(train_rows: DataFrame, settings: ForestSettings = PREDICTION_FOREST,
               partitions: int | None = None) -> RandomForestRegressionModel:
    """Fit the forest on rows holding the three features and the label."""
    prepared = prepare(train_rows, partitions)
    try:
        return fit_prepared(prepared, settings)
    finally:
        prepared.unpersist()


def score(model: RandomForestRegressionModel | DataFrame, rows: DataFrame, out: str = "score") -> DataFrame:
    """Add the unclipped prediction of a model, or of a table of nodes; missing features are read as 0."""
    filled = rows.withColumns({f: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                               for f, c in zip(_FILLED, FEATURES)})
    keep = rows.columns
    if isinstance(model, DataFrame):
        return _scored_by_nodes(model, filled, "_mean").select(*[F.col(c) for c in keep], F.col("_mean").alias(out))
    return model.transform(_assembler(_FILLED).transform(filled)).select(
        *[F.col(c) for c in keep], F.col("prediction").alias(out))


def clipped_score(model: RandomForestRegressionModel | DataFrame, rows: DataFrame, out: str = LABEL) -> DataFrame:
    """Prediction clamped to [0, 1] under the name out; feature columns keep their values."""
    s = score(model, rows, "_score")
    return s.select(*[c for c in rows.columns if c != out], clip_unit("_score").alias(out))


def mse(scored: DataFrame, label_col: str = LABEL, score_col: str = "score") -> float:
    return RegressionEvaluator(labelCol=label_col, predictionCol=score_col,
                               metricName="mse").evaluate(scored)


def rmse_of(scored: DataFrame, label_col: str = LABEL, score_col: str = "score") -> float:
    return RegressionEvaluator(labelCol=label_col, predictionCol=score_col,
                               metricName="rmse").evaluate(scored)


TREE_SCHEMA = StructType([StructField("tree", IntegerType(), False),
                          StructField("depth", IntegerType(), False),
                          StructField("n_leaves", IntegerType(), False)])


def describe_trees(model: RandomForestRegressionModel) -> list[tuple[int, int, int]]:
    """(tree, depth, leaves) of each tree; a binary tree of n nodes has (n + 1) / 2 leaves."""
    return [(i, int(t.depth), int((t.numNodes + 1) // 2)) for i, t in enumerate(model.trees)]


def saved_nodes(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """The model's nodes: (tree, node, feature, threshold, left, right, n_rows, prediction).

    Children are named by their number in the tree, and are null for a leaf, as are
    feature (its place in FEATURES) and threshold.  Every node has the mean of its rows.
    """
    path = run_dir(spark, "forest")
    model.write().save(path)
    inner = lambda c: F.when(F.col("nodeData.leftChild") >= 0, c)
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"), inner(F.col("nodeData.split.featureIndex")).alias("feature"),
        inner(F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"), inner(F.col("nodeData.leftChild")).alias("left"),
        inner(F.col("nodeData.rightChild")).alias("right"), F.col("nodeData.rawCount").alias("n_rows"), "nodeData.prediction")


def prune(spark: SparkSession, model: RandomForestRegressionModel, rows_to_split: int) -> RandomForestRegressionModel:
    """The model with every node of fewer training rows than rows_to_split turned into a leaf.

    The saved trees are rewritten, one group of nodes for each tree, and read back.
    """
    path = run_dir(spark, "forest")
    model.write().save(f"{path}/fitted")
    spark.read.text(f"{path}/fitted/metadata").coalesce(1).write.text(f"{path}/pruned/metadata")
    spark.read.parquet(f"{path}/fitted/treesMetadata").write.parquet(f"{path}/pruned/treesMetadata")
    saved = spark.read.parquet(f"{path}/fitted/data")

    def renumber(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("id", ignore_index=True)
        split = nodes["left"].ge(0) & nodes["rows"].ge(rows_to_split)
        kept = np.zeros(len(nodes), bool)
        # A node never has more rows than its parent, so whatever is above a split node is split too.
        kept[[0, *nodes["left"][split], *nodes["right"][split]]] = True
        number = np.cumsum(kept) - 1
        for child in ("left", "right"):
            nodes[child] = np.where(split, number[nodes[child]], -1)
        return nodes.assign(number=number)[kept][["treeID", "id", "number", "left", "right"]]

    fields = saved.select("treeID", "nodeData.id", F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
                          F.col("nodeData.rawCount").alias("rows"))
    kept = fields.groupBy("treeID").applyInPandas(renumber, "treeID int, id int, number int, left int, right int")
    node = F.col("nodeData").withField("id", F.col("number")).withField("leftChild", F.col("left")).withField("rightChild", F.col("right"))
    (saved.withColumn("id", F.col("nodeData.id")).join(kept, ["treeID", "id"]).select("treeID", node.alias("nodeData"))
     .write.parquet(f"{path}/pruned/data"))
    return RandomForestRegressionModel.load(f"{path}/pruned")


#: Trees, and different rows, that one task scores.
TREES_TOGETHER, ROWS_TOGETHER = 100, 5000
#: Training rows, at most, from which a task grows whole trees.  MLlib, which spreads the rows, fits more.
ROWS_TO_GROW = 1_000_000
#: Trees of one forest that a task grows, and later scores.
TREES_GROWN = 25


def _placed(rows: DataFrame, *more: str) -> DataFrame:
    """Training rows with _place, by which tasks sort them; rows of one place differ in their values or not at all."""
    return rows.select(shuffle_order(["hex_id"])[0].alias("_place"), *FEATURES, LABEL, *more)


def grow_forest(rows: DataFrame, settings: ForestSettings = PREDICTION_FOREST) -> DataFrame:
    """A forest fitted on rows as a saved table of nodes, as from saved_nodes; tasks grow some trees each.

    No model comes to the driver, and an unlimited depth has no limit.  MLlib fits the forest
    if there are more than ROWS_TO_GROW rows.  score takes the table as it takes a model.
    """
    if not 0 < rows.count() <= ROWS_TO_GROW:
        return saved_nodes(rows.sparkSession, fit_forest(rows, settings))
    groups = math.ceil(settings.n_estimators / TREES_GROWN)
    n_trees, seed, depth = settings.n_estimators, settings.seed, settings.max_depth
    limits = settings.min_samples_leaf, settings.features_per_split(), settings.rows_to_split()

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["group"].iloc[0]) * TREES_GROWN
        x, y = trees.in_order(rows, FEATURES, LABEL)
        return trees.grow(x, y, np.arange(first, min(first + TREES_GROWN, n_trees)), seed, len(y) if depth is None else depth, *limits)

    path = run_dir(rows.sparkSession, "forest")
    dealt = _placed(rows).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt.repartition(groups, "group").groupBy("group").applyInPandas(grow, trees.NODES).write.parquet(path)
    return rows.sparkSession.read.schema(trees.NODES).parquet(path)


def _scored_by_nodes(nodes: DataFrame, filled: DataFrame, out: str) -> DataFrame:
    """Add the mean prediction of the trees for the columns _FILLED; groups of trees meet all different rows in tasks."""
    rows = filled.select(*_FILLED).distinct()
    parts = max(1, math.ceil(rows.count() / ROWS_TO_GROW))
    nodes = nodes.withColumn("group", F.floor(F.col("tree") / TREES_GROWN))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*_FILLED), F.lit(parts))).crossJoin(F.broadcast(nodes.select(F.col("group").alias("trees")).distinct()))
    nodes = nodes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def sums(nodes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=[*_FILLED, "total", "n"])
        # No node is deeper than there are nodes, and none has fewer than 0 rows: the trees stay whole.
        total = trees.staged_sums(nodes, rows[_FILLED].to_numpy(float), [len(nodes)], [0])[:, 0]
        return rows[_FILLED].assign(total=total, n=nodes["tree"].nunique())

    kinds = ", ".join(f"{c} double" for c in _FILLED)
    found = nodes.groupBy("group", "part").cogroup(rows.groupBy("trees", "part")).applyInPandas(sums, f"{kinds}, total double, n long")
    return filled.join(found.groupBy(*_FILLED).agg((F.sum("total") / F.sum("n")).alias(out)), _FILLED)


def save_model(model: RandomForestRegressionModel | DataFrame, path: str) -> None:
    """Save a fitted model, or a forest's table of nodes, in the folder path."""
    if isinstance(model, DataFrame):
        model.write.parquet(f"{path}/nodes")
    else:
        model.write().save(f"{path}/model")


def load_model(spark: SparkSession, path: str) -> RandomForestRegressionModel | DataFrame:
    """What save_model saved."""
    if path_exists(spark, f"{path}/nodes"):
        return spark.read.schema(trees.NODES).parquet(f"{path}/nodes")
    return RandomForestRegressionModel.load(f"{path}/model")


def _tree_bounds(tree_counts: list[int]) -> list[int]:
    return sorted({*tree_counts, *range(0, max(tree_counts), TREES_TOGETHER)})


def staged_errors(model: RandomForestRegressionModel, held: DataFrame, tree_counts: list[int],
                  depths: list[int], splits: list[int]) -> dict[tuple[int, int, int], float]:
    """Mean squared error on held for each number of trees, maximum depth and number of rows needed to split.

    A forest of n trees is the first n trees of the model, and smaller trees are the
    model's trees cut where they get too deep or have too few rows.  Groups of trees
    meet groups of rows in tasks, and only the errors come to the driver.
    """
    bounds = _tree_bounds(tree_counts)
    group = lambda tree: F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= tree))  # up to bounds[group]
    distinct = held.groupBy(*FEATURES, LABEL).agg(F.count(F.lit(1)).alias("n"))
    parts = max(1, math.ceil(held.count() / ROWS_TOGETHER))
    rows = distinct.withColumn("part", F.pmod(F.xxhash64(*FEATURES), F.lit(parts))).withColumn(
        "trees", F.explode(F.sequence(F.lit(1), F.lit(len(bounds) - 1))))
    nodes = saved_nodes(held.sparkSession, model).withColumn("trees", group(F.col("tree"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def sums(nodes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = [*FEATURES, LABEL, "n", "trees", "setting", "total"]
        if not len(rows) or not len(nodes):
            return pd.DataFrame(columns=columns)
        totals = trees.staged_sums(nodes, rows[FEATURES].to_numpy(float), depths, splits)
        return pd.concat([rows.assign(setting=setting, total=total) for setting, total in enumerate(totals.T)])[columns]

    kinds = ", ".join(f"{c} {held.schema[c].dataType.simpleString()}" for c in (*FEATURES, LABEL))
    scored = nodes.groupBy("trees", "part").cogroup(rows.groupBy("trees", "part")).applyInPandas(
        sums, f"{kinds}, n long, trees int, setting int, total double")
    mean = lambda count: F.sum(F.when(F.col("trees") <= bounds.index(count), F.col("total"))) / count
    scores = scored.groupBy(*FEATURES, LABEL, "n", "setting").agg(*[mean(c).alias(f"of_{c}") for c in tree_counts])
    error = lambda count: F.sum(F.col("n") * (F.col(f"of_{count}") - F.col(LABEL)) ** 2) / F.sum("n")
    errors = scores.groupBy("setting").agg(*[error(c).alias(f"of_{c}") for c in tree_counts]).collect()
    return {(count, depths[r["setting"] // len(splits)], splits[r["setting"] % len(splits)]): r[f"of_{count}"]
            for r in errors for count in tree_counts}


def grown_errors(folded: DataFrame, groups: list[list[ForestSettings]], folds: list[int]) -> dict[tuple[int, int], dict[tuple[int, int, int], float]]:
    """For each group of settings, by its number, and each fold, the errors as from staged_errors.

    The settings of a group share one forest for each fold.  All forests are one Spark job: each
    task gets the rows, grows some trees of one forest on the other folds and scores the fold with them.
    """
    stages = [[sorted({f(c) for c in group}) for f in (lambda c: c.n_estimators, ForestSettings.mllib_depth, ForestSettings.rows_to_split)]
              for group in groups]
    work = [(g, f, *some) for g, (counts, _, _) in enumerate(stages) for f in folds for some in itertools.pairwise(_tree_bounds(counts))]
    limits = [(group[0].seed, group[0].min_samples_leaf, group[0].features_per_split()) for group in groups]
    columns = ["group", "fold", "kind", "n", "label", "spread", "setting", "upto", "total"]

    def errors(rows: pd.DataFrame) -> pd.DataFrame:
        g, f, first, last = work[rows["work"].iloc[0]]
        _, depths, splits = stages[g]
        held = rows[rows["fold"] == f].astype({LABEL: float}).sort_values([*FEATURES, LABEL]).groupby(FEATURES)[LABEL]
        kinds = held.agg(n="size", label="mean", spread="var").reset_index()  # rows of like features
        if not len(kinds):
            return pd.DataFrame(columns=columns)
        x, y = trees.in_order(rows[rows["fold"] != f], FEATURES, LABEL)
        totals = trees.grown_sums(x, y, np.arange(first, last), *limits[g], kinds[FEATURES].to_numpy(float), depths, splits)
        spread = kinds["spread"].fillna(0) * (kinds["n"] - 1)  # squared distances from the mean label
        each = [np.tile(c, totals.shape[1]) for c in (np.arange(len(kinds)), kinds["n"], kinds["label"], spread)]
        setting = np.repeat(np.arange(totals.shape[1]), len(kinds))
        return pd.DataFrame(dict(zip(columns, [g, f, *each, setting, last, totals.T.ravel()])))

    # Several tasks copy the rows for each piece of work.
    dealt = _placed(folded, "fold").repartition(folded.sparkSession.sparkContext.defaultParallelism).withColumn(
        "work", F.explode(F.sequence(F.lit(0), F.lit(len(work) - 1))))
    sums = dealt.repartition(len(work), "work").groupBy("work").applyInPandas(
        errors, "group int, fold int, kind int, n long, label double, spread double, setting int, upto int, total double")
    counts = sorted({c.n_estimators for group in groups for c in group})
    scores = sums.groupBy("group", "fold", "setting", "kind").agg(
        *[F.first(c).alias(c) for c in ("n", "label", "spread")],
        *[(F.sum(F.when(F.col("upto") <= c, F.col("total"))) / c).alias(f"of_{c}") for c in counts])
    error = lambda c: F.sum(F.col("n") * (F.col(f"of_{c}") - F.col("label")) ** 2 + F.col("spread")) / F.sum("n")
    out: dict[tuple[int, int], dict[tuple[int, int, int], float]] = {}
    for r in scores.groupBy("group", "fold", "setting").agg(*[error(c).alias(f"of_{c}") for c in counts]).collect():
        of_group, depths, splits = stages[r["group"]]
        out.setdefault((r["group"], r["fold"]), {}).update({
            (c, depths[r["setting"] // len(splits)], splits[r["setting"] % len(splits)]): r[f"of_{c}"] for c in of_group})
    return out


def fold_scores(folded: DataFrame, candidates: list[ForestSettings], k: int = 5,
                parallelism: int = 3) -> dict[tuple, list[tuple[int, int, float]]]:
    """Validation MSE of each distinct setting on each of k folds.

    folded holds training rows with a fold column.  Candidates that differ only
    in their number of trees, their depth or the rows needed to split share one
    forest of the largest trees, grown and scored in tasks (see grown_errors).  If a fold
    has more than ROWS_TO_GROW training rows, MLlib fits its forests (see staged_errors)
    as concurrent Spark jobs from a thread pool, as Spark's own cross-validator does.
    An empty fold has no error (NaN).
    Returns {forest_key: [(fold, n_validation, mse), ...]} in fold order.
    """
    folded = folded.select("hex_id", *FEATURES, LABEL, "fold")
    groups: dict[tuple, list[ForestSettings]] = {}
    for c in candidates:
        groups.setdefault((c.min_samples_leaf, c.features_per_split(), c.seed), []).append(c)
    shared = list(groups.values())
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    small = [f for f in range(k) if 0 < sum(sizes.values()) - sizes.get(f, 0) <= ROWS_TO_GROW]
    found = grown_errors(folded, shared, small) if small else {}
    large = [f for f in range(k) if f not in small]
    train = {f: prepare(folded.where(F.col("fold") != f)) for f in large}
    held = {f: folded.where(F.col("fold") == f).cache() for f in large}

    def run(task):
        g, f = task
        members = shared[g]
        counts = sorted({c.n_estimators for c in members})
        depths = sorted({c.mllib_depth() for c in members})
        splits = sorted({c.rows_to_split() for c in members})
        largest = replace(max(members, key=lambda c: c.mllib_depth()), n_estimators=counts[-1], min_samples_split=2)
        return task, staged_errors(fit_prepared(train[f], largest), held[f], counts, depths, splits)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            found |= dict(pool.map(run, itertools.product(range(len(shared)), large)))
    finally:
        for frame in (*train.values(), *held.values()):
            frame.unpersist()
    return {c.forest_key(): [(f, int(sizes.get(f, 0)), found.get((g, f), {}).get((c.n_estimators, c.mllib_depth(), c.rows_to_split()), math.nan))
                             for f in range(k)] for g, members in enumerate(shared) for c in members}


def best_candidate(scores: DataFrame) -> DataFrame:
    """The candidate with the lowest mean fold MSE; ties go to the lower number.

    scores holds (candidate, fold, mse).  The mean is a grouped aggregate
    and the pick a one-row top-k, so only one row per candidate is ranked.
    """
    means = scores.groupBy("candidate").agg(F.avg("mse").alias("mean_mse"))
    return means.orderBy(F.col("mean_mse").asc(), F.col("candidate").asc()).limit(1).select(
        F.col("candidate").cast("int").alias("candidate"), "mean_mse")

"""Joining features to labels and targets, and the label bookkeeping of
self-training.

Every join is a left outer equi-join on the exact hex_id text.  None of them
checks key uniqueness, so a key present k times on the right yields k rows,
as a plain relational left join does.  Label and target tables are small
next to the features (they grow with the surveyed area, not with the pings),
but nothing here assumes it: Spark's adaptive planner picks a broadcast only
when the runtime size of a side allows it, and ``left_join`` keeps a key
copied many times on the right side from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexpulse.functions.columns import clip_unit, nan_to_null, normalized_cell

FEATURES = ["device_count", "record_count", "unique_days"]


def left_join(left: DataFrame, right: DataFrame, key: str = "hex_id") -> DataFrame:
    """left LEFT OUTER JOIN right on key, planned so a hot key can be split.

    Spark's adaptive skew handling splits only the preserved side of an
    outer join, so a key that the right side repeats very often (copied
    label or feature rows) would be joined in one task.  The same rows come
    from the inner join, whose skewed partitions can be split on either
    side, plus the left rows without a match, found against the distinct
    right keys (collapsed map-side before the shuffle) and given null right
    columns.  Left rows with a null key never match and keep null columns.
    """
    rest = [c for c in right.columns if c != key]
    shared = sorted(set(rest) & set(left.columns))
    if shared:
        raise ValueError(f"both sides of the join carry {shared}; rename one side first")
    matched = left.join(right, key, "inner")
    keys = right.select(key).distinct()
    nulls = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in rest]
    unmatched = left.join(keys, key, "left_anti").select(*left.columns, *nulls)
    return matched.unionByName(unmatched)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Labels with NaN read as missing."""
    return labels.select("hex_id", nan_to_null("cost_of_living").alias("cost_of_living"))


def features_with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Every feature row with its label(s); unlabelled cells keep a null label."""
    return left_join(features, clean_labels(labels)).select(
        "hex_id", *FEATURES, "cost_of_living")


def labels_with_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Training rows: every label row with its cell's features, gaps set to 0.

    Missing features and missing labels (null or NaN) both become 0, as the
    self-training job's first stage trains on them.
    """
    j = left_join(labels, features.select("hex_id", *FEATURES))
    return j.select(
        "hex_id",
        F.coalesce(nan_to_null("cost_of_living"), F.lit(0.0)).alias("cost_of_living"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FEATURES],
    )


def with_target_order(targets: DataFrame) -> DataFrame:
    """Targets with their stored position, to write results in target order."""
    return targets.select(
        "hex_id",
        F.col("_metadata.file_path").alias("_target_file"),
        F.col("_metadata.row_index").alias("_target_row"),
    )


def targets_with_features(targets: DataFrame, features: DataFrame) -> DataFrame:
    """Every target row (only hex_id is used) with its features, null when inactive."""
    cols = [c for c in targets.columns if c in ("hex_id", "_target_file", "_target_row")]
    return left_join(targets.select(*cols), features.select("hex_id", *FEATURES)).select(*cols, *FEATURES)


def scored_with_labels(scored: DataFrame, labels: DataFrame, score_col: str = "predicted") -> DataFrame:
    """Each scored row beside its true label(s); truth is null when unknown."""
    truth = clean_labels(labels).withColumnRenamed("cost_of_living", "truth")
    return left_join(scored, truth).select("hex_id", score_col, "truth")


def pseudo_labels(scored_features: DataFrame, labels: DataFrame, score_col: str = "score") -> DataFrame:
    """Second-stage rows: the true label when known, else the clipped score.

    Labels are not clipped; is_pseudo marks rows that took the score.  Cells
    with a label but no features do not appear.
    """
    truth = clean_labels(labels).withColumnRenamed("cost_of_living", "_truth")
    j = left_join(scored_features, truth)
    known = F.col("_truth").isNotNull()
    return j.select(
        "hex_id", *FEATURES,
        F.when(known, F.col("_truth")).otherwise(clip_unit(score_col)).alias("cost_of_living"),
        (~known).alias("is_pseudo"),
    )


def rmse(df: DataFrame, label_col: str = "cost_of_living", score_col: str = "score") -> DataFrame:
    """One row: the number of rows and root mean squared error of the scores."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col(label_col) - F.col(score_col), 2))).alias("rmse"),
    )


def pseudo_label_counts(features: DataFrame, labels: DataFrame) -> DataFrame:
    """How many second-stage rows carry true labels, how many pseudo labels,
    and the sizes of its 90/10 split."""
    rows = features_with_labels(features, labels)
    counts = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("cost_of_living").alias("n_true"),
    )
    n_val = F.ceil(F.col("n_rows") * F.lit(0.1)).cast("bigint")
    return counts.select(
        "n_rows", "n_true",
        (F.col("n_rows") - F.col("n_true")).alias("n_pseudo"),
        (F.col("n_rows") - n_val).alias("n_train"),
        n_val.alias("n_validation"),
    )


def label_coverage(labels: DataFrame, targets: DataFrame, features: DataFrame) -> DataFrame:
    """One row describing how labels and targets are covered by features.

    Label and target rows are stacked into one table, flagged by a left
    join to the distinct featured cells, and counted in one aggregation.
    """
    cells = features.select("hex_id").distinct().withColumn("_has", F.lit(True))
    stacked = (labels.select(F.lit("label").alias("_kind"), "hex_id",
                             nan_to_null("cost_of_living").alias("_value"))
               .unionByName(targets.select(F.lit("target").alias("_kind"), "hex_id",
                                           F.lit(None).cast("double").alias("_value"))))
    flagged = stacked.join(cells, "hex_id", "left")
    is_label = F.col("_kind") == "label"
    is_target = F.col("_kind") == "target"
    has = F.coalesce(F.col("_has"), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return flagged.agg(
        n(is_label).alias("label_rows"),
        F.countDistinct(F.when(is_label, F.col("hex_id"))).cast("bigint").alias("labelled_cells"),
        n(is_label & F.col("_value").isNotNull()).alias("usable_labels"),
        n(is_label & has).alias("labels_with_features"),
        n(is_target).alias("target_rows"),
        n(is_target & has).alias("targets_with_features"),
        n(is_label & (F.col("hex_id") != normalized_cell("hex_id"))).alias("unnormalised_ids"),
    )


def distinct_features(saved: DataFrame) -> DataFrame:
    """Saved features with exact copies collapsed."""
    return saved.dropDuplicates()


def feature_drift(saved: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Saved features next to features rebuilt from partials, cell by cell."""
    s = distinct_features(saved).select(
        "hex_id", *[F.col(c).alias(f"saved_{c}") for c in FEATURES], F.lit(True).alias("_s"))
    n = rebuilt.select(
        "hex_id", *[F.col(c).alias(f"new_{c}") for c in FEATURES], F.lit(True).alias("_n"))
    j = s.join(n, "hex_id", "full")
    status = (F.when(F.col("_s") & F.col("_n"), "both")
              .when(F.col("_s").isNotNull(), "saved_only").otherwise("new_only"))
    ratio = F.when(F.col("_s") & F.col("_n") & (F.col("saved_record_count") > 0),
                   F.col("new_record_count") / F.col("saved_record_count"))
    return j.select(
        "hex_id", "saved_device_count", "new_device_count", "saved_record_count",
        "new_record_count", "saved_unique_days", "new_unique_days",
        status.alias("status"), ratio.cast("double").alias("record_ratio"))


def refreshed_features(saved: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Upsert: cells with rebuilt features take them, all other saved cells keep theirs."""
    s = distinct_features(saved).select("hex_id", *FEATURES)
    new = rebuilt.select("hex_id", *FEATURES, F.lit("new").alias("source"))
    kept = s.join(rebuilt.select("hex_id"), "hex_id", "left_anti").withColumn("source", F.lit("saved"))
    return new.unionByName(kept)


def with_clipped(scored: DataFrame, score_col: str = "score", out: str = "clipped") -> DataFrame:
    """Add the score clamped to [0, 1]; null and NaN scores stay missing."""
    return scored.withColumn(out, clip_unit(score_col))

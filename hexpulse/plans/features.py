"""Feature jobs over the saved tables of a data folder.

Each public function here is one job: it takes the session and the folder
holding the tables (``pings.parquet``, ``daily_partials.parquet``, ...),
reads what it needs with the declared schemas, writes the files the job
is expected to leave behind into ``out_dir`` (a fresh folder under the
session's shared folder when not given), and returns the result as a
DataFrame.  Results are computed once: a written table is read back rather
than recomputed, which also cuts the lineage for later steps.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexpulse.functions.columns import DEFAULT_RESOLUTION, cell_id
from hexpulse.functions.columns import epoch_to_day as utc_day
from hexpulse.operators import activity, labels, quality
from hexpulse.operators.sampling import with_ordinal
from hexpulse.sources import tables
from hexpulse.sources.versioned import write_text

DEFAULT_BATCH_ROWS = 18_000_000


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or tables.run_dir(spark, job)


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "pings")


def write_report(spark: SparkSession, path: str, report: dict) -> dict:
    """Save a small job report (counts, errors) as one JSON document."""
    write_text(spark, path, json.dumps(report, sort_keys=True))
    return report


# Scalar steps --------------------------------------------------------------

def ping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the ping input, and rows that carry a device id."""
    return _pings(spark, data_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("device_id").cast("bigint").alias("n_with_device"))


def assign_cells(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Every ping with the H3 cell of its coordinates (null when unplaceable)."""
    return _pings(spark, data_dir).select(
        "device_id", "lat", "lon", "timestamp", cell_id("lat", "lon", resolution).alias("hex_id"))


def epoch_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping with the UTC calendar day of its epoch-second timestamp."""
    return _pings(spark, data_dir).select("device_id", "timestamp", utc_day("timestamp").alias("day"))


# Ingest ------------------------------------------------------------------

def ingest(spark: SparkSession, pings: DataFrame, out_dir: str,
           resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Validate pings; quarantine invalid rows with the first failed rule and
    land valid rows with hex_id and day, partitioned by day.

    Returns the landed rows read back from the written table.
    """
    checked = pings.withColumn("reason", quality.ingest_reason())
    (checked.where(F.col("reason").isNotNull())
     .write.parquet(f"{out_dir}/quarantine"))
    clean = checked.where(F.col("reason").isNull()).select(
        "device_id", "lat", "lon", "timestamp",
        cell_id("lat", "lon", resolution).alias("hex_id"),
        utc_day("timestamp").alias("day"))
    clean.write.partitionBy("day").parquet(f"{out_dir}/clean")
    return read_landed(spark, f"{out_dir}/clean")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed pings (clean rows partitioned by day) with the day as a date."""
    return spark.read.schema(tables.LANDED).parquet(path).select(
        "device_id", "lat", "lon", "timestamp", "hex_id", "day")


def ingest_pings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declared-schema read, validation, quarantine and landing of raw pings."""
    out = _out(spark, "ingest_pings", out_dir)
    return ingest(spark, _pings(spark, data_dir), out)


# Daily activity and cell features ------------------------------------------

def build_daily_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct devices and pings per cell and UTC day, saved as the daily table.

    The saved CSV is sorted by hex_id and day and starts with a 0-based
    ordinal column.
    """
    out = _out(spark, "build_daily_activity", out_dir)
    daily = activity.daily_activity_of_pings(_pings(spark, data_dir))
    tables.write_parquet(daily, f"{out}/daily")
    saved = spark.read.schema(tables.DAILY_ACTIVITY).parquet(f"{out}/daily")
    numbered = with_ordinal(saved, [F.col("hex_id"), F.col("day")])
    tables.write_csv(numbered.select("ordinal", "hex_id", "day", "device_count", "record_count")
                     .orderBy("ordinal"), f"{out}/daily_csv")
    return saved


def cell_features_from_pings(spark: SparkSession, pings: DataFrame, out_dir: str,
                             resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Exact per-cell features from pings, saved as Parquet and read back."""
    feats = activity.cell_features(activity.daily_activity_of_pings(pings, resolution))
    tables.write_parquet(feats, f"{out_dir}/features")
    return spark.read.schema(tables.HEX_FEATURES).parquet(f"{out_dir}/features")


def build_cell_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-cell device-days, pings and active days, saved as CSV sorted by hex_id."""
    out = _out(spark, "build_cell_features", out_dir)
    feats = cell_features_from_pings(spark, _pings(spark, data_dir), out)
    tables.write_csv(feats.orderBy("hex_id"), f"{out}/features_csv")
    return feats


def batched_partials(spark: SparkSession, pings: DataFrame, batch_rows: int, out_dir: str) -> DataFrame:
    """Per (batch, cell, day) counts, saved, with the batch count in a report."""
    parts = activity.batched_daily_partials(pings, batch_rows)
    tables.write_parquet(parts, f"{out_dir}/batched_partials")
    n_batches = activity.batch_count(pings, batch_rows).first()["n_batches"]
    write_report(spark, f"{out_dir}/batches.json", {"batch_rows": batch_rows, "n_batches": int(n_batches)})
    return spark.read.schema(tables.BATCHED_PARTIALS).parquet(f"{out_dir}/batched_partials")


def batched_daily_partials(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """The low-memory job's intermediate: daily counts within each ingest batch."""
    out = _out(spark, "batched_daily_partials", out_dir)
    return batched_partials(spark, _pings(spark, data_dir), batch_rows, out)


def batched_features_from_pings(spark: SparkSession, pings: DataFrame, batch_rows: int,
                                out_dir: str) -> DataFrame:
    parts = batched_partials(spark, pings, batch_rows, out_dir)
    feats = activity.batched_features(parts)
    tables.write_parquet(feats, f"{out_dir}/batched_features")
    return spark.read.schema(tables.HEX_FEATURES).parquet(f"{out_dir}/batched_features")


def build_batched_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Cell features summed from per-batch daily counts, as the low-memory job computes them."""
    out = _out(spark, "build_batched_features", out_dir)
    feats = batched_features_from_pings(spark, _pings(spark, data_dir), batch_rows, out)
    tables.write_csv(feats.orderBy("hex_id"), f"{out}/features_csv")
    return feats


def batched_feature_inflation(spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Per cell, the extra device-days and active days that batching adds."""
    return activity.feature_inflation(_pings(spark, data_dir), batch_rows)


def top_active_cells(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k cells with most pings, with their features and rank."""
    feats = activity.cell_features(activity.daily_activity_of_pings(_pings(spark, data_dir)))
    return activity.top_cells(feats, k)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cells, pings, distinct devices and device-days per UTC day."""
    return activity.daily_totals(activity.placed_cells(_pings(spark, data_dir)), cell_col="_cell")


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cell activity with sketched distinct-device counts."""
    return activity.approx_daily_activity(activity.placed_cells(_pings(spark, data_dir)), cell_col="_cell")


def approx_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell features with device-days summed from sketched daily counts."""
    return activity.approx_cell_features(activity.placed_cells(_pings(spark, data_dir)), cell_col="_cell")


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable ping rows by reason, with repeats and share of the input."""
    return quality.ping_quality_report(_pings(spark, data_dir))


# Saved daily partials -------------------------------------------------------

def _partials(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "daily_partials")


def resume_features(spark: SparkSession, partials: DataFrame, out_dir: str) -> DataFrame:
    """Per-cell features rebuilt from daily partials, saved and read back."""
    feats = activity.features_from_partials(partials)
    tables.write_parquet(feats, f"{out_dir}/features")
    return spark.read.schema(tables.HEX_FEATURES).parquet(f"{out_dir}/features")


def resume_features_from_partials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the partials' schema, rebuild per-cell features and save them as CSV."""
    out = _out(spark, "resume_features_from_partials", out_dir)
    feats = resume_features(spark, _partials(spark, data_dir), out)
    tables.write_csv(feats.orderBy("hex_id"), f"{out}/features_csv")
    return feats


def partials_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect rows of the saved partials, with the first reason for each."""
    return quality.partials_check(tables.with_row_identity(_partials(spark, data_dir)))


def compact(spark: SparkSession, partials: DataFrame, out_dir: str) -> DataFrame:
    """All shard rows in shard order, as one CSV file and a Parquet copy.

    Rows keep their stored order within a shard (file, then row position).
    The CSV is one file by design: many tasks sort and save the rows, and one
    joins the sorted parts without holding or sorting them.
    """
    cols = [f.name for f in tables.DAILY_PARTIALS.fields]
    placed = tables.with_row_identity(partials).orderBy("shard_no", "_file", "_row").select(*cols)
    ordered = tables.materialize(placed)
    tables.write_parquet(ordered, f"{out_dir}/compacted_parquet")
    tables.write_csv(ordered, f"{out_dir}/compacted_csv", single_file=True)
    return spark.read.schema(tables.DAILY_PARTIALS).parquet(f"{out_dir}/compacted_parquet")


def compact_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concatenate the saved shards into one table without re-aggregating."""
    out = _out(spark, "compact_shards", out_dir)
    return compact(spark, _partials(spark, data_dir), out)


def sink_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write partials as CSV and as Parquet, read both back with the declared schema."""
    # The outputs live in a folder made by this run, so replacing them can
    # never remove anything the caller owns.
    out = f"{_out(spark, 'sink_roundtrip', out_dir)}/{uuid.uuid4().hex}"
    partials = _partials(spark, data_dir)
    tables.write_csv(partials, f"{out}/csv", mode="overwrite")
    tables.write_parquet(partials, f"{out}/parquet", mode="overwrite")
    from_csv = tables.read_csv_checked(spark, f"{out}/csv", tables.DAILY_PARTIALS, multiline=False)
    from_parquet = tables.read_parquet_checked(spark, f"{out}/parquet", tables.DAILY_PARTIALS)
    return (from_csv.select(F.lit("csv").alias("format"), "*")
            .unionByName(from_parquet.select(F.lit("parquet").alias("format"), "*")))


def row_ordinal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved partials in key order with a leading 0-based ordinal, also as CSV."""
    out = _out(spark, "row_ordinal", out_dir)
    partials = _partials(spark, data_dir)
    order = [F.col(c) for c in ("hex_id", "timestamp", "shard_no", "device_count", "record_count")]
    numbered = with_ordinal(partials, order).select(
        "ordinal", "hex_id", "timestamp", "device_count", "record_count", "shard_no")
    tables.write_csv(numbered.orderBy("ordinal"), f"{out}/rows_csv")
    return numbered


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cell features against features rebuilt from partials, cell by cell."""
    saved = tables.read_table(spark, data_dir, "hex_features")
    rebuilt = activity.features_from_partials(_partials(spark, data_dir))
    return labels.feature_drift(saved, rebuilt)


def refresh_cell_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert rebuilt features into a saved features table keyed by hex_id.

    The saved table starts as the data folder's hex_features; the merge is
    committed as a new version of it, so a re-run merges into the result
    of the previous one and gives the same table.
    """
    from hexpulse.sources.versioned import VersionedTable

    out = _out(spark, "refresh_cell_features", out_dir)
    table = VersionedTable(spark, f"{out}/saved_features")
    if not table.exists():
        table.commit(labels.distinct_features(tables.read_table(spark, data_dir, "hex_features")), "initial")
    rebuilt = activity.features_from_partials(_partials(spark, data_dir))
    merged = labels.refreshed_features(table.read(tables.HEX_FEATURES), rebuilt)
    table.commit(merged.select("hex_id", "device_count", "record_count", "unique_days"), "refresh")
    return merged.select("hex_id", "device_count", "record_count", "unique_days", "source")


# Labels and targets ---------------------------------------------------------

def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "cell_labels")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "hex_features")


def label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row that is missing, out of range, badly keyed or repeated."""
    return quality.label_check(_labels(spark, data_dir))


def label_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label row with whether its value is usable."""
    from hexpulse.functions.columns import label_present as present

    return _labels(spark, data_dir).select("hex_id", "cost_of_living",
                                           present("cost_of_living").alias("present"))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many label and target rows have activity features."""
    return labels.label_coverage(_labels(spark, data_dir), tables.read_table(spark, data_dir, "cell_targets"),
                                 _features(spark, data_dir))


def features_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved features with their labels; unlabelled cells keep a null label."""
    return labels.features_with_labels(_features(spark, data_dir), _labels(spark, data_dir))


def labels_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: every label row with its features, gaps filled with 0."""
    return labels.labels_with_features(_labels(spark, data_dir), _features(spark, data_dir))


def targets_with_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every target row with its saved features, also saved as CSV in target order."""
    out = _out(spark, "targets_with_features", out_dir)
    targets = labels.with_target_order(tables.read_table(spark, data_dir, "cell_targets"))
    joined = labels.targets_with_features(targets, _features(spark, data_dir))
    cols = ["hex_id", *labels.FEATURES]
    tables.write_csv(joined.orderBy("_target_file", "_target_row").select(*cols), f"{out}/targets_csv")
    return joined.select(*cols)


def pseudo_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-stage rows with true and with pseudo labels, and its split sizes."""
    return labels.pseudo_label_counts(_features(spark, data_dir), _labels(spark, data_dir))

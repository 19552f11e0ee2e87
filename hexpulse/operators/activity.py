"""Activity features: pings to cell-days, cell-days to per-cell features.

The daily step counts distinct devices per (cell, UTC day).  Spark plans the
distinct count as a two-level aggregation, first on (cell, day, device) with
a map-side partial count, so a stuck device that sends a large share of all
rows from one spot collapses to one row per map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexpulse.functions.columns import (
    DEFAULT_RESOLUTION,
    cell_id,
    cell_id_of_index,
    cell_index,
    epoch_to_day,
    has_position,
)
from hexpulse.sources.tables import materialize

FEATURES = ["device_count", "record_count", "unique_days"]
#: Most input files whose row counts are broadcast, at a few hundred bytes each.
BROADCAST_FILES = 100_000


def placed_pings(pings: DataFrame, resolution: int = DEFAULT_RESOLUTION,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Pings that can be placed in a cell and a day, with hex_id and day.

    Rows with null, NaN or infinite coordinates, or a null timestamp, are
    skipped.  The filter runs before the cell function so the function is
    evaluated once per kept row.
    """
    kept = pings.where(has_position() & F.col("timestamp").isNotNull())
    return kept.select(
        *keep,
        "device_id",
        cell_id("lat", "lon", resolution).alias("hex_id"),
        epoch_to_day("timestamp").alias("day"),
    )


def daily_activity(placed: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, cell, day): distinct non-null devices and pings with a device.

    A cell-day whose pings all lack a device still appears, with 0 and 0.
    """
    group = [*keys, "hex_id", "day"]
    return placed.groupBy(*group).agg(
        F.countDistinct("device_id").alias("device_count"),
        F.count("device_id").alias("record_count"),
    )


def placed_cells(pings: DataFrame, resolution: int = DEFAULT_RESOLUTION,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """As placed_pings, with the cell as its 64-bit index in column _cell."""
    kept = pings.where(has_position() & F.col("timestamp").isNotNull())
    return kept.select(
        *keep,
        "device_id",
        cell_index("lat", "lon", resolution).alias("_cell"),
        epoch_to_day("timestamp").alias("day"),
    )


def daily_activity_of_pings(pings: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """daily_activity(placed_pings(pings)), grouped on the 64-bit cell index.

    Writing an index as hex digits is one-to-one, so grouping on the index
    gives the same groups as grouping on the text id.  The shuffles then
    carry an 8-byte key instead of a 15-character string, and the text is
    made once per cell-day instead of once per ping.
    """
    placed = placed_cells(pings, resolution)
    daily = placed.groupBy("_cell", "day").agg(
        F.countDistinct("device_id").alias("device_count"),
        F.count("device_id").alias("record_count"),
    )
    return daily.select(cell_id_of_index("_cell").alias("hex_id"), "day", "device_count", "record_count")


def cell_features(daily: DataFrame, day_col: str = "day") -> DataFrame:
    """Per cell: summed device-days and pings, and the number of active days.

    daily must hold one row per (cell, day), so counting rows counts
    distinct days without a second distinct aggregation.
    """
    return daily.groupBy("hex_id").agg(
        F.sum("device_count").cast("bigint").alias("device_count"),
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.count(day_col).cast("bigint").alias("unique_days"),
    )


def features_from_partials(partials: DataFrame, day_col: str = "timestamp") -> DataFrame:
    """Per cell of saved daily partials: summed counts and the number of rows.

    Rows are counted, not distinct days: a day present in two shards, or an
    exact copy, counts twice, as the low-memory job's merge does.
    """
    return partials.groupBy("hex_id").agg(
        F.sum("device_count").cast("bigint").alias("device_count"),
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).cast("bigint").alias("unique_days"),
    )


def with_positions(pings: DataFrame) -> DataFrame:
    """Add each row's 0-based position in stored order, files in path order.

    The position is the file's Parquet row index plus the number of rows in
    the files before it.  The per-file row counts go to every executor while
    there are at most BROADCAST_FILES of them, and are joined by shuffle beyond.
    """
    tagged = pings.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row_index"))
    sizes = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(sizes.select("_file", F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_offset")))
    if offsets.count() <= BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (tagged.join(offsets, "_file")
            .withColumn("position", F.col("_offset") + F.col("_row_index"))
            .drop("_file", "_row_index", "_offset"))


def batched_cells(pings: DataFrame, batch_rows: int, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """As placed_cells, with batch_no, the ingest batch of each ping."""
    if batch_rows <= 0:
        raise ValueError("batch_rows must be positive")
    positioned = with_positions(pings).withColumn(
        "batch_no", F.floor(F.col("position") / F.lit(batch_rows)).cast("bigint"))
    return placed_cells(positioned, resolution, keep=("batch_no",))


def batched_daily_partials(pings: DataFrame, batch_rows: int,
                           resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Daily counts within fixed-size ingest batches of stored rows.

    batch_no = floor(position / batch_rows).  A device seen in two batches
    counts in both, as the low-memory job's per-batch counts do.
    """
    daily = batched_cells(pings, batch_rows, resolution).groupBy("batch_no", "_cell", "day").agg(
        F.countDistinct("device_id").alias("device_count"),
        F.count("device_id").alias("record_count"),
    )
    return daily.select("batch_no", cell_id_of_index("_cell").alias("hex_id"), "day",
                        "device_count", "record_count")


def batch_count(pings: DataFrame, batch_rows: int) -> DataFrame:
    """Number of ingest batches the low-memory job runs over the input."""
    return pings.agg(F.ceil(F.count(F.lit(1)) / F.lit(batch_rows)).cast("bigint").alias("n_batches"))


def batched_features(partials: DataFrame) -> DataFrame:
    """Per cell from batch partials: sums, with unique_days counting batch-day rows."""
    return features_from_partials(partials, day_col="day")


def device_days(placed: DataFrame, cell_col: str = "hex_id") -> DataFrame:
    """Pings per (cell, day, device), the null device included as its own group."""
    return placed.groupBy(cell_col, "day", "device_id").agg(F.count(F.lit(1)).alias("n"))


def daily_totals(placed: DataFrame, cell_col: str = "hex_id") -> DataFrame:
    """Per UTC day: active cells, pings with a device, distinct devices, device-days.

    Pings are first counted per (cell, day, device), so the distinct counts
    expand those few rows and the pings are scanned once.  The cell column is
    only a grouping key here, so the 64-bit index serves.
    """
    return device_days(placed, cell_col).groupBy("day").agg(
        F.countDistinct(cell_col).alias("active_cells"),
        F.sum(F.when(F.col("device_id").isNotNull(), F.col("n")).otherwise(0)).alias("pings"),
        F.countDistinct("device_id").alias("devices"),
        F.count("device_id").alias("device_days"),
    )


def top_cells(features: DataFrame, k: int = 20) -> DataFrame:
    """The k cells with most pings; ties by hex_id.  The limit is the report.

    Spark plans orderBy + limit as a per-partition top-k, so only k rows per
    partition reach the final merge.
    """
    top = features.orderBy(F.col("record_count").desc(), F.col("hex_id").asc()).limit(k)
    rank = Window.orderBy(F.col("record_count").desc(), F.col("hex_id").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), *features.columns)


def _cell_text(cell_col: str) -> F.Column:
    """The cell as text: an index column is formatted, hex_id passes through."""
    return F.col("hex_id") if cell_col == "hex_id" else cell_id_of_index(cell_col).alias("hex_id")


#: Binary logarithm of the slots of a full sketch of devices.
SKETCH_LOG2_SIZE = 13


def _approx_daily(placed: DataFrame, log2_size: int, cell_col: str) -> DataFrame:
    sketched = placed.groupBy(cell_col, "day").agg(
        F.hll_sketch_agg("device_id", F.lit(log2_size)).alias("sketch"), F.count("device_id").alias("record_count"))
    # A sketch's own estimate depends on how it was put together, that of a union only on the devices in it.
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union("sketch", "sketch")), F.lit(0)).cast("double")
    return sketched.select(cell_col, "day", estimate.alias("device_count_est"), "record_count")


def approx_daily_activity(placed: DataFrame, log2_size: int = SKETCH_LOG2_SIZE,
                          cell_col: str = "hex_id") -> DataFrame:
    """Daily activity with a HyperLogLog estimate of distinct devices.

    One pass with a sketch per cell-day instead of the exact two-level distinct
    aggregation.  A sketch grows with its devices, so quiet cell-days stay small
    and near exact; at 2^13 slots the standard error is about 1%.
    placed may key cells by the 64-bit index (cell_col="_cell").
    """
    daily = _approx_daily(placed, log2_size, cell_col)
    return daily.select(_cell_text(cell_col), "day", "device_count_est", "record_count")


def approx_cell_features(placed: DataFrame, log2_size: int = SKETCH_LOG2_SIZE,
                         cell_col: str = "hex_id") -> DataFrame:
    """Per-cell features whose device-days sum estimated daily distinct counts."""
    daily = _approx_daily(placed, log2_size, cell_col)
    feats = daily.groupBy(cell_col).agg(
        F.sum("device_count_est").alias("device_count_est"),
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).cast("bigint").alias("unique_days"),
    )
    return feats.select(_cell_text(cell_col), "device_count_est", "record_count", "unique_days")


def feature_inflation(pings: DataFrame, batch_rows: int, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Per cell, how much batching overstates device-days and active days.

    Both kinds of features come from one saved table of the devices seen in each
    batch, cell and day, so each ping's cell is found once.
    """
    seen = materialize(batched_cells(pings, batch_rows, resolution).select("batch_no", "_cell", "day", "device_id").distinct())

    def features(*keys: str) -> DataFrame:
        daily = seen.groupBy(*keys).agg(F.countDistinct("device_id").alias("devices"))
        return daily.groupBy("_cell").agg(F.sum("devices").alias("device_count"), F.count(F.lit(1)).alias("unique_days")).select(
            cell_id_of_index("_cell").alias("hex_id"), "device_count", "unique_days")

    exact, batched = features("_cell", "day"), features("batch_no", "_cell", "day")
    e = exact.select("hex_id", F.col("device_count").alias("exact_device_count"),
                     F.col("unique_days").alias("exact_unique_days"))
    b = batched.select("hex_id", F.col("device_count").alias("batched_device_count"),
                       F.col("unique_days").alias("batched_unique_days"))
    j = e.join(b, "hex_id")
    return j.select(
        "hex_id", "exact_device_count", "batched_device_count",
        (F.col("batched_device_count") - F.col("exact_device_count")).alias("extra_device_count"),
        "exact_unique_days", "batched_unique_days",
        (F.col("batched_unique_days") - F.col("exact_unique_days")).alias("extra_days"),
    )

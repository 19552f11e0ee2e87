"""Reference SQL for the jobs whose result plain SQL can state.

Each constant is a query over the tables registered as views under their
own names (``pings``, ``daily_partials``, ``hex_features``, ``cell_labels``,
``cell_targets``), written for DuckDB.  Tests run it beside the Spark job and
compare the rows.  Jobs that need the hexagon cell of a coordinate have no
entry here, because the cell function is not part of SQL.
"""

from __future__ import annotations

# NaN labels read as missing.
_LABEL = "CASE WHEN isnan(l.cost_of_living) THEN NULL ELSE l.cost_of_living END"

PING_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(device_id) AS BIGINT) AS n_with_device FROM pings
"""

EPOCH_TO_DAY_SQL = """
SELECT device_id, timestamp, CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS day
FROM pings
"""

PING_QUALITY_REPORT_SQL = """
WITH g AS (
  SELECT device_id, lat, lon, timestamp, COUNT(*) AS n FROM pings GROUP BY ALL),
r AS (
  SELECT n, CASE
    WHEN device_id IS NULL THEN 'no_device'
    WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
    WHEN isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon)
         OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinates'
    WHEN timestamp IS NULL THEN 'no_time'
    ELSE 'ok' END AS reason
  FROM g)
SELECT reason, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
       SUM(n) / (SELECT COUNT(*) FROM pings) AS share
FROM r GROUP BY reason
"""

RESUMED_FEATURES_SQL = """
SELECT hex_id, CAST(SUM(device_count) AS BIGINT) AS device_count,
       CAST(SUM(record_count) AS BIGINT) AS record_count, CAST(COUNT(*) AS BIGINT) AS unique_days
FROM daily_partials GROUP BY hex_id
"""

COMPACTED_SHARDS_SQL = """
SELECT hex_id, timestamp, device_count, record_count, shard_no FROM daily_partials
"""

SINK_ROUNDTRIP_SQL = """
SELECT 'csv' AS format, * FROM daily_partials
UNION ALL SELECT 'parquet' AS format, * FROM daily_partials
"""

ROW_ORDINAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hex_id, timestamp, shard_no, device_count, record_count) - 1 AS BIGINT)
         AS ordinal, hex_id, timestamp, device_count, record_count, shard_no
FROM daily_partials
"""

PARTIALS_CHECK_SQL = """
WITH n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY hex_id, timestamp, device_count, record_count, shard_no) AS copy_no
  FROM daily_partials),
r AS (
  SELECT hex_id, timestamp, device_count, record_count, shard_no, CASE
    WHEN device_count < 0 OR record_count < 0 THEN 'negative'
    WHEN device_count > record_count THEN 'devices_exceed_pings'
    WHEN NOT regexp_full_match(hex_id, '[0-9a-f]{15}') THEN 'bad_cell'
    WHEN copy_no > 1 THEN 'repeated_row' END AS reason
  FROM n)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LABEL_CHECK_SQL = """
WITH l AS (
  SELECT hex_id, CASE WHEN isnan(cost_of_living) THEN NULL ELSE cost_of_living END AS cost_of_living,
         lower(trim(hex_id)) AS norm FROM cell_labels),
c AS (SELECT l.*, COUNT(*) OVER (PARTITION BY norm) AS n FROM l),
r AS (
  SELECT hex_id, cost_of_living, 'missing_value' AS reason FROM c WHERE cost_of_living IS NULL
  UNION ALL SELECT hex_id, cost_of_living, 'out_of_range' FROM c WHERE cost_of_living < 0 OR cost_of_living > 1
  UNION ALL SELECT hex_id, cost_of_living, 'id_not_normalized' FROM c WHERE hex_id <> norm
  UNION ALL SELECT hex_id, cost_of_living, 'bad_id' FROM c WHERE NOT regexp_full_match(norm, '[0-9a-f]{15}')
  UNION ALL SELECT hex_id, cost_of_living, 'repeated_cell' FROM c WHERE n > 1)
SELECT * FROM r
"""

LABEL_PRESENT_SQL = """
SELECT hex_id, cost_of_living, (cost_of_living IS NOT NULL AND NOT isnan(cost_of_living)) AS present
FROM cell_labels
"""

FEATURES_WITH_LABELS_SQL = f"""
SELECT f.hex_id, f.device_count, f.record_count, f.unique_days, {_LABEL} AS cost_of_living
FROM hex_features f LEFT JOIN cell_labels l ON f.hex_id = l.hex_id
"""

LABELS_WITH_FEATURES_SQL = f"""
SELECT l.hex_id, COALESCE({_LABEL}, 0.0) AS cost_of_living,
       CAST(COALESCE(f.device_count, 0) AS BIGINT) AS device_count,
       CAST(COALESCE(f.record_count, 0) AS BIGINT) AS record_count,
       CAST(COALESCE(f.unique_days, 0) AS BIGINT) AS unique_days
FROM cell_labels l LEFT JOIN hex_features f ON l.hex_id = f.hex_id
"""

TARGETS_WITH_FEATURES_SQL = """
SELECT t.hex_id, f.device_count, f.record_count, f.unique_days
FROM cell_targets t LEFT JOIN hex_features f ON t.hex_id = f.hex_id
"""

PSEUDO_LABEL_COUNTS_SQL = f"""
WITH r AS (SELECT {_LABEL} AS y FROM hex_features f LEFT JOIN cell_labels l ON f.hex_id = l.hex_id),
c AS (SELECT COUNT(*) AS n_rows, COUNT(y) AS n_true FROM r)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_true AS BIGINT) AS n_true,
       CAST(n_rows - n_true AS BIGINT) AS n_pseudo,
       CAST(n_rows - CAST(ceil(n_rows / 10.0) AS BIGINT) AS BIGINT) AS n_train,
       CAST(ceil(n_rows / 10.0) AS BIGINT) AS n_validation
FROM c
"""

LABEL_COVERAGE_SQL = """
WITH cells AS (SELECT DISTINCT hex_id FROM hex_features)
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM cell_labels) AS label_rows,
  (SELECT CAST(COUNT(DISTINCT hex_id) AS BIGINT) FROM cell_labels) AS labelled_cells,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM cell_labels
    WHERE cost_of_living IS NOT NULL AND NOT isnan(cost_of_living)) AS usable_labels,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM cell_labels WHERE hex_id IN (SELECT hex_id FROM cells))
    AS labels_with_features,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM cell_targets) AS target_rows,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM cell_targets WHERE hex_id IN (SELECT hex_id FROM cells))
    AS targets_with_features,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM cell_labels WHERE hex_id <> lower(trim(hex_id))) AS unnormalised_ids
"""

FEATURE_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT * FROM hex_features),
n AS (SELECT hex_id, SUM(device_count) AS device_count, SUM(record_count) AS record_count,
             COUNT(*) AS unique_days FROM daily_partials GROUP BY hex_id)
SELECT COALESCE(s.hex_id, n.hex_id) AS hex_id,
       s.device_count AS saved_device_count, CAST(n.device_count AS BIGINT) AS new_device_count,
       s.record_count AS saved_record_count, CAST(n.record_count AS BIGINT) AS new_record_count,
       s.unique_days AS saved_unique_days, CAST(n.unique_days AS BIGINT) AS new_unique_days,
       CASE WHEN s.hex_id IS NOT NULL AND n.hex_id IS NOT NULL THEN 'both'
            WHEN s.hex_id IS NOT NULL THEN 'saved_only' ELSE 'new_only' END AS status,
       CASE WHEN s.hex_id IS NOT NULL AND n.hex_id IS NOT NULL AND s.record_count > 0
            THEN n.record_count / s.record_count END AS record_ratio
FROM s FULL OUTER JOIN n ON s.hex_id = n.hex_id
"""

REFRESHED_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM hex_features),
n AS (SELECT hex_id, CAST(SUM(device_count) AS BIGINT) AS device_count,
             CAST(SUM(record_count) AS BIGINT) AS record_count, CAST(COUNT(*) AS BIGINT) AS unique_days
      FROM daily_partials GROUP BY hex_id)
SELECT hex_id, device_count, record_count, unique_days, 'new' AS source FROM n
UNION ALL
SELECT hex_id, device_count, record_count, unique_days, 'saved' FROM s
WHERE hex_id NOT IN (SELECT hex_id FROM n)
"""

# Query name -> reference SQL, for the jobs above.
BY_QUERY = {
    "ping_count": PING_COUNT_SQL,
    "epoch_to_day": EPOCH_TO_DAY_SQL,
    "ping_quality_report": PING_QUALITY_REPORT_SQL,
    "resume_features_from_partials": RESUMED_FEATURES_SQL,
    "compact_shards": COMPACTED_SHARDS_SQL,
    "sink_roundtrip": SINK_ROUNDTRIP_SQL,
    "row_ordinal": ROW_ORDINAL_SQL,
    "partials_check": PARTIALS_CHECK_SQL,
    "label_check": LABEL_CHECK_SQL,
    "label_present": LABEL_PRESENT_SQL,
    "features_with_labels": FEATURES_WITH_LABELS_SQL,
    "labels_with_features": LABELS_WITH_FEATURES_SQL,
    "targets_with_features": TARGETS_WITH_FEATURES_SQL,
    "pseudo_label_counts": PSEUDO_LABEL_COUNTS_SQL,
    "label_coverage": LABEL_COVERAGE_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "refresh_cell_features": REFRESHED_FEATURES_SQL,
}

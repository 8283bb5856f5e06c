"""Shared building blocks of the named jobs: clean readings and labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpguard.operators.features import sample_features
from pumpguard.operators.readings import READING_COLUMNS, by_sample, clean_readings
from pumpguard.session import materialize
from pumpguard.sources import tables


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings with NaN as missing."""
    return clean_readings(tables.readings(spark, data_dir))


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings, written once for jobs that read them several times, so that they are deduplicated once."""
    return materialize(clean(spark, data_dir).select(*READING_COLUMNS), "clean_readings")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled per-sample feature table of both splits, written once: jobs read it several times."""
    return materialize(by_sample(tables.readings(spark, data_dir), lambda clean, whole: sample_features(clean, whole=whole)), "sample_features")


# Reference SQL (DuckDB, over views named after the tables) of the clean readings:
# the latest copy per file position, NaN as missing, -0.0 folded into 0.0.
CLEAN_READINGS_SQL = """
clean AS (
  SELECT split, sample_file, row_no,
         CASE WHEN isnan(work_hours) THEN NULL ELSE work_hours + 0.0 END AS work_hours,
         CASE WHEN isnan(engine_rpm) THEN NULL ELSE engine_rpm + 0.0 END AS engine_rpm,
         CASE WHEN isnan(pump_rpm) THEN NULL ELSE pump_rpm + 0.0 END AS pump_rpm,
         CASE WHEN isnan(pump_pressure) THEN NULL ELSE pump_pressure + 0.0 END AS pump_pressure,
         CASE WHEN isnan(oil_temp) THEN NULL ELSE oil_temp + 0.0 END AS oil_temp,
         CASE WHEN isnan(flow_gear) THEN NULL ELSE flow_gear + 0.0 END AS flow_gear,
         CASE WHEN isnan(dist_pressure) THEN NULL ELSE dist_pressure + 0.0 END AS dist_pressure,
         CASE WHEN isnan(disp_current) THEN NULL ELSE disp_current + 0.0 END AS disp_current,
         low_switch, high_switch, forward_pump, reverse_pump, device_type, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_file, row_no ORDER BY ingested_at DESC) AS rn
        FROM pump_readings)
  WHERE rn = 1
)"""

# Reference SQL of the device dictionary lookup (exact text match, else NULL).
DEVICE_CODE_SQL = ("CASE {0} WHEN 'ZV573' THEN 0 WHEN 'ZVfd4' THEN 1 WHEN 'ZVa9c' THEN 2 "
                   "WHEN 'ZV63d' THEN 3 WHEN 'ZVa78' THEN 4 WHEN 'ZVe44' THEN 5 WHEN 'ZV252' THEN 6 END")

# Reference SQL of the per-sample profile over ``clean``.
FEATURES_SQL = """
features AS (
  SELECT split, sample_file, min(work_hours) AS work_hours, count(work_hours) AS num_samples,
         CAST(""" + DEVICE_CODE_SQL.format("first(device_type ORDER BY row_no)") + """ AS INTEGER) AS device_type,
""" + ",\n".join(
    f"         min({s}) AS min_{s}, max({s}) AS max_{s}, avg({s}) AS mean_{s}, count(DISTINCT {s}) AS nuni_{s}"
    for s in ("engine_rpm", "pump_rpm", "pump_pressure", "oil_temp", "flow_gear", "dist_pressure",
              "disp_current")) + """,
         first(low_switch ORDER BY row_no) AS low_switch, first(high_switch ORDER BY row_no) AS high_switch,
         first(forward_pump ORDER BY row_no) AS forward_pump, first(reverse_pump ORDER BY row_no) AS reverse_pump
  FROM clean GROUP BY split, sample_file
)"""

# Reference SQL of the label file with repeats counted once.
LABELS_SQL = """
labels AS (SELECT DISTINCT sample_file, label FROM failure_labels)"""

"""Reports over the landed readings: keys, devices, first values, delivery and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.functions.encoding import map_category, one_hot
from pumpguard.operators.delivery import glitch_counts, label_coverage, sample_delivery, split_quality
from pumpguard.operators.features import distinct_labels, first_value
from pumpguard.operators.readings import clean_readings
from pumpguard.plans.common import CLEAN_READINGS_SQL, DEVICE_CODE_SQL, LABELS_SQL, clean
from pumpguard.presets import DEVICE_CODES, FLAGS, KEY, SENSORS
from pumpguard.sources import tables


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples per split with their number of distinct positions."""
    raw = tables.readings(spark, data_dir)
    return raw.groupBy("split", KEY).agg(F.count_distinct("row_no").alias("readings"))


def device_types_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device type texts seen per split (exact text, null included) with reading and sample counts."""
    return clean(spark, data_dir).groupBy("split", "device_type").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct(KEY).alias("samples"))


def work_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: minimum working hours and how many readings carry a value."""
    return clean(spark, data_dir).groupBy("split", KEY).agg(
        F.min("work_hours").alias("work_hours"), F.count("work_hours").alias("num_samples"))


def first_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: device text and the four flags of the first reading, nulls kept."""
    return clean(spark, data_dir).groupBy("split", KEY).agg(
        first_value("device_type").alias("device_type"), *[first_value(f).alias(f) for f in FLAGS])


def device_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: the first reading's device text and its dictionary code."""
    first = clean(spark, data_dir).groupBy("split", KEY).agg(first_value("device_type").alias("device_text"))
    return first.withColumn("device_code", map_category("device_text"))


def device_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: device code and one 0/1 column per dictionary code, same in both splits."""
    first = clean(spark, data_dir).groupBy("split", KEY).agg(
        first_value(map_category("device_type")).alias("device_type"))
    return first.select("split", KEY, "device_type", *one_hot("device_type", len(DEVICE_CODES), "device_type"))


def device_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of labelled training samples per device code (null is a group)."""
    raw = tables.readings(spark, data_dir).where(F.col("split") == "train")
    first = clean_readings(raw).groupBy(KEY).agg(first_value(map_category("device_type")).alias("device_type"))
    lab = first.join(distinct_labels(tables.labels(spark, data_dir)), KEY)
    return lab.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("label").cast("bigint").alias("positives")) \
        .withColumn("positive_rate", F.col("positives") / F.col("samples"))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: landing window, loads, positions, re-sent copies and late positions."""
    return sample_delivery(tables.readings(spark, data_dir))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: repeats, null and NaN sensor values, unknown or null devices, mixed files."""
    raw = tables.readings(spark, data_dir)
    return split_quality(raw, clean_readings(raw, keep_nan=True))


def sensor_glitch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and sensor: readings at the glitch value and the samples that hold them, to decide on masking."""
    return glitch_counts(clean(spark, data_dir))


def label_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label file against training samples: repeats, orphans, unlabelled samples, balance."""
    return label_coverage(tables.labels(spark, data_dir), tables.readings(spark, data_dir))


# Reference SQL (DuckDB) of the reports above.
SAMPLE_KEYS_SQL = """
SELECT split, sample_file, count(DISTINCT row_no) AS readings FROM pump_readings GROUP BY ALL"""

DEVICE_TYPES_BY_SPLIT_SQL = "WITH" + CLEAN_READINGS_SQL + """
SELECT split, device_type, count(*) AS readings, count(DISTINCT sample_file) AS samples
FROM clean GROUP BY ALL"""

WORK_HOURS_SUMMARY_SQL = "WITH" + CLEAN_READINGS_SQL + """
SELECT split, sample_file, min(work_hours) AS work_hours, count(work_hours) AS num_samples
FROM clean GROUP BY ALL"""

FIRST_ROW_VALUES_SQL = "WITH" + CLEAN_READINGS_SQL + """
SELECT split, sample_file, first(device_type ORDER BY row_no) AS device_type,
       first(low_switch ORDER BY row_no) AS low_switch, first(high_switch ORDER BY row_no) AS high_switch,
       first(forward_pump ORDER BY row_no) AS forward_pump, first(reverse_pump ORDER BY row_no) AS reverse_pump
FROM clean GROUP BY ALL"""

DEVICE_CODES_SQL = "WITH" + CLEAN_READINGS_SQL + """,
f AS (SELECT split, sample_file, first(device_type ORDER BY row_no) AS device_text FROM clean GROUP BY ALL)
SELECT split, sample_file, device_text, CAST(""" + DEVICE_CODE_SQL.format("device_text") + """ AS INTEGER) AS device_code
FROM f"""

DEVICE_INDICATORS_SQL = "WITH" + CLEAN_READINGS_SQL + """,
f AS (SELECT split, sample_file,
             CAST(""" + DEVICE_CODE_SQL.format("first(device_type ORDER BY row_no)") + """ AS INTEGER) AS device_type
      FROM clean GROUP BY ALL)
SELECT split, sample_file, device_type, """ + ", ".join(
    f"CAST(coalesce(device_type = {k}, false) AS INTEGER) AS device_type_{k}" for k in range(7)) + """
FROM f"""

DEVICE_LABEL_BALANCE_SQL = "WITH" + CLEAN_READINGS_SQL + "," + LABELS_SQL + """,
f AS (SELECT sample_file,
             CAST(""" + DEVICE_CODE_SQL.format("first(device_type ORDER BY row_no)") + """ AS INTEGER) AS device_type
      FROM clean WHERE split = 'train' GROUP BY ALL)
SELECT device_type, count(*) AS samples, CAST(sum(label) AS BIGINT) AS positives,
       sum(label) / count(*) AS positive_rate
FROM f JOIN labels USING (sample_file) GROUP BY device_type"""

LATE_READING_REPORT_SQL = """
WITH pos AS (SELECT split, sample_file, row_no, min(ingested_at) AS fc FROM pump_readings GROUP BY ALL),
s AS (SELECT split, sample_file, min(ingested_at) AS first_landed, max(ingested_at) AS last_landed,
             count(DISTINCT ingested_at) AS loads, count(DISTINCT row_no) AS positions, count(*) AS n
      FROM pump_readings GROUP BY ALL)
SELECT s.split, s.sample_file, first_landed, last_landed, loads, positions, n - positions AS copies,
       (SELECT count(*) FROM pos p WHERE p.split = s.split AND p.sample_file = s.sample_file
          AND p.fc > s.first_landed) AS late_positions
FROM s"""

READING_QUALITY_REPORT_SQL = """
WITH clean AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_file, row_no ORDER BY ingested_at DESC) AS rn
                 FROM pump_readings) WHERE rn = 1),
landed AS (SELECT split, count(*) AS rows, count(DISTINCT (sample_file, row_no)) AS positions,
                  count(DISTINCT sample_file) AS samples FROM pump_readings GROUP BY split),
q AS (SELECT split,
        count(*) FILTER (WHERE work_hours IS NULL OR engine_rpm IS NULL OR pump_rpm IS NULL OR pump_pressure IS NULL
                         OR oil_temp IS NULL OR flow_gear IS NULL OR dist_pressure IS NULL OR disp_current IS NULL)
          AS null_sensor_readings,
        count(*) FILTER (WHERE isnan(work_hours) OR isnan(engine_rpm) OR isnan(pump_rpm) OR isnan(pump_pressure)
                         OR isnan(oil_temp) OR isnan(flow_gear) OR isnan(dist_pressure) OR isnan(disp_current))
          AS nan_readings,
        count(*) FILTER (WHERE device_type IS NOT NULL AND device_type NOT IN
                         ('ZV573', 'ZVfd4', 'ZVa9c', 'ZV63d', 'ZVa78', 'ZVe44', 'ZV252')) AS unknown_device_readings,
        count(*) FILTER (WHERE device_type IS NULL) AS null_device_readings
      FROM clean GROUP BY split),
m AS (SELECT split, count(*) AS mixed_device_samples FROM
        (SELECT split, sample_file FROM clean GROUP BY ALL HAVING count(DISTINCT device_type) >= 2) GROUP BY split)
SELECT l.split, rows, positions, samples, null_sensor_readings, nan_readings, unknown_device_readings,
       null_device_readings, coalesce(mixed_device_samples, 0) AS mixed_device_samples
FROM landed l JOIN q USING (split) LEFT JOIN m USING (split)"""

LABEL_COVERAGE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT sample_file FROM pump_readings WHERE split = 'train'),
k AS (SELECT sample_file, max(label) AS label FROM failure_labels GROUP BY sample_file)
SELECT (SELECT count(*) FROM failure_labels) AS label_rows,
       (SELECT count(*) FROM k) AS labelled_keys,
       (SELECT count(*) FROM failure_labels) - (SELECT count(*) FROM k) AS repeated_rows,
       (SELECT count(*) FROM k WHERE sample_file NOT IN (SELECT sample_file FROM t)) AS orphan_keys,
       (SELECT count(*) FROM t WHERE sample_file NOT IN (SELECT sample_file FROM k)) AS unlabelled_samples,
       (SELECT count(*) FROM k JOIN t USING (sample_file) WHERE label = 1) AS positives,
       (SELECT count(*) FROM k JOIN t USING (sample_file) WHERE label = 0) AS negatives"""

SENSOR_GLITCH_REPORT_SQL = "WITH" + CLEAN_READINGS_SQL + ", long AS (" + " UNION ALL ".join(
    f"SELECT split, sample_file, '{s}' AS sensor, {s} AS value FROM clean" for s in SENSORS) + """)
SELECT split, sensor, count(value) AS readings, count(*) FILTER (value = 65535) AS glitch_readings,
       count(DISTINCT sample_file) AS samples, count(DISTINCT sample_file) FILTER (value = 65535) AS glitch_samples
FROM long GROUP BY ALL"""

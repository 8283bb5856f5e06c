"""Per-sample sensor statistics: the profile's aggregates and the further distribution statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.functions.stats import safe_corr
from pumpguard.operators import profile
from pumpguard.operators.features import sample_features
from pumpguard.operators.readings import by_sample, sensor_long
from pumpguard.plans.common import CLEAN_READINGS_SQL, FEATURES_SQL, clean
from pumpguard.presets import KEY, SENSORS
from pumpguard.sources import tables

G = ["split", KEY, "sensor"]


def _per_sensor(spark: SparkSession, data_dir: str, stats: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``stats`` of the readings in long form, missing ones included; it is also told whether each sample lies in one task."""
    return by_sample(tables.readings(spark, data_dir), lambda clean, whole: stats(sensor_long(clean, SENSORS, keep_nulls=True), whole))


def _long_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_sensor(spark, data_dir, lambda long, _: long)


def sensor_min_max_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: minimum, maximum and mean of the non-missing readings."""
    v = F.col("value")
    return _long_all(spark, data_dir).groupBy(*G).agg(
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"))


def sensor_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: exact number of distinct values (0.0 and -0.0 are one)."""
    return _per_sensor(spark, data_dir, lambda long, _: long.groupBy(*G).agg(F.count_distinct("value").alias("distinct_values")))


def _moment_column(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    return _per_sensor(spark, data_dir, lambda long, _: profile.moments(long).select(*G, col))


def sensor_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: sample standard deviation (n - 1 in the denominator)."""
    return _moment_column(spark, data_dir, "std")


def sensor_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: bias-corrected skewness."""
    return _moment_column(spark, data_dir, "skewness")


def sensor_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: bias-corrected excess kurtosis."""
    return _moment_column(spark, data_dir, "kurtosis")


def sensor_normality_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: D'Agostino-Pearson omnibus normality p-value."""
    return _moment_column(spark, data_dir, "normality_p")


def sensor_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: exact median of the non-missing readings."""
    return _per_sensor(spark, data_dir, lambda long, whole: profile.exact_medians(long, whole=whole))


def sensor_histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: non-empty bins among ten equal-width bins over its own range."""
    return _per_sensor(spark, data_dir, lambda long, whole: profile.histogram_bins(long, whole=whole))


def extended_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: all ten statistics of the full feature list in one table."""
    return by_sample(tables.readings(spark, data_dir), lambda clean, whole: profile.extended_profile(clean, whole=whole))


def approx_sensor_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: HyperLogLog estimate of the distinct values (0.8% error)."""
    return _per_sensor(spark, data_dir, lambda long, _: profile.approx_distinct(long))


def approx_sensor_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and sensor: a sketch median within 0.1% of the middle rank."""
    return _per_sensor(spark, data_dir, lambda long, _: profile.approx_medians(long))


def rpm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: Pearson correlation of engine and oil pump speed over complete pairs."""
    return clean(spark, data_dir).groupBy("split", KEY).agg(
        safe_corr(F.col("engine_rpm"), F.col("pump_rpm")).alias("engine_pump_rpm_corr"))


def features_with_rpm_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled feature table with the speed correlation, computed in the same aggregate."""
    corr = safe_corr(F.col("engine_rpm"), F.col("pump_rpm")).alias("engine_pump_rpm_corr")
    return by_sample(tables.readings(spark, data_dir), lambda clean, whole: sample_features(clean, extra=[corr], whole=whole))


# Reference SQL (DuckDB): clean readings unpivoted, nulls kept so every sensor has a row.
LONG_SQL = "WITH" + CLEAN_READINGS_SQL + """,
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT split, sample_file, '{s}' AS sensor, {s} AS value FROM clean" for s in SENSORS) + """),
m AS (SELECT split, sample_file, sensor, count(value) AS n, count(DISTINCT value) AS distinct_values,
             min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
             median(value) AS median, stddev_samp(value) AS std0, skewness(value) AS skew0,
             kurtosis(value) AS kurt0, var_pop(value) AS m2,
             avg(value * value * value) AS e3, avg(value * value * value * value) AS e4
      FROM long GROUP BY ALL),
mom AS (SELECT long.split, long.sample_file, long.sensor,
               avg(power(value - mean_value, 3)) AS m3, avg(power(value - mean_value, 4)) AS m4
        FROM long JOIN m USING (split, sample_file, sensor) GROUP BY ALL),
z AS (SELECT m.*, mom.m3 / power(m2, 1.5) AS g1, mom.m4 / (m2 * m2) - 3 AS g2, CAST(n AS DOUBLE) AS nd
      FROM m LEFT JOIN mom USING (split, sample_file, sensor)),
zz AS (SELECT *,
         CASE WHEN abs(g1) < 1e-12 THEN 1.0 ELSE g1 * sqrt((nd + 1) * (nd + 3) / (6 * (nd - 2))) END AS y,
         3 * (nd * nd + 27 * nd - 70) * (nd + 1) * (nd + 3) / ((nd - 2) * (nd + 5) * (nd + 7) * (nd + 9)) AS beta2,
         (g2 + 3 - 3 * (nd - 1) / (nd + 1)) / sqrt(24 * nd * (nd - 2) * (nd - 3) / ((nd + 1) * (nd + 1) * (nd + 3) * (nd + 5))) AS x,
         6 * (nd * nd - 5 * nd + 2) / ((nd + 7) * (nd + 9)) * sqrt(6 * (nd + 3) * (nd + 5) / (nd * (nd - 2) * (nd - 3))) AS sb1
       FROM z WHERE n >= 8 AND min_value < max_value),
zw AS (SELECT *, sqrt(2 * (beta2 - 1)) - 1 AS w2, 6 + 8 / sb1 * (2 / sb1 + sqrt(1 + 4 / (sb1 * sb1))) AS a FROM zz),
zp AS (SELECT split, sample_file, sensor,
         asinh(y / sqrt(2 / (w2 - 1))) / sqrt(0.5 * ln(w2)) AS z1,
         (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
       FROM zw),
b AS (SELECT long.split, long.sample_file, long.sensor,
             CAST(count(DISTINCT (""" + " + ".join(
    f"CASE WHEN value >= min_value + {i} * ((max_value - min_value) / 10) THEN 1 ELSE 0 END" for i in range(1, 10)
) + """)) AS INTEGER) AS num_bins
      FROM long JOIN m USING (split, sample_file, sensor) WHERE value IS NOT NULL GROUP BY ALL),
profile AS (
  SELECT m.split, m.sample_file, m.sensor, n, distinct_values, min_value, max_value, mean_value, median,
         CASE WHEN n >= 2 AND min_value = max_value THEN 0.0 ELSE std0 END AS std,
         CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0.0 ELSE skew0 END AS skewness,
         CASE WHEN n < 4 THEN NULL WHEN min_value = max_value THEN 0.0 ELSE kurt0 END AS kurtosis,
         exp(-(z1 * z1 + z2 * z2) / 2) AS normality_p, num_bins
  FROM m LEFT JOIN zp USING (split, sample_file, sensor) LEFT JOIN b USING (split, sample_file, sensor))
"""

EXTENDED_SENSOR_PROFILE_SQL = LONG_SQL + "SELECT * FROM profile"
SENSOR_MIN_MAX_MEAN_SQL = LONG_SQL + "SELECT split, sample_file, sensor, min_value, max_value, mean_value FROM profile"
SENSOR_DISTINCT_COUNTS_SQL = LONG_SQL + "SELECT split, sample_file, sensor, distinct_values FROM profile"
SENSOR_MEDIANS_SQL = LONG_SQL + "SELECT split, sample_file, sensor, median FROM profile"
SENSOR_STD_SQL = LONG_SQL + "SELECT split, sample_file, sensor, std FROM profile"
SENSOR_SKEWNESS_SQL = LONG_SQL + "SELECT split, sample_file, sensor, skewness FROM profile"
SENSOR_KURTOSIS_SQL = LONG_SQL + "SELECT split, sample_file, sensor, kurtosis FROM profile"
SENSOR_NORMALITY_PVALUE_SQL = LONG_SQL + "SELECT split, sample_file, sensor, normality_p FROM profile"
SENSOR_HISTOGRAM_BINS_SQL = LONG_SQL + "SELECT split, sample_file, sensor, num_bins FROM profile"

RPM_CORRELATION_SQL = "WITH" + CLEAN_READINGS_SQL + """
SELECT split, sample_file,
       CASE WHEN var_pop(engine_rpm) FILTER (WHERE pump_rpm IS NOT NULL) = 0
              OR var_pop(pump_rpm) FILTER (WHERE engine_rpm IS NOT NULL) = 0 THEN NULL
            ELSE corr(engine_rpm, pump_rpm) END AS engine_pump_rpm_corr
FROM clean GROUP BY ALL"""

FEATURES_WITH_RPM_CORR_SQL = "WITH" + CLEAN_READINGS_SQL + "," + FEATURES_SQL + """,
c AS (""" + RPM_CORRELATION_SQL.split("WITH" + CLEAN_READINGS_SQL, 1)[1] + """)
SELECT f.*, c.engine_pump_rpm_corr FROM features f JOIN c USING (split, sample_file)"""

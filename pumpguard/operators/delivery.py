"""Delivery and quality checks over landed readings (all copies, before cleaning)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.functions.encoding import map_category
from pumpguard.presets import GLITCH, KEY, NUMERIC_READINGS, SENSORS


def sample_delivery(raw: DataFrame) -> DataFrame:
    """Per sample: landing times, loads, positions, copies and late-landing positions.

    A position is late when its earliest copy landed after the sample's first load. The
    count comes from the number of positions whose earliest copy shares the first landing
    time, so no per-sample window is needed.
    """
    keys = ["split", KEY]
    totals = raw.groupBy(*keys).agg(
        F.min("ingested_at").alias("first_landed"),
        F.max("ingested_at").alias("last_landed"),
        F.count_distinct("ingested_at").alias("loads"),
        F.count(F.lit(1)).alias("_rows"))
    first_copy = raw.groupBy(*keys, "row_no").agg(F.min("ingested_at").alias("_fc"))
    per_time = first_copy.groupBy(*keys, "_fc").agg(F.count(F.lit(1)).alias("_n"))
    positions = per_time.groupBy(*keys).agg(
        F.sum("_n").alias("positions"), F.min_by("_n", "_fc").alias("_on_time"))
    return (totals.join(positions, keys)
            .select(*keys, "first_landed", "last_landed", "loads", "positions",
                    (F.col("_rows") - F.col("positions")).alias("copies"),
                    (F.col("positions") - F.col("_on_time")).alias("late_positions")))


def split_quality(raw: DataFrame, clean_with_nan: DataFrame) -> DataFrame:
    """Per split: repeats, missing and NaN sensor values, unknown devices, mixed-device files."""
    landed = raw.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY, "row_no").alias("positions"),
        F.count_distinct(KEY).alias("samples"))
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in NUMERIC_READINGS:
        any_null = any_null | F.col(c).isNull()
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    dev = F.col("device_type")
    per_sample = clean_with_nan.groupBy("split", KEY).agg(
        F.count_if(any_null).alias("_null"),
        F.count_if(any_nan).alias("_nan"),
        F.count_if(dev.isNotNull() & map_category(dev).isNull()).alias("_unknown"),
        F.count_if(dev.isNull()).alias("_nodev"),
        F.count_distinct(dev).alias("_devices"))
    quality = per_sample.groupBy("split").agg(
        F.sum("_null").alias("null_sensor_readings"),
        F.sum("_nan").alias("nan_readings"),
        F.sum("_unknown").alias("unknown_device_readings"),
        F.sum("_nodev").alias("null_device_readings"),
        F.count_if(F.col("_devices") >= 2).alias("mixed_device_samples"))
    return landed.join(quality, "split", "left").select(
        "split", "rows", "positions", "samples",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "null_sensor_readings", "nan_readings", "unknown_device_readings",
            "null_device_readings", "mixed_device_samples")])


def label_coverage(labels: DataFrame, raw: DataFrame) -> DataFrame:
    """One row: label rows, distinct keys, repeats, orphan keys, unlabelled samples, balance."""
    train = raw.where(F.col("split") == "train").select(KEY).distinct().withColumn("_train", F.lit(True))
    per_key = labels.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"), F.max("label").alias("label"))
    both = per_key.join(train, KEY, "full_outer")
    labelled = F.col("_rows").isNotNull()
    is_train = F.col("_train").isNotNull()
    return both.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("label_rows"),
        F.count_if(labelled).alias("labelled_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count_if(labelled)).cast("bigint").alias("repeated_rows"),
        F.count_if(labelled & ~is_train).alias("orphan_keys"),
        F.count_if(is_train & ~labelled).alias("unlabelled_samples"),
        F.count_if(is_train & labelled & (F.col("label") == 1)).alias("positives"),
        F.count_if(is_train & labelled & (F.col("label") == 0)).alias("negatives"))


def glitch_counts(clean: DataFrame, glitch: float = GLITCH) -> DataFrame:
    """Per split and sensor: readings and samples, and how many of them hold the glitch value."""
    per_sample = clean.groupBy("split", KEY).agg(*(
        F.struct(F.lit(s).alias("sensor"), F.count(s).alias("n"), F.count_if(F.col(s) == glitch).alias("bad")).alias(s) for s in SENSORS))
    long = per_sample.select("split", F.explode(F.array(*SENSORS)).alias("s")).select("split", "s.*")
    return long.groupBy("split", "sensor").agg(
        F.sum("n").alias("readings"), F.sum("bad").alias("glitch_readings"),
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("bad") > 0).alias("glitch_samples"))

"""Per-sample feature profile, generated from a spec and computed as one aggregate.

The failure-prediction workflow reduces each sample (one CSV file of readings) to work hours,
reading count, device code, four statistics per sensor and the first values of four
flags. Here every feature is a ``Column`` aggregate over a ``groupBy`` on the sample key,
so Catalyst plans a single shuffle with map-side partial aggregation; a sample holding a
large share of all rows reduces to one partial row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpguard.functions.encoding import map_category
from pumpguard.functions.stats import signed_zero_folded
from pumpguard.presets import DEVICE_CODES, FLAGS, KEY, SENSORS

ORDER_COL = "row_no"

# Statistic name -> aggregate builder over one column.
SENSOR_STATS: dict[str, Callable[[Column], Column]] = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "nuni": lambda c: F.count_distinct(c),
}


def first_value(col: str | Column, order_col: str = ORDER_COL) -> Column:
    """Value in the sample's first row (lowest ``order_col``), even if it is null."""
    return F.min_by(F.col(col) if isinstance(col, str) else col, F.col(order_col))


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns play which role in the per-sample profile."""

    sensors: Sequence[str] = SENSORS
    stats: Sequence[str] = ("min", "max", "mean", "nuni")
    flags: Sequence[str] = FLAGS
    hours_col: str = "work_hours"
    device_col: str = "device_type"
    vocabulary: Sequence[str] = DEVICE_CODES
    order_col: str = ORDER_COL

    def aggregates(self, distinct: bool = True) -> list[Column]:
        """The profile's aggregates; ``distinct=False`` leaves out the distinct counts."""
        aggs = [F.min(self.hours_col).alias(self.hours_col),
                F.count(self.hours_col).alias("num_samples"),
                # Coding each row before taking the first keeps every aggregation buffer
                # fixed-width, so the whole profile runs as one hash aggregate.
                first_value(map_category(self.device_col, self.vocabulary), self.order_col)
                .alias(self.device_col)]
        for s in self.sensors:
            for stat in self.stats:
                if stat == "nuni" and not distinct:
                    continue
                aggs.append(SENSOR_STATS[stat](F.col(s)).alias(f"{stat}_{s}"))
        aggs += [first_value(f, self.order_col).alias(f) for f in self.flags]
        return aggs

    def columns(self) -> list[str]:
        cols = [self.hours_col, "num_samples", self.device_col]
        cols += [f"{stat}_{s}" for s in self.sensors for stat in self.stats]
        return cols + list(self.flags)


PRESET_SPEC = FeatureSpec()


def distinct_counts(clean: DataFrame, sensors: Sequence[str], keys: Sequence[str] = ("split", KEY),
                    prefix: str = "nuni_") -> DataFrame:
    """Exact distinct non-missing values per sample for each sensor, one column each.

    Readings are unpivoted to (sample, sensor code, value) and deduplicated with a
    map-side partial aggregate, so the shuffle key includes the value and a sample
    holding many rows spreads over many tasks; counting per sample then merges map-side.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("_sid"), F.col(s).cast("double").alias("_v"))
                                for i, s in enumerate(sensors)]))
    long = clean.select(*keys, pairs.alias("_p")).select(*keys, "_p._sid", "_p._v").where(F.col("_v").isNotNull())
    return long.distinct().groupBy(*keys).agg(
        *[F.count_if(F.col("_sid") == i).alias(f"{prefix}{s}") for i, s in enumerate(sensors)])


def sample_features(clean: DataFrame, spec: FeatureSpec = PRESET_SPEC,
                    keys: Sequence[str] = ("split", KEY),
                    extra: Sequence[Column] = (), whole: bool = False) -> DataFrame:
    """One row per sample with the spec's features (and any ``extra`` aggregates).

    Everything but the distinct counts is one hash aggregate; the distinct counts are a
    second, skew-safe aggregate over the unpivoted values. Both come out partitioned by
    the sample key, so joining them needs no further shuffle. With ``whole``, each sample fits in a
    task: its distinct values are then counted along with the rest, in one pass.
    """
    keys = list(keys)
    if whole and "nuni" in spec.stats:
        distinct = [F.size(F.collect_set(signed_zero_folded(F.col(s).cast("double")))).cast("bigint").alias(f"nuni_{s}") for s in spec.sensors]
        out = clean.groupBy(*keys).agg(*spec.aggregates(distinct=False), *distinct, *extra)
        return out.select(*keys, *spec.columns(), *[c for c in out.columns if c not in keys and c not in spec.columns()])
    if "nuni" not in spec.stats:
        return clean.groupBy(*keys).agg(*spec.aggregates(), *extra)
    main = clean.groupBy(*keys).agg(*spec.aggregates(distinct=False), *extra)
    nuni = distinct_counts(clean, spec.sensors, keys)
    out = main.join(nuni, keys, "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c.startswith("nuni_") else F.col(c)
            for c in spec.columns()]
    extra_names = [c for c in main.columns if c not in keys and c not in spec.columns()]
    return out.select(*keys, *cols, *extra_names)


def distinct_labels(labels: DataFrame) -> DataFrame:
    """The label file with exact repeated rows counted once."""
    return labels.select(KEY, F.col("label").cast("int")).distinct()


def attach_labels(features: DataFrame, labels: DataFrame, split_col: str = "split") -> DataFrame:
    """Labels for training rows (unlabelled ones drop out); test rows keep a null label."""
    # One left join over the profile (computed once), then train rows without a label
    # drop out and test rows lose any label that names them.
    lab = distinct_labels(labels)
    train = F.col(split_col) == "train"
    joined = features.join(lab, KEY, "left")
    return joined.where((train & F.col("label").isNotNull()) | (F.col(split_col) == "test")) \
        .withColumn("label", F.when(train, F.col("label")).cast("int"))


def labelled_training_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows with their label; unlabelled samples and orphan labels drop out."""
    return features.where(F.col("split") == "train").join(distinct_labels(labels), KEY, "inner")

"""Clean readings: one row per (sample_file, row_no), the latest-landed copy.

Loads can land a file's head, then the whole file again, and some loads are written
twice. The clean view keeps, per file position, the copy with the latest ``ingested_at``.

Samples are dealt out whole, so that all later statistics of a sample are finished where its
readings are and only results move on. A recording that is too long for one task is kept apart:
its readings are spread by position, and its aggregates are merged from several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpguard.presets import KEY, NUMERIC_READINGS

READING_COLUMNS = (
    "split", "sample_file", "row_no", "work_hours", "engine_rpm", "pump_rpm", "pump_pressure",
    "oil_temp", "flow_gear", "dist_pressure", "disp_current", "low_switch", "high_switch",
    "forward_pump", "reverse_pump", "device_type",
)


# Readings of the longest sample that goes to one task as a whole, and readings in a task.
WHOLE_SAMPLE = 250_000
TASK_READINGS = 400_000


def latest_copies(raw: DataFrame, keys: Sequence[str] = (KEY, "row_no"),
                  order_col: str = "ingested_at") -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``order_col``.

    Rows sharing keys and ``order_col`` are copies, so any of them serves.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return raw.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def nan_to_null(df: DataFrame, cols: Sequence[str] = NUMERIC_READINGS) -> DataFrame:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def clean_readings(raw: DataFrame, keep_nan: bool = False) -> DataFrame:
    """The deduplicated readings with NaN as NULL (or kept, with ``keep_nan``)."""
    return by_sample(raw, lambda clean, _whole: clean, keep_nan)


def by_sample(raw: DataFrame, work: Callable[[DataFrame, bool], DataFrame], keep_nan: bool = False, whole_sample: int = WHOLE_SAMPLE) -> DataFrame:
    """What ``work`` makes of the clean readings, sample by sample.

    ``work`` gets readings, and whether each sample's readings lie in one task. They do for samples of up to ``whole_sample`` rows; it is
    called a second time if there are longer ones. Its results must concern single samples, and don't depend on ``whole_sample``.
    """
    sizes = raw.groupBy(KEY).agg(F.count("*").alias("n"))
    n, long = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(F.when(F.col("n") > whole_sample, F.col(KEY)))).first()
    # Cores may outnumber the tasks that memory asks for.
    tasks = max(n // TASK_READINGS + 1, min(n // 20_000 + 1, raw.sparkSession.sparkContext.defaultParallelism))
    is_long = F.coalesce(F.col(KEY).isin(long), F.lit(False))

    def clean(rows: DataFrame) -> DataFrame:
        latest = latest_copies(rows)
        return latest if keep_nan else nan_to_null(latest)

    done = work(clean((raw.where(~is_long) if long else raw).repartition(tasks, KEY)), True)
    return done.unionByName(work(clean(raw.where(is_long)), False)) if long else done


def sensor_long(clean: DataFrame, sensors: Sequence[str], keys: Sequence[str] = ("split", KEY),
                keep_nulls: bool = False) -> DataFrame:
    """Unpivot sensors to (keys..., sensor, value); missing values dropped unless asked."""
    # An unpivot would forget that a sample's readings lie together.
    long = clean.select(*keys, F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])))
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long


def head_rows(clean: DataFrame, n: int, by: str = "split") -> DataFrame:
    """The first ``n`` readings of each ``by`` group in the order of sample and file position; smaller groups are kept whole.

    Running totals of the samples' sizes tell in which sample a group's cut lies. The cut then is a plain filter on the
    readings, which are neither sorted nor moved.
    """
    from pumpguard.operators.ranking import running_total

    sizes = clean.groupBy(by, KEY).agg(F.count("*").alias("_size"))
    totals = running_total(sizes, [by], [KEY], "_size", "_before")
    # At most one sample for each group.
    cuts = totals.where((F.col("_before") < n) & (F.col("_before") + F.col("_size") >= n)).collect()
    kept = ~F.col(by).isin([c[by] for c in cuts])
    for cut in cuts:
        own = F.col(by) == cut[by]
        last = clean.where(own & (F.col(KEY) == cut[KEY])).select("row_no").orderBy("row_no").limit(n - cut["_before"]).agg(F.max("row_no")).first()[0]
        kept = kept | (own & ((F.col(KEY) < cut[KEY]) | ((F.col(KEY) == cut[KEY]) & (F.col("row_no") <= last))))
    return clean.where(kept)

"""Watch the reading stream for device type codes: first landing, samples, known or not."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.functions.encoding import map_category
from pumpguard.streaming.ingest import _drive, landed_stream
from pumpguard.streaming.upsert import read_table, table_at, upsert

log = logging.getLogger(__name__)

SEEN_KEY = ["split", "device_type", "sample_file"]


def _merge_seen(df: DataFrame) -> DataFrame:
    return df.groupBy(*SEEN_KEY).agg(F.min("first_landed").alias("first_landed"))


def run_device_watch(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     files_per_batch: int = 1, max_batches: int | None = None,
                     alerts: list | None = None) -> None:
    """Track (split, device_type, sample_file) first landings; alert on new unknown codes.

    The state is one row per sample and code, upserted per micro-batch. A code not in
    the device dictionary that appears for the first time in a split is logged (and
    appended to ``alerts`` when given).
    """
    done = {"n": 0}

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = (batch.where(F.col("device_type").isNotNull())
                .groupBy(*SEEN_KEY).agg(F.min("ingested_at").alias("first_landed")))
        pairs = seen.select("split", "device_type").distinct()
        if table_at(spark, table).version():
            before = read_table(spark, table).select("split", "device_type").distinct()
            pairs = pairs.join(before, ["split", "device_type"], "left_anti")
        for r in pairs.where(map_category("device_type").isNull()).collect():
            log.warning("new unknown device code %r in %s (batch %d)", r["device_type"], r["split"], batch_id)
            if alerts is not None:
                alerts.append((r["split"], r["device_type"], batch_id))
        upsert(seen, table, ["device_type"], _merge_seen, buckets=16)
        done["n"] += 1

    q = (landed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(each)
         .option("checkpointLocation", f"{checkpoint}/devices").trigger(availableNow=True).start())
    _drive(q, done, max_batches)


def device_first_seen(spark: SparkSession, table: str) -> DataFrame:
    """Per (split, device_type): first landing, samples carrying it, and whether it is known."""
    seen = read_table(spark, table)
    return seen.groupBy("split", "device_type").agg(
        F.min("first_landed").alias("first_landed"), F.count(F.lit(1)).alias("samples")) \
        .withColumn("known", map_category("device_type").isNotNull())

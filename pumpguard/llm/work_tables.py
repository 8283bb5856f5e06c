"""Intermediate tables of one run in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpguard.session import new_work_dir


class WorkTables:
    """Writes tables that later steps read more than once, and removes them when told to.

    A written table ends the lineage and outlives lost executors. ``drop`` removes a table of
    this run as soon as nothing reads it; tables behind a returned DataFrame have to stay.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[len(self._paths)] = (out, path)
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table, path in self._paths.values():
            if any(table is t for t in tables):
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

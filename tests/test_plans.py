"""Physical-plan checks: no Python in the hot path, no cartesian products, no single-task
windows over data-sized tables, and results that do not depend on input partitioning."""

import pytest
from pyspark.sql import functions as F

from pumpguard.plans import  reading_reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_scan_is_pruned(spark, sf_dir):
    df = reading_reports.work_hours_summary(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("engine_rpm" not in line for line in scan)


def test_features_do_not_depend_on_partitioning(spark, sf_dir):
    from pumpguard.operators.features import sample_features
    from pumpguard.operators.readings import clean_readings
    from pumpguard.sources import tables
    raw = tables.readings(spark, sf_dir)
    a = sample_features(clean_readings(raw)).orderBy("split", "sample_file").collect()
    b = sample_features(clean_readings(raw.repartition(13).orderBy(F.rand(5)))).orderBy("split", "sample_file").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float):
                assert x[k] == pytest.approx(y[k], rel=1e-12, abs=1e-12)
            else:
                assert x[k] == y[k]

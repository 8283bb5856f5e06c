import pytest

from pumpguard.plans import sensor_stats as ss
from tests.oracle import assert_same, duck

G = ["split", "sample_file", "sensor"]
CASES = [
    (ss.sensor_min_max_mean, ss.SENSOR_MIN_MAX_MEAN_SQL, G),
    (ss.sensor_distinct_counts, ss.SENSOR_DISTINCT_COUNTS_SQL, G),
    (ss.sensor_medians, ss.SENSOR_MEDIANS_SQL, G),
    (ss.sensor_std, ss.SENSOR_STD_SQL, G),
    (ss.sensor_skewness, ss.SENSOR_SKEWNESS_SQL, G),
    (ss.sensor_kurtosis, ss.SENSOR_KURTOSIS_SQL, G),
    (ss.sensor_normality_pvalue, ss.SENSOR_NORMALITY_PVALUE_SQL, G),
    (ss.sensor_histogram_bins, ss.SENSOR_HISTOGRAM_BINS_SQL, G),
    (ss.extended_sensor_profile, ss.EXTENDED_SENSOR_PROFILE_SQL, G),
    (ss.rpm_correlation, ss.RPM_CORRELATION_SQL, ["split", "sample_file"]),
    (ss.features_with_rpm_corr, ss.FEATURES_WITH_RPM_CORR_SQL, ["split", "sample_file"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_stat_matches_sql(spark, odd_dir, query, sql, keys):
    assert_same(query(spark, odd_dir), duck(odd_dir, sql), keys, rtol=1e-7, atol=1e-9)


def test_approx_medians_within_one_percent_of_rank(spark, odd_dir):
    import math

    from pumpguard.plans.common import clean
    est = {(r["split"], r["sample_file"], r["sensor"]): r["median_estimate"]
           for r in ss.approx_sensor_medians(spark, odd_dir).collect()}
    long = ss._long_all(spark, odd_dir).where("value IS NOT NULL").toPandas()
    assert clean is not None
    for key, g in long.groupby(["split", "sample_file", "sensor"]):
        v = sorted(g["value"])
        n = len(v)
        m = est[key]
        lo = sum(x < m for x in v) + 1
        hi = sum(x <= m for x in v)
        mid = math.ceil(n / 2)
        tol = math.ceil(0.01 * n)
        assert hi >= lo and (lo - tol <= mid <= hi + tol), (key, n, lo, hi)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {(r["split"], r["sample_file"], r["sensor"]): r["distinct_values"]
             for r in ss.sensor_distinct_counts(spark, odd_dir).collect()}
    for r in ss.approx_sensor_distinct_counts(spark, odd_dir).collect():
        e = exact[(r["split"], r["sample_file"], r["sensor"])]
        assert abs(r["distinct_estimate"] - e) <= 0.05 * e

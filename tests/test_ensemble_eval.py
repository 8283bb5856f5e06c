import pytest

from pumpguard.plans import ensemble as en


def test_approx_threshold_counts(spark, sf_dir):
    r = en.approx_threshold_for_positive_count(spark, sf_dir).first()
    assert r["target"] == (23900 * r["test_samples"]) // 52250
    assert abs(r["positives"] - r["target"]) <= max(1, 0.005 * r["target"])

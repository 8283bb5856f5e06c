import pytest

from pumpguard.plans import reading_reports as rr
from tests.oracle import assert_same, duck

CASES = [
    (rr.sample_keys, rr.SAMPLE_KEYS_SQL, ["split", "sample_file"]),
    (rr.device_types_by_split, rr.DEVICE_TYPES_BY_SPLIT_SQL, ["split", "device_type"]),
    (rr.work_hours_summary, rr.WORK_HOURS_SUMMARY_SQL, ["split", "sample_file"]),
    (rr.first_row_values, rr.FIRST_ROW_VALUES_SQL, ["split", "sample_file"]),
    (rr.device_codes, rr.DEVICE_CODES_SQL, ["split", "sample_file"]),
    (rr.device_indicators, rr.DEVICE_INDICATORS_SQL, ["split", "sample_file"]),
    (rr.device_label_balance, rr.DEVICE_LABEL_BALANCE_SQL, ["device_type"]),
    (rr.late_reading_report, rr.LATE_READING_REPORT_SQL, ["split", "sample_file"]),
    (rr.reading_quality_report, rr.READING_QUALITY_REPORT_SQL, ["split"]),
    (rr.sensor_glitch_report, rr.SENSOR_GLITCH_REPORT_SQL, ["split", "sensor"]),
    (rr.label_coverage_report, rr.LABEL_COVERAGE_REPORT_SQL, []),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd_dir, query, sql, keys):
    assert_same(query(spark, odd_dir), duck(odd_dir, sql), keys)

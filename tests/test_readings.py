import pytest
from pumpguard.operators.readings import head_rows


@pytest.mark.parametrize("n", [1, 4, 5, 6, 11, 12, 13, 100])
def test_head_rows_keep_the_first_readings_of_each_split(spark, n):
    rows = [(split, f"{split} {name}", 10 * k) for split, sizes in (("train", {"b": 5, "a": 1, "é": 6}), ("test", {"x": 4}))
            for name, size in sizes.items() for k in range(size)]
    got = head_rows(spark.createDataFrame(rows, "split string, sample_file string, row_no long").repartition(5), n).collect()
    want = [r for split in ("train", "test") for r in sorted(r for r in rows if r[0] == split)[:n]]
    assert sorted(map(tuple, got)) == sorted(want)

"""Rate caps estimated from a progress log made up for the test."""

import pytest

from wordtally.plans.progress import rate_cap_estimates


def test_rate_caps(spark, tmp_path):
    rows = [
        # 2,000 ms and 2 ms a row, on 4 partitions; one report is there twice
        (1, 1, 0, 4, 0, 2000), (1, 1, 1, 4, 1000, 4000), (1, 2, 2, 4, 3000, 8000), (1, 2, 2, 4, 3000, 8000),
        (2, 3, 0, 1, 5, 900), (2, 3, 1, 1, 5, 1100),  # always the same number of rows
        (3, 4, 0, 1, 0, 12000), (3, 4, 1, 1, 10, 12010),  # an empty batch takes too long
        (4, 5, 0, 1, 0, 500), (4, 5, 1, 1, 10, 400),  # more rows take less time
    ]
    columns = "query_id long, run_id long, batch_id long, partitions int, input_rows long, trigger_ms long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "query_progress.parquet"))
    found = {r.query_id: tuple(r)[1:] for r in rate_cap_estimates(spark, str(tmp_path)).collect()}
    assert found[1] == pytest.approx((3, 2000.0, 2.0, 100.0))
    assert found[2] == (2, None, None, None)
    assert found[3][0] == 2 and found[3][3] is None
    assert found[4][2] == pytest.approx(-10.0) and found[4][3] is None

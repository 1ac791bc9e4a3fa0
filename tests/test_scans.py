"""Bucketed ordered scans give the same answers whatever the bucket size."""

from __future__ import annotations

import pytest

from helpers import data_dir, same_rows, spark_rows
from partlog.operators import offsets as O
from partlog.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("bucket", [1, 4, 37])
def test_bucket_size_does_not_change_results(spark, folder, bucket):
    records = read_table(spark, data_dir(folder), "topic_records")
    assert same_rows(spark_rows(O.offset_gaps(records, bucket)), spark_rows(O.offset_gaps(records)))
    for col, name, delta in (("timestamp", "timestamp", "behind_us"), ("received_at", "received_at", "ahead_us")):
        small = O.out_of_order(records, col, name, delta, bucket_size=bucket)
        assert same_rows(spark_rows(small), spark_rows(O.out_of_order(records, col, name, delta)))

"""The message tables are the same however the log is delivered, and account for every record."""

from __future__ import annotations

import pytest
from helpers import data_dir, same_rows, spark_rows
from pyspark.sql import functions as F

from partlog.functions.timeutil import utc_date
from partlog.operators import records as R
from partlog.plans import topic_jobs, warehouse
from partlog.sources.tables import read_table


def _tables(spark, path):
    stored = warehouse.Warehouse(spark, path)
    return [spark_rows(stored.read(t).drop("load")) for t in warehouse.TABLES]


@pytest.mark.parametrize("name,order", [("sf0.001", [2, 1, 2, 0, 1]), ("odd", [0, 2, 1])])
def test_any_order_of_loads_gives_the_same_tables(spark, tmp_path, name, order):
    log = read_table(spark, data_dir(name), "topic_records")
    parts = [log.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)) == i) for i in range(3)]
    whole = warehouse.load_message_warehouse(spark, data_dir(name), str(tmp_path / "whole"))
    expected = _tables(spark, str(tmp_path / "whole"))
    path = str(tmp_path / "parts")
    for i in order:
        warehouse.Warehouse(spark, path).load(parts[i])
    assert all(same_rows(a, b) for a, b in zip(_tables(spark, path), expected))
    assert same_rows(spark_rows(warehouse.Warehouse(spark, path).account()), spark_rows(whole))
    kept = topic_jobs.dedupe_messages_by_id(spark, data_dir(name)).select(*R.POSITION)
    stored = warehouse.Warehouse(spark, str(tmp_path / "whole")).read("messages")
    assert same_rows(spark_rows(stored.select(*R.POSITION)), spark_rows(kept))
    records = R.distinct_records(log).groupBy("topic", utc_date("timestamp").alias("day")).count()
    assert same_rows(spark_rows(whole.select("topic", "day", "records")), spark_rows(records))
    assert whole.where("records <> messages + copies + rejects").count() == 0


def test_an_unfinished_load_changes_nothing(spark, tmp_path, monkeypatch):
    log = read_table(spark, data_dir("sf0.001"), "topic_records")
    tables = warehouse.Warehouse(spark, str(tmp_path))
    tables.load(log.where("partition % 2 = 0"))
    before = _tables(spark, str(tmp_path))
    with monkeypatch.context() as m:
        m.setattr(warehouse, "append_step", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            tables.load(log)
    assert all(same_rows(a, b) for a, b in zip(_tables(spark, str(tmp_path)), before))
    tables.load(log)
    assert tables.account().agg(F.sum("records")).first()[0] == R.distinct_records(log).count()

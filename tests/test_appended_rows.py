"""Jobs that share a folder of appended rows see what earlier jobs wrote there."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir, same_rows, spark_rows
from partlog.plans import group_jobs
from partlog.sources.tables import read_table


def test_lag_is_zero_after_advancing(spark, tmp_path):
    folder, log = data_dir("sf0.001"), str(tmp_path / "commits")
    main = (F.col("group_id") == group_jobs.MAIN_GROUP) & (F.col("topic") == group_jobs.MAIN_TOPIC)
    before = group_jobs.group_lag(spark, folder).where(main)
    assert before.where("lag > 0").count() > 0
    group_jobs.advance_group_offsets(spark, folder, commit_log=log)
    after = group_jobs.group_lag(spark, folder, commit_log=log).where(main & (F.col("end_offset") > 0))
    assert after.count() > 0 and after.where("lag <> 0").count() == 0
    assert group_jobs.resume_group(spark, folder, commit_log=log).count() == 0


def test_reset_shows_in_latest_commits(spark, tmp_path):
    folder, log = data_dir("sf0.001"), str(tmp_path / "commits")
    reset = group_jobs.reset_offsets_to_datetime(spark, folder, commit_log=log)
    latest = group_jobs.latest_commits(spark, folder, commit_log=log).where(F.col("group_id") == group_jobs.AUDIT_GROUP)
    assert same_rows(spark_rows(latest.join(reset, reset.columns, "left_semi").select(reset.columns)), spark_rows(reset))

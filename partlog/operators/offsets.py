"""Offsets, commits and consumer-group lag.

Topic layout comes from the broker's topic list (``topics``); topics that were
deleted but still have records take their partitions from the log.  Commit
reports read the commit log (``offset_commits``), where every commit is a row
and repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlog.operators.scan import DEFAULT_BUCKET, next_at_or_after, ordered_scan, previous_row, running_max
from partlog.functions.timeutil import MICROS_PER_HOUR, micros, utc_hour

GROUP_KEY = ["group_id", "topic", "partition"]
TP = ["topic", "partition"]


def _partition_range(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def listed_partitions(topics: DataFrame) -> DataFrame:
    """(topic, partition) for partitions 0..partitions-1 of every listed topic."""
    return topics.select("topic", F.explode(_partition_range(F.col("partitions"))).alias("partition"))


def topic_partitions(topics: DataFrame, records: DataFrame) -> DataFrame:
    """Partitions of every topic: from the list when listed, else those seen in the log."""
    listed = listed_partitions(topics)
    seen = records.select(*TP).distinct().join(topics.select("topic"), "topic", "left_anti")
    return listed.unionByName(seen)


def end_offsets(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Per partition (listed or seen): end offset (1 + largest offset, 0 if none) and distinct offsets."""
    positions = records.select(*TP, "offset").distinct()
    stats = positions.groupBy(*TP).agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("record_count")
    )
    listed = listed_partitions(topics)
    return listed.join(stats, TP, "full").select(
        *TP,
        F.coalesce(F.col("end_offset"), F.lit(0).cast("long")).alias("end_offset"),
        F.coalesce(F.col("record_count"), F.lit(0).cast("long")).alias("record_count"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current commit per (group, topic, partition) and how many distinct commits it has.

    Latest is the greatest committed_at, then committed_offset, then member_id
    (null lowest).  ``max_by`` partially aggregates map-side, so a partition
    with a long commit history is reduced before the shuffle.
    """
    distinct = commits.distinct()
    order = F.struct("committed_at", "committed_offset", "member_id")
    return distinct.groupBy(*GROUP_KEY).agg(
        F.max_by(F.struct("committed_offset", "committed_at", "member_id"), order).alias("c"),
        F.count(F.lit(1)).alias("commits"),
    ).select(*GROUP_KEY, "c.committed_offset", "c.committed_at", "c.member_id", "commits")


def group_lag(commits: DataFrame, records: DataFrame, topics: DataFrame) -> DataFrame:
    """Committed offset, end offset and lag for every partition of every topic a group commits to."""
    parts = topic_partitions(topics, records)
    keys = commits.select("group_id", "topic").distinct().join(parts, "topic")
    latest = latest_commits(commits).select(*GROUP_KEY, "committed_offset")
    ends = end_offsets(records, topics).select(*TP, "end_offset")
    return (
        keys.join(latest, GROUP_KEY, "left")
        .join(ends, TP, "left")
        .select(
            *GROUP_KEY,
            "committed_offset",
            F.coalesce(F.col("end_offset"), F.lit(0).cast("long")).alias("end_offset"),
            (F.coalesce(F.col("end_offset"), F.lit(0).cast("long")) - F.col("committed_offset")).alias("lag"),
        )
    )


def group_lag_totals(lag: DataFrame) -> DataFrame:
    return lag.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count("committed_offset").alias("committed"),
        F.coalesce(F.sum("lag"), F.lit(0)).cast("long").alias("total_lag"),
        F.max("lag").alias("max_lag"),
    )


def group_position(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """(partition, committed_offset) of one group on one topic: its latest commits."""
    mine = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return latest_commits(mine).select("partition", "committed_offset")


def resume(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Records of ``topic`` the group has not read: at or after its committed offset, all without a commit.

    The group's position has one row per partition, so the join is against a
    table bounded by the topic's partition count.
    """
    pos = group_position(commits, group, topic)
    mine = records.where(F.col("topic") == topic).join(F.broadcast(pos), "partition", "left")
    unread = mine.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    return unread.select("topic", "partition", "offset", "key", "value", "timestamp").distinct()


def advance(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """New committed offsets after reading everything ``resume`` returns; idle partitions keep theirs."""
    pos = group_position(commits, group, topic)
    returned = (
        records.where(F.col("topic") == topic)
        .join(F.broadcast(pos), "partition", "left")
        .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
    )
    seen = records.where(F.col("topic") == topic).select("partition").distinct()
    parts = pos.select("partition").unionByName(seen).distinct()
    return (
        parts.join(pos, "partition", "left")
        .join(returned, "partition", "left")
        .select(
            F.lit(group).alias("group_id"),
            F.lit(topic).alias("topic"),
            "partition",
            F.coalesce(F.col("next_offset"), F.col("committed_offset")).alias("committed_offset"),
        )
    )


def as_commits(offsets: DataFrame, member_id: Column, metadata: Column, committed_at: Column | None = None) -> DataFrame:
    """Shape (group_id, topic, partition, committed_offset) rows as commit-log rows."""
    return offsets.select(
        *GROUP_KEY,
        "committed_offset",
        (committed_at if committed_at is not None else F.current_timestamp()).alias("committed_at"),
        member_id.cast("string").alias("member_id"),
        metadata.cast("string").alias("metadata"),
    )


def offsets_for_time(records: DataFrame, topics: DataFrame, at: Column) -> DataFrame:
    """Per partition of ``end_offsets``: the smallest offset whose record time is at or after ``at``."""
    later = records.where(F.col("timestamp") >= at).groupBy(*TP).agg(F.min("offset").alias("offset"))
    return end_offsets(records, topics).select(*TP).join(later, TP, "left")


def reset_offsets_to_datetime(
    commits: DataFrame, records: DataFrame, topics: DataFrame, group: str, at: Column
) -> DataFrame:
    """Offsets that replay ``group`` from time ``at``: offsets_for_time, or the end offset when nothing is that late."""
    group_topics = commits.where(F.col("group_id") == group).select("topic").distinct()
    parts = topic_partitions(topics, records).join(group_topics, "topic", "left_semi")
    ends = end_offsets(records, topics).select(*TP, "end_offset")
    found = offsets_for_time(records, topics, at)
    return (
        parts.join(found, TP, "left")
        .join(ends, TP, "left")
        .select(
            F.lit(group).alias("group_id"),
            *TP,
            F.coalesce(F.col("offset"), F.col("end_offset"), F.lit(0).cast("long")).alias("committed_offset"),
        )
    )


def _hour_bucket(ts: str) -> Column:
    return F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def commit_anomalies(commits: DataFrame, records: DataFrame, topics: DataFrame) -> DataFrame:
    """Commits that rewind a group's offset, or that point past the partition's end offset.

    The previous commit comes from an hour-bucketed ordered scan, so a group
    partition with a long, busy commit history is not sorted in one task.
    """
    distinct = commits.select(*GROUP_KEY, "committed_at", "committed_offset").distinct()
    with_prev = previous_row(
        distinct, GROUP_KEY, ["committed_at", "committed_offset"], _hour_bucket("committed_at"), ["committed_offset"]
    ).withColumnRenamed("prev_committed_offset", "previous_offset")
    rewinds = with_prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        *GROUP_KEY, "committed_at", F.lit("rewind").alias("kind"), "committed_offset", "previous_offset"
    )
    # One end offset per partition (bounded by the partition count), broadcast so that a
    # partition with a long commit history is checked map-side.
    ends = end_offsets(records, topics).select(*TP, "end_offset")
    beyond = distinct.join(F.broadcast(ends), TP).where(F.col("committed_offset") > F.col("end_offset")).select(
        *GROUP_KEY,
        "committed_at",
        F.lit("beyond_end").alias("kind"),
        "committed_offset",
        F.lit(None).cast("long").alias("previous_offset"),
    )
    return rewinds.unionByName(beyond)


def stalled_partitions(commits: DataFrame, lag: DataFrame, min_stall_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Partitions with lag whose committed offset has not changed for at least ``min_stall_us``.

    ``since`` is the first commit of the trailing run of commits that all carry
    the current offset: the latest commit whose offset differs from the commit
    before it.  The previous commit comes from the hour-bucketed ordered scan
    and ``since`` from a map-side ``max`` per partition, so no partition's
    history is sorted or joined in one task.  The report time is the latest
    commit in the log (one scalar, fetched first).
    """
    distinct = commits.select(*GROUP_KEY, "committed_at", "committed_offset").distinct()
    with_prev = previous_row(
        distinct, GROUP_KEY, ["committed_at", "committed_offset"], _hour_bucket("committed_at"), ["committed_offset"]
    )
    starts_run = F.col("prev_committed_offset").isNull() | (F.col("committed_offset") != F.col("prev_committed_offset"))
    since = with_prev.groupBy(*GROUP_KEY).agg(
        F.max(F.when(starts_run, F.struct("committed_at", "committed_offset"))).alias("_start")
    ).select(*GROUP_KEY, F.col("_start.committed_at").alias("since"))
    report_us = commits.agg(F.max(micros("committed_at")).alias("t")).first()["t"]
    if report_us is None:
        return lag.limit(0).select(*GROUP_KEY, "committed_offset", "lag", F.lit(None).cast("timestamp").alias("since"))
    return (
        lag.where(F.col("committed_offset").isNotNull() & (F.col("lag") > 0))
        .join(since, GROUP_KEY)
        .where(F.lit(report_us) - micros("since") >= F.lit(min_stall_us))
        .select(*GROUP_KEY, "committed_offset", "lag", "since")
    )


def lag_history_hourly(commits: DataFrame, records: DataFrame, first_hour_end: Column, hours: int) -> DataFrame:
    """Lag per group partition at each of ``hours`` hour ends starting at ``first_hour_end``.

    Records and commits are bucketed to the hour end that first covers them and
    reduced to one row per bucket (largest offset, latest commit); a running
    maximum over each key's hour grid then carries values forward.  The grid is
    generated per key with ``explode(sequence(...))``, so nothing is
    cross-joined and each window partition holds ``hours`` rows.
    """
    first_us = micros(first_hour_end)
    last_us = first_us + F.lit((hours - 1) * MICROS_PER_HOUR)

    def hour_end(ts: Column) -> Column:
        us = micros(ts)
        k = F.greatest(F.ceil((us - first_us) / F.lit(MICROS_PER_HOUR)).cast("long"), F.lit(0).cast("long"))
        return first_us + k * F.lit(MICROS_PER_HOUR)

    rec = (
        records.select(*TP, "offset", hour_end(F.col("timestamp")).alias("h"))
        .where(F.col("h") <= last_us)
        .groupBy(*TP, "h")
        .agg(F.max("offset").alias("max_offset"))
    )
    com = (
        commits.select(*GROUP_KEY, "committed_at", "committed_offset", hour_end(F.col("committed_at")).alias("h"))
        .where(F.col("h") <= last_us)
        .groupBy(*GROUP_KEY, "h")
        .agg(F.max(F.struct("committed_at", "committed_offset")).alias("c"))
    )
    grid = commits.select(*GROUP_KEY).distinct().select(
        *GROUP_KEY,
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k"),
    ).withColumn("h", first_us + F.col("k").cast("long") * F.lit(MICROS_PER_HOUR))
    w = Window.partitionBy(*GROUP_KEY).orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(rec, [*TP, "h"], "left").join(com, [*GROUP_KEY, "h"], "left")
    carried = joined.select(
        *GROUP_KEY,
        F.timestamp_micros(F.col("h")).alias("hour_end"),
        F.max("max_offset").over(w).alias("max_offset"),
        F.max("c").over(w).alias("c"),
    )
    return carried.select(
        *GROUP_KEY,
        "hour_end",
        F.coalesce(F.col("max_offset") + 1, F.lit(0).cast("long")).alias("end_offset"),
        F.col("c.committed_offset").alias("committed_offset"),
        (F.coalesce(F.col("max_offset") + 1, F.lit(0).cast("long")) - F.col("c.committed_offset")).alias("lag"),
    )


def rebalance_events(commits: DataFrame) -> DataFrame:
    """Consecutive commits of a partition by different members: the partition moved between them."""
    distinct = commits.where(F.col("member_id").isNotNull()).select(
        *GROUP_KEY, "committed_at", "committed_offset", "member_id"
    ).distinct()
    scanned = previous_row(
        distinct, GROUP_KEY, ["committed_at", "committed_offset", "member_id"], _hour_bucket("committed_at"), ["member_id"]
    )
    return scanned.where(
        F.col("prev_member_id").isNotNull() & (F.col("prev_member_id") != F.col("member_id"))
    ).select(*GROUP_KEY, F.col("committed_at").alias("at"), F.col("prev_member_id").alias("from_member"),
             F.col("member_id").alias("to_member"))


def member_sessions(commits: DataFrame, gap_us: int = 15 * 60 * 1_000_000) -> DataFrame:
    """Each member's commits split into sessions at silences of ``gap_us`` or more.

    Session starts come from the gap to the previous commit time; each commit
    then belongs to the latest start at or before it.  Both steps are
    hour-bucketed ordered scans over the member's distinct commit times, so a
    very busy member is spread over many tasks.
    """
    key = ["group_id", "member_id"]
    distinct = commits.where(F.col("member_id").isNotNull()).distinct()
    times = distinct.select(*key, "committed_at").distinct()
    bucket = _hour_bucket("committed_at")
    with_prev = previous_row(times, key, ["committed_at"], bucket, ["committed_at"])
    gap = micros("committed_at") - micros("prev_committed_at")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("prev_committed_at").isNull() | (gap >= gap_us), F.col("committed_at"))
    )
    sessions = running_max(starts, key, ["committed_at"], bucket, "_start", "session_start").select(
        *key, "committed_at", "session_start"
    )
    return distinct.join(sessions, [*key, "committed_at"]).groupBy(*key, "session_start").agg(
        F.max("committed_at").alias("session_end"),
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("topic", "partition").alias("partitions"),
    ).select(*key, "session_start", "session_end", "commits", "partitions")


def group_members_report(members: DataFrame, commits: DataFrame) -> DataFrame:
    """Members of each group with the partitions their group's latest commits assign them."""
    latest = latest_commits(commits).where(F.col("member_id").isNotNull())
    owned = latest.groupBy("group_id", "member_id").agg(
        F.sort_array(F.collect_list(F.struct("topic", "partition"))).alias("_parts")
    )
    everyone = members.select("group_id", "member_id").unionByName(latest.select("group_id", "member_id")).distinct()
    return everyone.join(owned, ["group_id", "member_id"], "left").select(
        "group_id",
        "member_id",
        F.when(F.col("_parts").isNull(), 0).otherwise(F.size("_parts")).cast("long").alias("n_partitions"),
        F.coalesce(
            F.transform("_parts", lambda p: F.concat(p["topic"], F.lit(":"), p["partition"].cast("string"))),
            F.array().cast("array<string>"),
        ).alias("partitions"),
    )


def range_assignment(members: DataFrame, commits: DataFrame, topics: DataFrame, records: DataFrame) -> DataFrame:
    """Kafka's range assignor: per group and topic, consecutive partition ranges to sorted members."""
    group_topics = commits.select("group_id", "topic").distinct()
    mem = members.select("group_id", "member_id").distinct().join(group_topics.select("group_id").distinct(), "group_id")
    mem = mem.withColumn("_i", F.row_number().over(Window.partitionBy("group_id").orderBy("member_id")) - 1)
    m = mem.groupBy("group_id").agg(F.count(F.lit(1)).alias("_m"))
    parts = topic_partitions(topics, records)
    # Position of each partition in its topic's ascending list (partition numbers seen in the log
    # for an unlisted topic need not be 0..n-1); one window row per partition of a topic.
    parts = parts.withColumn("_pos", F.row_number().over(Window.partitionBy("topic").orderBy("partition")) - 1)
    n = parts.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    grid = group_topics.join(m, "group_id").join(n, "topic").join(parts, "topic")
    q = F.floor(F.col("_n") / F.col("_m")).cast("long")
    r = (F.col("_n") - q * F.col("_m")).cast("long")
    p = F.col("_pos").cast("long")
    idx = F.when(p < r * (q + 1), F.floor(p / (q + 1))).otherwise(
        r + F.floor((p - r * (q + 1)) / F.when(q > 0, q))
    ).cast("long")
    return grid.withColumn("_i", idx).join(mem, ["group_id", "_i"]).select(
        "group_id", "topic", "partition", "member_id"
    )


def offset_gaps(records: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets between the smallest and largest offset of each partition."""
    positions = records.select(*TP, "offset").distinct()
    scanned = ordered_scan(positions, TP, "offset", bucket_size=bucket_size)
    return scanned.where(F.col("offset") - F.col("prev_order") > 1).select(
        *TP,
        (F.col("prev_order") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_order") - 1).alias("missing"),
    )


def out_of_order(
    records: DataFrame, time_col: str, out_name: str, delta_name: str, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Records whose ``time_col`` is earlier than the latest one among lower offsets of the partition."""
    rows = records.where(F.col(time_col).isNotNull()).select(*TP, "offset", time_col).distinct()
    rows = rows.withColumn("_t", micros(time_col))
    scanned = ordered_scan(rows, TP, "offset", value="_t", bucket_size=bucket_size)
    return scanned.where(F.col("_t") < F.col("prior_max")).select(
        *TP, "offset", F.col(time_col).alias(out_name), (F.col("prior_max") - F.col("_t")).alias(delta_name)
    )


def start_from(records: DataFrame, start: str = "earliest", ends: DataFrame | None = None) -> DataFrame:
    """Where a new consumer group begins: every record ("earliest"), or those at or after ``ends``.

    ``ends`` is a saved (topic, partition, end_offset) snapshot taken when the
    group first started ("latest"); keeping it fixed makes restarts resume from
    the same place.  The snapshot has one row per partition.
    """
    if start == "earliest":
        return records
    if ends is None:
        raise ValueError("start='latest' needs the saved end offsets of the group's first start")
    joined = records.join(F.broadcast(ends.select(*TP, "end_offset")), TP, "left")
    kept = joined.where(F.col("offset") >= F.coalesce(F.col("end_offset"), F.lit(0).cast("long")))
    return kept.drop("end_offset")


def catch_up_eta(commits: DataFrame, lag: DataFrame, window_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Per lagging group partition: commit progress over the trailing window and the time to clear the lag.

    The report time is the latest commit in the log.  ``offsets_per_s`` is the
    committed offset now minus the committed offset at (report time - window),
    over the window; ``eta_s`` is lag / rate, null when the group made no
    progress (or had no commit) at the window's start.  Both positions come
    from ``max_by`` aggregates per partition.
    """
    report_us = commits.agg(F.max(micros("committed_at")).alias("t")).first()["t"]
    schema_cols = [*GROUP_KEY, "lag", F.lit(None).cast("double").alias("offsets_per_s"),
                   F.lit(None).cast("double").alias("eta_s")]
    if report_us is None:
        return lag.limit(0).select(*schema_cols)
    start_us = report_us - window_us
    order = F.struct("committed_at", "committed_offset")
    before = (
        commits.where(micros("committed_at") <= F.lit(start_us))
        .groupBy(*GROUP_KEY)
        .agg(F.max_by("committed_offset", order).alias("_start_offset"))
    )
    rate = (F.col("committed_offset") - F.col("_start_offset")) / F.lit(window_us / 1_000_000)
    return (
        lag.where(F.col("committed_offset").isNotNull() & (F.col("lag") > 0))
        .join(before, GROUP_KEY, "left")
        .select(*GROUP_KEY, "lag", rate.alias("offsets_per_s"))
        .withColumn("eta_s", F.when(F.col("offsets_per_s") > 0, F.col("lag") / F.col("offsets_per_s")))
    )


def commit_activity_hourly(commits: DataFrame) -> DataFrame:
    """Per group, topic and UTC hour: commits, partitions committed, net offsets advanced and rewinds.

    A partition's step in an hour is its last committed offset of the hour
    minus its last committed offset of the previous hour in which it
    committed; its first hour has no step.  ``offsets_advanced`` sums the
    steps (a rewind counts negative) and ``rewinds`` counts negative steps.
    Commits are reduced to one row per partition and hour first, so the window
    that finds the previous hour runs over hours, not over commits.
    """
    distinct = commits.select(*GROUP_KEY, "committed_at", "committed_offset").distinct()
    per_hour = distinct.groupBy(*GROUP_KEY, utc_hour("committed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("_last"),
    )
    prev = F.lag("_last").over(Window.partitionBy(*GROUP_KEY).orderBy("hour"))
    stepped = per_hour.withColumn("_step", F.col("_last") - prev)
    return stepped.groupBy("group_id", "topic", "hour").agg(
        F.sum("_n").cast("long").alias("commits"),
        F.count(F.lit(1)).alias("partitions"),
        F.coalesce(F.sum("_step"), F.lit(0)).cast("long").alias("offsets_advanced"),
        F.count_if(F.col("_step") < 0).alias("rewinds"),
    )


def time_lag(commits: DataFrame, records: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """How long the next message of each group partition has waited: now, and at worst since the first commit.

    A commit holds until the next one of its partition, the last until the latest commit in the log.  Its lag is the end of that
    time less the record time of the first record it leaves unread, or 0.  Commits are matched to records by offset, in buckets.
    """
    distinct = commits.select(*GROUP_KEY, "committed_at", "committed_offset").distinct()
    order = ["committed_at", "committed_offset"]
    chained = previous_row(distinct, GROUP_KEY, order, _hour_bucket("committed_at"), ["committed_offset"])
    held = chained.where(F.col("prev_committed_offset").isNotNull()).select(
        *GROUP_KEY, F.col("prev_committed_offset").alias("offset"), F.col("committed_at").alias("until"), F.lit(False).alias("last"))
    report = commits.agg(F.max("committed_at").alias("until"))
    last = distinct.groupBy(*GROUP_KEY).agg(F.max(F.struct(*order)).alias("c")).select(*GROUP_KEY, F.col("c.committed_offset").alias("offset"))
    holds = held.unionByName(last.join(F.broadcast(report)).select(*GROUP_KEY, "offset", "until", F.lit(True).alias("last")))
    positions = records.select(*TP, "offset", "timestamp").dropDuplicates([*TP, "offset"])
    waiting = next_at_or_after(holds, positions, TP, "offset", "timestamp", "waits_from", bucket_size)
    lag = F.greatest(F.lit(0), F.coalesce(micros("until") - micros("waits_from"), F.lit(0))).cast("long")
    measured = holds.join(waiting, [*TP, "offset"]).withColumn("lag_us", lag)
    return measured.groupBy(*GROUP_KEY).agg(
        F.max(F.when(F.col("last"), F.col("lag_us"))).alias("lag_us"),
        F.max(F.struct("lag_us", (-micros("until")).alias("early"))).alias("worst"),
    ).select(*GROUP_KEY, "lag_us", F.col("worst.lag_us").alias("max_lag_us"), F.timestamp_micros(-F.col("worst.early")).alias("max_lag_at"))


def ownership_intervals(commits: DataFrame) -> DataFrame:
    """Per group partition, the times during which each member owned it: runs of commits by one member, however far apart.

    Repeated rows count once, and operator resets are passed over.  An interval is named by its first commit, found with a running
    maximum over the commits at which the member changes, so no partition's history is gathered in one task.
    """
    order = ["committed_at", "committed_offset", "member_id", "metadata"]
    owned = commits.where(F.col("member_id").isNotNull()).distinct()
    chained = previous_row(owned, GROUP_KEY, order, _hour_bucket("committed_at"), ["member_id"])
    change = F.col("prev_member_id").isNull() | (F.col("prev_member_id") != F.col("member_id"))
    marked = running_max(chained.withColumn("_start", F.when(change, F.struct(*order[:3]))), GROUP_KEY, order, _hour_bucket("committed_at"), "_start", "_interval")
    return marked.groupBy(*GROUP_KEY, "member_id", "_interval").agg(
        F.min("committed_at").alias("owned_from"), F.max("committed_at").alias("owned_until"), F.count(F.lit(1)).alias("commits")
    ).select(*GROUP_KEY, "member_id", "owned_from", "owned_until", "commits")

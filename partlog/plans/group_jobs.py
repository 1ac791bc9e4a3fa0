"""Batch jobs on consumer groups: positions, lag, commits and membership, over a table folder.

Jobs that move a group (advance, reset) append their new commits to a commit
log segment and return those commits.  Give these jobs and the reports the same
``commit_log`` folder, and later ones see what earlier ones committed; by default
the segment is a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.operators import offsets as O
from partlog.sources.sinks import append_segment
from partlog.sources.tables import read_table, read_with_appended
from partlog.sources.workdir import fresh_dir

MAIN_TOPIC = "orders.placed"
MAIN_GROUP = "orders-consumers"
AUDIT_GROUP = "orders-audit"


def _at(text: str):
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ssXXX")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _commits(spark: SparkSession, folder: str, commit_log: str | None) -> DataFrame:
    return read_with_appended(spark, folder, "offset_commits", commit_log)


def _commit(spark: SparkSession, new: DataFrame, metadata: str, commit_log: str | None) -> DataFrame:
    """Append new offsets as commits without a member, and return what was written."""
    commits = O.as_commits(new, F.lit(None), F.lit(metadata))
    segment = append_segment(commits, commit_log or fresh_dir(spark, "commits"))
    return spark.read.schema(commits.schema).parquet(segment).select(*O.GROUP_KEY, "committed_offset")


def group_lag(spark: SparkSession, folder: str, commit_log: str | None = None) -> DataFrame:
    return O.group_lag(_commits(spark, folder, commit_log), _t(spark, folder, "topic_records"), _t(spark, folder, "topics"))


def group_lag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return O.group_lag_totals(group_lag(spark, folder))


def _all_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The commit logs of all groups, those that are scaled up and down included."""
    return _t(spark, folder, "offset_commits").unionByName(_t(spark, folder, "elastic_commits"))


def group_time_lag(spark: SparkSession, folder: str) -> DataFrame:
    return O.time_lag(_all_commits(spark, folder), _t(spark, folder, "topic_records"))


def partition_ownership_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return O.ownership_intervals(_all_commits(spark, folder))


def latest_commits(spark: SparkSession, folder: str, commit_log: str | None = None) -> DataFrame:
    return O.latest_commits(_commits(spark, folder, commit_log))


def resume_group(
    spark: SparkSession, folder: str, group: str = MAIN_GROUP, topic: str = MAIN_TOPIC, commit_log: str | None = None
) -> DataFrame:
    return O.resume(_t(spark, folder, "topic_records"), _commits(spark, folder, commit_log), group, topic)


def advance_group_offsets(
    spark: SparkSession, folder: str, group: str = MAIN_GROUP, topic: str = MAIN_TOPIC, commit_log: str | None = None
) -> DataFrame:
    """New offsets after consuming what resume_group returns, appended to a commit log segment."""
    new = O.advance(_t(spark, folder, "topic_records"), _commits(spark, folder, commit_log), group, topic)
    return _commit(spark, new, "", commit_log)


def reset_offsets_to_datetime(
    spark: SparkSession, folder: str, group: str = AUDIT_GROUP, at: str = "2026-03-05T12:00:00Z",
    commit_log: str | None = None,
) -> DataFrame:
    """Offsets replaying ``group`` from ``at``, appended as operator resets to a commit log segment."""
    new = O.reset_offsets_to_datetime(
        _commits(spark, folder, commit_log), _t(spark, folder, "topic_records"), _t(spark, folder, "topics"), group, _at(at)
    )
    return _commit(spark, new, "reset-offsets", commit_log)


def commit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return O.commit_anomalies(_t(spark, folder, "offset_commits"), _t(spark, folder, "topic_records"), _t(spark, folder, "topics"))


def stalled_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return O.stalled_partitions(_t(spark, folder, "offset_commits"), group_lag(spark, folder))


def group_catch_up_eta(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each lagging group partition is committing, and when it would catch up at that pace."""
    return O.catch_up_eta(_t(spark, folder, "offset_commits"), group_lag(spark, folder))


def commit_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """How actively each group commits per topic and hour, and how far its offsets moved."""
    return O.commit_activity_hourly(_t(spark, folder, "offset_commits"))


def lag_history_hourly(
    spark: SparkSession, folder: str, first_hour_end: str = "2026-03-02T01:00:00Z", hours: int = 168
) -> DataFrame:
    return O.lag_history_hourly(
        _t(spark, folder, "offset_commits"), _t(spark, folder, "topic_records"), _at(first_hour_end), hours
    )


def rebalance_events(spark: SparkSession, folder: str) -> DataFrame:
    return O.rebalance_events(_t(spark, folder, "offset_commits"))


def member_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return O.member_sessions(_t(spark, folder, "offset_commits"))


def group_members_report(spark: SparkSession, folder: str) -> DataFrame:
    return O.group_members_report(_t(spark, folder, "group_members"), _t(spark, folder, "offset_commits"))


def range_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return O.range_assignment(
        _t(spark, folder, "group_members"), _t(spark, folder, "offset_commits"), _t(spark, folder, "topics"),
        _t(spark, folder, "topic_records"),
    )


# Reference SQL (DuckDB, one view per table) stating what each group report returns.

_LATEST_CTE = """
latest AS (
    SELECT group_id, topic, partition, committed_offset, committed_at, member_id FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                     ORDER BY committed_at DESC, committed_offset DESC, member_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM offset_commits)) WHERE rn = 1)
"""

_LAG_CTE = _LATEST_CTE + """,
parts AS (
    SELECT topic, unnest(range(partitions))::INT AS partition FROM topics
    UNION ALL
    SELECT DISTINCT topic, partition FROM topic_records WHERE topic NOT IN (SELECT topic FROM topics)),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, partition),
keys AS (SELECT DISTINCT c.group_id, c.topic, p.partition FROM offset_commits c JOIN parts p ON c.topic = p.topic),
lag AS (
    SELECT k.group_id, k.topic, k.partition, l.committed_offset, coalesce(e.end_offset, 0)::BIGINT AS end_offset,
           coalesce(e.end_offset, 0) - l.committed_offset AS lag
    FROM keys k LEFT JOIN latest l USING (group_id, topic, partition) LEFT JOIN ends e USING (topic, partition))
"""

GROUP_LAG_SQL = "WITH " + _LAG_CTE + "SELECT * FROM lag"

GROUP_LAG_TOTALS_SQL = "WITH " + _LAG_CTE + """
SELECT group_id, topic, count(*)::BIGINT AS partitions, count(committed_offset)::BIGINT AS committed,
       coalesce(sum(lag), 0)::BIGINT AS total_lag, max(lag) AS max_lag
FROM lag GROUP BY group_id, topic
"""

LATEST_COMMITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                   ORDER BY committed_at DESC, committed_offset DESC, member_id DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY group_id, topic, partition) AS commits FROM d)
SELECT group_id, topic, partition, committed_offset, committed_at, member_id, commits::BIGINT AS commits FROM r WHERE rn = 1
"""

RESUME_GROUP_SQL = "WITH " + _LATEST_CTE + """
SELECT DISTINCT r.topic, r.partition, r."offset", r.key, r.value, r."timestamp"
FROM topic_records r LEFT JOIN latest l
  ON l.group_id = 'orders-consumers' AND l.topic = r.topic AND l.partition = r.partition
WHERE r.topic = 'orders.placed' AND (l.committed_offset IS NULL OR r."offset" >= l.committed_offset)
"""

ADVANCE_GROUP_OFFSETS_SQL = "WITH " + _LATEST_CTE + """,
mine AS (SELECT partition, committed_offset FROM latest WHERE group_id = 'orders-consumers' AND topic = 'orders.placed'),
returned AS (
    SELECT r.partition, max(r."offset") + 1 AS next_offset
    FROM topic_records r LEFT JOIN mine m ON m.partition = r.partition
    WHERE r.topic = 'orders.placed' AND (m.committed_offset IS NULL OR r."offset" >= m.committed_offset)
    GROUP BY r.partition),
parts AS (SELECT partition FROM mine UNION SELECT DISTINCT partition FROM topic_records WHERE topic = 'orders.placed')
SELECT 'orders-consumers' AS group_id, 'orders.placed' AS topic, p.partition,
       coalesce(x.next_offset, m.committed_offset) AS committed_offset
FROM parts p LEFT JOIN mine m USING (partition) LEFT JOIN returned x USING (partition)
"""

COMMIT_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY committed_at, committed_offset) AS prev FROM d),
listed AS (SELECT topic, unnest(range(partitions))::INT AS partition FROM topics),
stats AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, partition),
ends AS (
    SELECT coalesce(a.topic, s.topic) AS topic, coalesce(a.partition, s.partition) AS partition,
           coalesce(s.end_offset, 0) AS end_offset
    FROM listed a FULL JOIN stats s ON a.topic = s.topic AND a.partition = s.partition)
SELECT group_id, topic, partition, committed_at, 'rewind' AS kind, committed_offset, prev AS previous_offset
FROM l WHERE committed_offset < prev
UNION ALL
SELECT d.group_id, d.topic, d.partition, d.committed_at, 'beyond_end', d.committed_offset, NULL::BIGINT
FROM d JOIN ends e ON d.topic = e.topic AND d.partition = e.partition WHERE d.committed_offset > e.end_offset
"""

REBALANCE_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset, member_id
           FROM offset_commits WHERE member_id IS NOT NULL),
l AS (SELECT *, lag(member_id) OVER (PARTITION BY group_id, topic, partition
                                     ORDER BY committed_at, committed_offset, member_id) AS prev FROM d)
SELECT group_id, topic, partition, committed_at AS "at", prev AS from_member, member_id AS to_member
FROM l WHERE prev IS NOT NULL AND prev <> member_id
"""

MEMBER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits WHERE member_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(committed_at) OVER w IS NULL
                       OR epoch_us(committed_at) - epoch_us(lag(committed_at) OVER w) >= 900000000 THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY group_id, member_id ORDER BY committed_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY group_id, member_id ORDER BY committed_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT group_id, member_id, min(committed_at) AS session_start, max(committed_at) AS session_end,
       count(*)::BIGINT AS commits, count(DISTINCT (topic, partition))::BIGINT AS partitions
FROM s GROUP BY group_id, member_id, session
"""

GROUP_MEMBERS_REPORT_SQL = "WITH " + _LATEST_CTE + """,
owned AS (
    SELECT group_id, member_id, count(*) AS n,
           list(topic || ':' || partition::VARCHAR ORDER BY topic, partition) AS parts
    FROM latest WHERE member_id IS NOT NULL GROUP BY group_id, member_id),
everyone AS (
    SELECT group_id, member_id FROM group_members
    UNION SELECT group_id, member_id FROM latest WHERE member_id IS NOT NULL)
SELECT e.group_id, e.member_id, coalesce(o.n, 0)::BIGINT AS n_partitions, coalesce(o.parts, []::VARCHAR[]) AS partitions
FROM everyone e LEFT JOIN owned o USING (group_id, member_id)
"""

RANGE_ASSIGNMENT_SQL = """
WITH parts AS (
    SELECT topic, unnest(range(partitions))::INT AS partition FROM topics
    UNION ALL
    SELECT DISTINCT topic, partition FROM topic_records WHERE topic NOT IN (SELECT topic FROM topics)),
gt AS (SELECT DISTINCT group_id, topic FROM offset_commits),
mem AS (
    SELECT group_id, member_id, row_number() OVER (PARTITION BY group_id ORDER BY member_id) - 1 AS i,
           count(*) OVER (PARTITION BY group_id) AS m
    FROM (SELECT DISTINCT group_id, member_id FROM group_members WHERE group_id IN (SELECT group_id FROM gt))),
ranked AS (SELECT topic, partition, row_number() OVER (PARTITION BY topic ORDER BY partition) - 1 AS pos FROM parts),
n AS (SELECT topic, count(*) AS n FROM parts GROUP BY topic),
grid AS (
    SELECT g.group_id, g.topic, p.partition, p.pos, n.n, mm.m
    FROM gt g JOIN ranked p ON g.topic = p.topic JOIN n ON n.topic = g.topic
    JOIN (SELECT DISTINCT group_id, m FROM mem) mm ON mm.group_id = g.group_id),
idx AS (
    SELECT *, n // m AS q, n % m AS r FROM grid)
SELECT x.group_id, x.topic, x.partition, mem.member_id
FROM idx x JOIN mem ON mem.group_id = x.group_id AND mem.i =
    CASE WHEN x.pos < x.r * (x.q + 1) THEN x.pos // (x.q + 1)
         ELSE x.r + (x.pos - x.r * (x.q + 1)) // x.q END
"""

STALLED_PARTITIONS_SQL = "WITH " + _LAG_CTE + """,
d AS (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset FROM offset_commits),
cur AS (SELECT group_id, topic, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS cur_offset
        FROM d GROUP BY ALL),
other AS (SELECT d.group_id, d.topic, d.partition, max((d.committed_at, d.committed_offset)) AS last_other
          FROM d JOIN cur USING (group_id, topic, partition) WHERE d.committed_offset <> cur.cur_offset GROUP BY ALL),
since AS (SELECT d.group_id, d.topic, d.partition, min(d.committed_at) AS since
          FROM d LEFT JOIN other o USING (group_id, topic, partition)
          WHERE o.last_other IS NULL OR (d.committed_at, d.committed_offset) > o.last_other GROUP BY ALL)
SELECT l.group_id, l.topic, l.partition, l.committed_offset, l.lag, s.since
FROM lag l JOIN since s USING (group_id, topic, partition)
WHERE l.committed_offset IS NOT NULL AND l.lag > 0
  AND epoch_us((SELECT max(committed_at) FROM offset_commits)) - epoch_us(s.since) >= 3600000000
"""

LAG_HISTORY_HOURLY_SQL = """
WITH keys AS (SELECT DISTINCT group_id, topic, partition FROM offset_commits),
hours AS (SELECT TIMESTAMPTZ '2026-03-02 01:00:00+00' + INTERVAL (h) HOUR AS hour_end FROM range(168) t(h)),
grid AS (SELECT * FROM keys, hours)
SELECT *, end_offset - committed_offset AS lag FROM (
    SELECT g.group_id, g.topic, g.partition, g.hour_end,
           coalesce((SELECT max(r."offset") + 1 FROM topic_records r
                     WHERE r.topic = g.topic AND r.partition = g.partition AND r."timestamp" <= g.hour_end), 0)::BIGINT
               AS end_offset,
           (SELECT arg_max(c.committed_offset, (c.committed_at, c.committed_offset)) FROM offset_commits c
            WHERE c.group_id = g.group_id AND c.topic = g.topic AND c.partition = g.partition
              AND c.committed_at <= g.hour_end) AS committed_offset
    FROM grid g)
"""

RESET_OFFSETS_TO_DATETIME_SQL = """
WITH parts AS (
    SELECT topic, unnest(range(partitions))::INT AS partition FROM topics
    UNION ALL
    SELECT DISTINCT topic, partition FROM topic_records WHERE topic NOT IN (SELECT topic FROM topics)),
mine AS (SELECT p.topic, p.partition FROM parts p
         WHERE p.topic IN (SELECT topic FROM offset_commits WHERE group_id = 'orders-audit')),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL),
later AS (SELECT topic, partition, min("offset") AS o FROM topic_records
          WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY ALL)
SELECT 'orders-audit' AS group_id, m.topic, m.partition, coalesce(l.o, e.end_offset, 0)::BIGINT AS committed_offset
FROM mine m LEFT JOIN later l USING (topic, partition) LEFT JOIN ends e USING (topic, partition)
"""

GROUP_CATCH_UP_ETA_SQL = "WITH " + _LAG_CTE + """,
rep AS (SELECT epoch_us(max(committed_at)) AS t FROM offset_commits),
before AS (
    SELECT group_id, topic, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS s
    FROM offset_commits WHERE epoch_us(committed_at) <= (SELECT t FROM rep) - 3600000000 GROUP BY ALL)
SELECT l.group_id, l.topic, l.partition, l.lag, (l.committed_offset - b.s) / 3600.0 AS offsets_per_s,
       CASE WHEN (l.committed_offset - b.s) / 3600.0 > 0 THEN l.lag / ((l.committed_offset - b.s) / 3600.0) END AS eta_s
FROM lag l LEFT JOIN before b USING (group_id, topic, partition)
WHERE l.committed_offset IS NOT NULL AND l.lag > 0
"""

COMMIT_ACTIVITY_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset FROM offset_commits),
h AS (
    SELECT group_id, topic, partition, to_timestamp((epoch_us(committed_at) // 3600000000) * 3600) AS hour,
           count(*) AS n, arg_max(committed_offset, (committed_at, committed_offset)) AS last
    FROM d GROUP BY ALL),
s AS (
    SELECT *, last - lag(last) OVER (PARTITION BY group_id, topic, partition ORDER BY hour) AS step FROM h)
SELECT group_id, topic, hour, sum(n)::BIGINT AS commits, count(*)::BIGINT AS partitions,
       coalesce(sum(step), 0)::BIGINT AS offsets_advanced, count(*) FILTER (WHERE step < 0)::BIGINT AS rewinds
FROM s GROUP BY ALL
"""

_ALL_COMMITS_CTE = "every AS (SELECT * FROM offset_commits UNION ALL SELECT * FROM elastic_commits)"

GROUP_TIME_LAG_SQL = "WITH " + _ALL_COMMITS_CTE + """,
d AS (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset FROM every),
h AS (
    SELECT *, lead(committed_at) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset) AS after
    FROM d),
r AS (SELECT DISTINCT topic, partition, "offset" AS committed_offset, "timestamp" AS ts FROM topic_records),
l AS (
    SELECT h.group_id, h.topic, h.partition, h.after IS NULL AS is_last,
           epoch_us(coalesce(h.after, (SELECT max(committed_at) FROM every))) AS until,
           greatest(0, coalesce(epoch_us(coalesce(h.after, (SELECT max(committed_at) FROM every))) - epoch_us(r.ts), 0)) AS lag
    FROM h ASOF LEFT JOIN r ON h.topic = r.topic AND h.partition = r.partition AND h.committed_offset <= r.committed_offset)
SELECT group_id, topic, partition, (max(lag) FILTER (WHERE is_last))::BIGINT AS lag_us, max(lag)::BIGINT AS max_lag_us,
       make_timestamptz(-(max((lag, -until))[2])) AS max_lag_at
FROM l GROUP BY ALL
"""

PARTITION_OWNERSHIP_INTERVALS_SQL = "WITH " + _ALL_COMMITS_CTE + """,
d AS (SELECT DISTINCT * FROM every WHERE member_id IS NOT NULL),
c AS (
    SELECT *, (member_id IS DISTINCT FROM lag(member_id) OVER w)::INT AS changed FROM d
    WINDOW w AS (PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset, member_id, metadata)),
i AS (
    SELECT *, sum(changed) OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY committed_at, committed_offset, member_id, metadata ROWS UNBOUNDED PRECEDING) AS n
    FROM c)
SELECT group_id, topic, partition, member_id, min(committed_at) AS owned_from, max(committed_at) AS owned_until, count(*)::BIGINT AS commits
FROM i GROUP BY group_id, topic, partition, member_id, n
"""

REFERENCE_SQL = {
    "group_time_lag": GROUP_TIME_LAG_SQL,
    "partition_ownership_intervals": PARTITION_OWNERSHIP_INTERVALS_SQL,
    "commit_activity_hourly": COMMIT_ACTIVITY_HOURLY_SQL,
    "group_catch_up_eta": GROUP_CATCH_UP_ETA_SQL,
    "stalled_partitions": STALLED_PARTITIONS_SQL,
    "lag_history_hourly": LAG_HISTORY_HOURLY_SQL,
    "reset_offsets_to_datetime": RESET_OFFSETS_TO_DATETIME_SQL,
    "group_lag": GROUP_LAG_SQL,
    "group_lag_totals": GROUP_LAG_TOTALS_SQL,
    "latest_commits": LATEST_COMMITS_SQL,
    "resume_group": RESUME_GROUP_SQL,
    "advance_group_offsets": ADVANCE_GROUP_OFFSETS_SQL,
    "commit_anomalies": COMMIT_ANOMALIES_SQL,
    "rebalance_events": REBALANCE_EVENTS_SQL,
    "member_sessions": MEMBER_SESSIONS_SQL,
    "group_members_report": GROUP_MEMBERS_REPORT_SQL,
    "range_assignment": RANGE_ASSIGNMENT_SQL,
}

"""Operator building blocks used by the jobs: generation, splitting, start positions, merging."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from partlog.functions.jsoncodec import allow_nested_duplicate_keys
from partlog.operators import offsets as O
from partlog.operators import producer as P
from partlog.operators import records as R
from partlog.operators.merge import merge_by_key
from partlog.sources.tables import read_table, read_topic


def test_generate_messages_deterministic_ids(spark):
    msgs = P.generate(spark, 10_000, run_id=1, clock=F.lit("2024-01-01 00:00:00").cast("timestamp"))
    assert msgs.count() == 10_000
    assert msgs.select("id").distinct().count() == 10_000
    first = msgs.where("seq_number = 0").first()
    assert first.id == "81b206a8-9f89-45b1-823b-87606075c6a8" and first.payload == "message payload 0"
    assert P.generate(spark, 100).select("id").distinct().count() == 100


def test_split_malformed_partitions_the_log(spark):
    allow_nested_duplicate_keys(spark)
    log = read_topic(spark, data_dir("odd"), "orders.placed")
    decoded = R.decode_records(log, carry=["value"])
    ok, bad = R.split_malformed(decoded)
    assert ok.count() + bad.count() == log.select("partition", "offset").distinct().count()


def test_start_from_latest_keeps_only_new_offsets(spark):
    log = read_table(spark, data_dir("sf0.001"), "topic_records")
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    assert O.start_from(log, "latest", ends).count() == 0
    assert O.start_from(log).count() == log.count()


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = merge_by_key(target, updates, ["k"])
    twice = merge_by_key(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_range_assignment_uses_sorted_positions(spark):
    # Made-up group: two members, one unlisted topic whose log holds partitions 0, 3 and 7 only.
    members = spark.createDataFrame(
        [("g", "m2", None, "h", None), ("g", "m1", None, "h", None)],
        "group_id string, member_id string, client_id string, host string, joined_at timestamp",
    )
    commits = spark.createDataFrame(
        [("g", "t", 0, 1, None, "m1", "")],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, member_id string, metadata string",
    )
    topics = spark.createDataFrame([], "topic string, partitions int")
    records = spark.createDataFrame([("t", p, 0) for p in (0, 3, 7)], "topic string, partition int, offset bigint")
    got = sorted((r.partition, r.member_id) for r in O.range_assignment(members, commits, topics, records).collect())
    assert got == [(0, "m1"), (3, "m1"), (7, "m2")]


def test_kafka_options_match_the_producer_and_consumer_settings():
    # Built from options only; no broker is reachable from the tests.
    from partlog.sources.sinks import kafka_reader_options, kafka_writer_options

    w = kafka_writer_options("broker:9092", "orders.placed")
    assert w == {"kafka.bootstrap.servers": "broker:9092", "topic": "orders.placed", "kafka.acks": "1",
                 "kafka.compression.type": "snappy"}
    r = kafka_reader_options("broker:9092", "orders.placed")
    assert r["subscribe"] == "orders.placed" and r["startingOffsets"] == "earliest"


def test_sequence_gaps_match_brute_force(spark):
    from partlog.operators import delivery as D

    # Made-up write log: one run whose missing writes form a long island (spread over many
    # range partitions), short islands, a failed write, copies of a write and a present write.
    rows = [(1, n, f"m{n}", None) for n in range(0, 400)]
    rows += [(1, n, f"m{n}", None) for n in (500, 502, 503, 600)]
    rows += [(2, n, f"k{n}", None) for n in (1, 2, 3, 7, 7, 8)]
    rows += [(2, 4, "k4", "timeout"), (3, 1, "present", None), (3, 2, "gone", None)]
    writes = spark.createDataFrame(rows, "run_id long, seq_number long, message_id string, error string")
    ids = spark.createDataFrame(
        [("present", 1, None)], "id string, copies long, first_copy struct<received_at:timestamp,timestamp:timestamp>"
    )
    got = sorted(tuple(r) for r in D.sequence_gaps(writes, ids).collect())

    missing = {}
    for run, seq, mid, err in rows:
        if err is None and mid != "present":
            missing.setdefault(run, set()).add(seq)
    want = []
    for run, nums in missing.items():
        start = None
        for n in sorted(nums):
            if start is None or n != prev + 1:
                if start is not None:
                    want.append((run, start, prev, prev - start + 1))
                start = n
            prev = n
        want.append((run, start, prev, prev - start + 1))
    assert got == sorted(want)


def test_retry_matches_match_brute_force(spark):
    import datetime as dt

    from partlog.operators import delivery as D

    hour = 3_600_000_000
    base = dt.datetime(2024, 1, 1, 0, 59, 59, 999999)
    early = dt.datetime(1969, 12, 31, 23, 30)

    def at(t, us):
        return None if t is None else t + dt.timedelta(microseconds=us)

    # Made-up records: delays of exactly 0 and one hour, one microsecond past the hour,
    # an original after its retry, several originals for one retry, null times, empty ids
    # and times before 1970.
    originals = [
        (0, 1, "a", at(base, 0)), (0, 2, "a", at(base, -hour)), (1, 3, "a", at(base, -hour - 1)),
        (1, 4, "a", at(base, 5)), (0, 5, "b", at(base, -10)), (0, 6, "b", at(base, -20)),
        (0, 7, "c", None), (0, 8, "", at(base, 0)), (1, 9, "e", at(early, 0)),
    ]
    retries = [
        (0, 10, "a", at(base, 0)), (0, 11, "b", at(base, 0)), (1, 12, "c", at(base, 0)),
        (1, 13, "d", None), (0, 14, "", at(base, 0)), (0, 15, "e", at(early, hour)),
    ]
    schema = "partition int, offset long, id string, timestamp timestamp"
    o = spark.createDataFrame(originals, schema)
    r = spark.createDataFrame(retries, schema)
    got = [tuple(x) for x in D.retry_matches(r, o).collect()]

    def us(t):
        return None if t is None else round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)

    want = []
    for rp, ro, rid, rt in retries:
        if rid == "":
            continue
        pairs = [
            (rp, ro, rid, op, oo, us(rt) - us(ot))
            for op, oo, oid, ot in originals
            if oid == rid and rt is not None and ot is not None and us(rt) - hour <= us(ot) <= us(rt)
        ]
        want += pairs or [(rp, ro, rid, None, None, None)]
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_stalled_partitions_match_brute_force(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 0, 0)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    # Made-up commit log: an offset that returns after a change, two commits at the same
    # time, a repeated commit row, runs across several hours, and a partition still moving.
    commits = [
        ("g", "t", 0, at(0), 5), ("g", "t", 0, at(70), 7), ("g", "t", 0, at(130), 5), ("g", "t", 0, at(200), 5),
        ("g", "t", 0, at(200), 5), ("g", "t", 1, at(10), 3), ("g", "t", 1, at(10), 4), ("g", "t", 1, at(400), 4),
        ("g", "t", 2, at(0), 1), ("g", "t", 2, at(390), 2), ("h", "t", 0, at(0), 9), ("h", "t", 0, at(500), 9),
    ]
    c = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_at timestamp, committed_offset long")
    lag = spark.createDataFrame(
        [("g", "t", 0, 5, 10), ("g", "t", 1, 4, 1), ("g", "t", 2, 2, 6), ("h", "t", 0, 9, 0)],
        "group_id string, topic string, partition int, committed_offset long, lag long",
    )
    got = sorted(tuple(r) for r in O.stalled_partitions(c, lag).collect())

    report = max(r[3] for r in commits)
    want = []
    for g, t, p, cur, n in lag.collect():
        if n <= 0:
            continue
        hist = sorted({(r[3], r[4]) for r in commits if r[:3] == (g, t, p)})
        i = len(hist) - 1
        while i > 0 and hist[i - 1][1] == hist[-1][1]:
            i -= 1
        since = hist[i][0]
        if report - since >= dt.timedelta(hours=1):
            want.append((g, t, p, cur, n, since))
    assert got == sorted(want)

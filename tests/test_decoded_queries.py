"""Message-level jobs against SQL over a table decoded by the plain-Python reference decoder.

The reference decoder (tests/reference_decoder.py) turns every distinct record
into its five fields or a reject; DuckDB then states what each job returns.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import TABLES, data_dir, same_rows, spark_rows
from partlog.plans import log_jobs, topic_jobs
from reference_decoder import decode
from test_functions import go_duration_text

FOLDERS = ["sf0.001", "odd"]

_cons = {}


def duck(folder: str):
    if folder in _cons:
        return _cons[folder]
    import duckdb

    path = data_dir(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    rows, seen = [], set()
    for r in pq.read_table(f"{path}/topic_records.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        m = decode(r["value"])
        rows.append({
            "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
            "value_bytes": None if r["value"] is None else len(r["value"]),
            "timestamp_us": int(r["timestamp"].timestamp() * 1_000_000) if r["timestamp"] else None,
            "received_us": None if r["received_at"] is None else round(r["received_at"].timestamp() * 1_000_000),
            "rejected": m is None,
            "id": None if m is None else m["id"], "payload": None if m is None else m["payload"],
            "source": None if m is None else m["source"], "seq_number": None if m is None else m["seq_number"],
            "msg_us": None if m is None else m["msg_us"], "msg_ns": None if m is None else m["msg_ns"],
        })
    frame = pd.DataFrame(rows).astype({"partition": "Int32", "offset": "Int64", "value_bytes": "Int64", "timestamp_us": "Int64",
                                         "received_us": "Int64", "seq_number": "Int64", "msg_us": "Int64", "msg_ns": "Int64"})
    con.register("decoded_df", frame)
    con.execute("""CREATE TABLE decoded AS SELECT d.*, r."timestamp", r.received_at FROM decoded_df d
                   JOIN (SELECT DISTINCT topic, partition, "offset", "timestamp", received_at FROM topic_records) r
                   USING (topic, partition, "offset")""")
    _cons[folder] = con
    return con


def rows(folder: str, sql: str):
    from helpers import _norm_value

    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm_value(v) for v in r) for r in cur.fetchall()]


SQL = {
    "reject_reasons": """
        SELECT topic, to_timestamp((timestamp_us // 3600000000) * 3600) AS hour, count(*)::BIGINT AS records
        FROM decoded WHERE rejected GROUP BY ALL""",
    "consume_receipts": """
        SELECT topic, id, seq_number, partition, "offset", received_us - msg_us AS latency_us
        FROM decoded WHERE NOT rejected AND topic = 'orders.placed'""",
    "quarantine_malformed": """
        SELECT topic, partition, "offset" FROM decoded WHERE rejected""",
    "dedupe_messages_by_id": """
        WITH v AS (SELECT * FROM decoded WHERE NOT rejected),
        r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", topic, partition, "offset") AS rn,
                     count(*) OVER (PARTITION BY id) AS copies FROM v WHERE id <> '')
        SELECT topic, partition, "offset", id, seq_number, copies::BIGINT AS copies FROM r WHERE rn = 1
        UNION ALL SELECT topic, partition, "offset", id, seq_number, 1::BIGINT FROM v WHERE id = ''""",
    "duplicate_message_report": """
        SELECT id, count(*)::BIGINT AS copies, list_sort(list(DISTINCT topic)) AS topics,
               min("timestamp") AS first_at, max("timestamp") AS last_at
        FROM decoded WHERE NOT rejected AND id <> '' GROUP BY id HAVING count(*) > 1""",
    "late_messages": """
        SELECT topic, partition, "offset", id, make_timestamp(msg_us)::TIMESTAMPTZ AS msg_timestamp,
               timestamp_us - msg_us AS delay_us
        FROM decoded WHERE NOT rejected AND msg_us <> -62135596800000000 AND timestamp_us - msg_us > 3600000000""",
    "negative_latency_records": """
        SELECT topic, partition, "offset", id, received_us - msg_us AS latency_us
        FROM decoded WHERE NOT rejected AND received_us IS NOT NULL AND received_us < msg_us""",
    "id_format_report": """
        SELECT topic, source, CASE WHEN id = '' THEN 'empty'
                                   WHEN regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'uuid'
                                   ELSE 'other' END AS id_class, count(*)::BIGINT AS records
        FROM decoded WHERE NOT rejected GROUP BY ALL""",
    "source_breakdown": """
        SELECT topic, source, count(*)::BIGINT AS records, count(DISTINCT id)::BIGINT AS ids,
               min("timestamp") AS first_at, max("timestamp") AS last_at
        FROM decoded WHERE NOT rejected GROUP BY ALL""",
    "payload_size_stats": """
        SELECT topic, source, count(*)::BIGINT AS records, min(strlen(payload))::BIGINT AS min_bytes,
               max(strlen(payload))::BIGINT AS max_bytes, avg(strlen(payload)) AS avg_bytes,
               sum(value_bytes)::BIGINT AS value_bytes
        FROM decoded WHERE NOT rejected GROUP BY ALL""",
    "latency_stats_by_partition": """
        SELECT topic, partition, count(*)::BIGINT AS receipts, min(l) AS min_us, max(l) AS max_us,
               sum(l)::BIGINT AS sum_us, sum(l) / count(*) AS avg_us
        FROM (SELECT *, received_us - msg_us AS l FROM decoded
              WHERE NOT rejected AND received_us IS NOT NULL AND msg_us <> -62135596800000000) GROUP BY ALL""",
    "message_payload_search": """
        SELECT topic, partition, "offset", id, payload FROM decoded
        WHERE NOT rejected AND contains(lower(payload), 'refund')""",
    "retry_match_interval_join": """
        WITH r AS (SELECT * FROM decoded WHERE NOT rejected AND topic = 'orders.placed.retry' AND id <> ''),
        o AS (SELECT * FROM decoded WHERE NOT rejected AND topic = 'orders.placed' AND id <> '')
        SELECT r.partition AS retry_partition, r."offset" AS retry_offset, r.id, o.partition AS orig_partition,
               o."offset" AS orig_offset, r.timestamp_us - o.timestamp_us AS delay_us
        FROM r LEFT JOIN o ON r.id = o.id AND o.timestamp_us BETWEEN r.timestamp_us - 3600000000 AND r.timestamp_us""",
}

JOBS = {
    "reject_reasons": lambda s, f: topic_jobs.reject_reasons(s, f).groupBy("topic", "hour").agg(F.sum("records").cast("long").alias("records")),
    "consume_receipts": topic_jobs.consume_receipts,
    "quarantine_malformed": lambda s, f: topic_jobs.quarantine_malformed(s, f).select("topic", "partition", "offset"),
    "dedupe_messages_by_id": topic_jobs.dedupe_messages_by_id,
    "duplicate_message_report": topic_jobs.duplicate_message_report,
    "late_messages": topic_jobs.late_messages,
    "negative_latency_records": topic_jobs.negative_latency_records,
    "id_format_report": topic_jobs.id_format_report,
    "source_breakdown": topic_jobs.source_breakdown,
    "payload_size_stats": topic_jobs.payload_size_stats,
    "latency_stats_by_partition": topic_jobs.latency_stats_by_partition,
    "message_payload_search": topic_jobs.message_payload_search,
    "retry_match_interval_join": topic_jobs.retry_match_interval_join,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_decoded_job_matches_sql(spark, name, folder):
    df = JOBS[name](spark, data_dir(folder))
    cols, expected = rows(folder, SQL[name])
    assert list(df.columns) == cols
    assert same_rows(spark_rows(df), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_receipt_log_lines(spark, folder):
    got = {(r.partition, r.offset): r.line for r in topic_jobs.receipt_log_lines(spark, data_dir(folder)).collect()}
    _, expected = rows(folder, """
        SELECT partition, "offset", id, seq_number, received_us - msg_us AS us, msg_ns FROM decoded
        WHERE NOT rejected AND topic = 'orders.placed' AND received_us IS NOT NULL""")
    assert len(got) == len(expected)
    for p, o, id_, seq, us, sub in expected:
        ns = int(us) * 1000 - int(sub)
        line = f"message received: id={id_} seq={seq} partition={p} offset={o} latency={go_duration_text(ns)}"
        assert got[(p, o)] == line


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_round_trip(spark, folder):
    enc = topic_jobs.encode_messages(spark, data_dir(folder)).collect()
    _, expected = rows(folder, "SELECT topic, partition, \"offset\", id, payload, source, seq_number, msg_us FROM decoded WHERE NOT rejected")
    by_pos = {(t, p, o): (i, pl, s, q, us) for t, p, o, i, pl, s, q, us in expected}
    assert len(enc) == len(by_pos)
    for r in enc:
        m = decode(bytes(r.value))
        i, pl, s, q, us = by_pos[(r.topic, r.partition, r.offset)]
        assert (m["id"], m["payload"], m["source"], m["seq_number"], m["msg_us"]) == (i, pl, s, q, us)
        assert bytes(r.key) == i.encode()


_LINE = re.compile(r"message received: id=(.*) seq=(-?\d+) partition=(-?\d+) offset=(-?\d+) latency=(\S+)$")
_UNITS = {"ns": 1, "us": 1000, "µs": 1000, "μs": 1000, "ms": 10**6, "s": 10**9, "m": 60 * 10**9, "h": 3600 * 10**9}


def _parse_ns(text: str):
    if text == "0":
        return 0
    m = re.fullmatch(r"(-?)((?:(?:\d+\.?\d*|\.\d+)(?:h|ms|m|s|us|µs|μs|ns))+)", text)
    if not m:
        return None
    total = 0
    from decimal import Decimal

    for num, unit in re.findall(r"(\d+\.?\d*|\.\d+)(h|ms|m|s|us|µs|μs|ns)", m.group(2)):
        total += int(Decimal(num) * _UNITS[unit])
    return -total if m.group(1) else total


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_receipt_log_lines(spark, folder):
    got = spark_rows(log_jobs.parse_receipt_log_lines(spark, data_dir(folder)))
    logs = pq.read_table(f"{data_dir(folder)}/consumer_logs.parquet").to_pylist()
    from helpers import _norm_value

    expected = set()
    for r in logs:
        m = _LINE.search(r["line"].rstrip())
        if not m:
            continue
        ns = _parse_ns(m.group(5))
        if ns is None:
            continue
        us = int(ns / 1000) if ns >= 0 else -int(-ns / 1000)
        expected.add((r["pod"], _norm_value(r["logged_at"]) if r["logged_at"] else None, m.group(1), int(m.group(2)),
                      int(m.group(3)), int(m.group(4)), us))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_within_bounds(spark, folder):
    approx = {(r.topic, str(r.day)): r.approx_ids for r in topic_jobs.approx_distinct_ids(spark, data_dir(folder)).collect()}
    _, exact = rows(folder, """SELECT topic, strftime(make_timestamp(timestamp_us), '%Y-%m-%d') AS day, count(DISTINCT id)
                               FROM decoded WHERE NOT rejected GROUP BY ALL""")
    assert len(approx) == len(exact)
    for topic, day, n in exact:
        assert abs(approx[(topic, day)] - n) <= 0.05 * n

    pct = topic_jobs.latency_percentiles(spark, data_dir(folder)).withColumn("h", F.unix_micros("hour")).collect()
    _, lat = rows(folder, """SELECT topic, (received_us // 3600000000) * 3600000000 AS h, list_sort(list(received_us - msg_us))
                             FROM decoded WHERE NOT rejected AND received_us IS NOT NULL AND msg_us <> -62135596800000000
                             GROUP BY ALL""")
    groups = {(t, h): v for t, h, v in lat}
    assert len(pct) == len(groups)
    import math

    for r in pct:
        values = groups[(r.topic, r.h)]
        n = len(values)
        assert r.receipts == n
        for q, got in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _json_type(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, list):
        return "array"
    return "object"


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_report(spark, folder):
    import json
    from collections import Counter

    counts, seen = Counter(), set()
    for r in pq.read_table(f"{data_dir(folder)}/topic_records.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen or r["value"] is None:
            continue
        seen.add(pos)
        try:
            text = r["value"].decode("utf-8")
            if text.startswith("﻿"):
                continue
            pairs = []
            obj = json.loads(text, object_pairs_hook=lambda p: pairs.append(p) or dict(p),
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(obj, dict):
            continue
        for field, jtype in {(k.lower(), _json_type(v)) for k, v in pairs[-1]}:
            counts[(r["topic"], field, jtype)] += 1
    got = {(r.topic, r.field, r.json_type): r.records for r in topic_jobs.schema_drift_report(spark, data_dir(folder)).collect()}
    assert got == dict(counts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_logs_vs_topic(spark, folder):
    parsed = spark_rows(log_jobs.parse_receipt_log_lines(spark, data_dir(folder)))
    con = duck(folder)
    con.register("parsed", pd.DataFrame([(r[2], r[4], r[5]) for r in parsed], columns=["id", "partition", "offset"]))
    _, expected = rows(folder, """
        WITH r AS (SELECT partition, "offset", id FROM decoded
                   WHERE NOT rejected AND topic = 'orders.placed' AND received_us IS NOT NULL),
        logged AS (SELECT r.* FROM r WHERE EXISTS (SELECT 1 FROM parsed p
                   WHERE p.partition = r.partition AND p."offset" = r."offset" AND p.id = r.id)),
        log_only_pairs AS (SELECT DISTINCT partition, "offset" FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM logged l
                 WHERE l.partition = p.partition AND l."offset" = p."offset"))
        SELECT p.partition,
               (SELECT count(*) FROM r WHERE r.partition = p.partition)::BIGINT AS receipts,
               (SELECT count(*) FROM logged l WHERE l.partition = p.partition)::BIGINT AS logged,
               (SELECT count(*) FROM log_only_pairs o WHERE o.partition = p.partition)::BIGINT AS log_only,
               ((SELECT count(*) FROM r WHERE r.partition = p.partition)
                - (SELECT count(*) FROM logged l WHERE l.partition = p.partition))::BIGINT AS unlogged
        FROM (SELECT unnest(range(50))::INT AS partition) p""")
    assert same_rows(spark_rows(log_jobs.reconcile_logs_vs_topic(spark, data_dir(folder))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pod_throughput_from_logs(spark, folder):
    minutes = {}
    for pod, logged_at, _, _, partition, _, latency in spark_rows(log_jobs.parse_receipt_log_lines(spark, data_dir(folder))):
        if logged_at is not None:
            minutes.setdefault((pod, ("ts", logged_at[1] // 60_000_000 * 60_000_000)), []).append((partition, latency))
    expected = [(*key, len(rows), len({p for p, _ in rows}), max(us for _, us in rows)) for key, rows in minutes.items()]
    assert same_rows(spark_rows(log_jobs.pod_throughput_from_logs(spark, data_dir(folder))), expected)

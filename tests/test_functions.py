"""Column functions: strict decoding, request bodies, Go durations, canonical encoding, derived ids."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from partlog.functions.duration import go_duration, parse_go_duration_ns
from partlog.functions.ids import derived_uuid
from partlog.functions.jsoncodec import allow_nested_duplicate_keys, decode_frame
from partlog.operators import producer as P
from reference_decoder import decode as reference_decode

# Made-up wire values, one per decoding rule: (value, accepted, id, seq_number).
WIRE_CASES = [
    ('{"id":"a","payload":"p","timestamp":"2024-01-01T00:00:00.123456789Z","source":"s","seq_number":3}', True, "a", 3),
    ('{"id":"a","timestamp":"2024-01-01T00:00:00-03:00"}', True, "a", 0),
    ("{}", True, "", 0),
    ("null", True, "", 0),
    ('{"id":null,"seq_number":null}', True, "", 0),
    ('{"id":"a","extra":1}', True, "a", 0),
    ('{"ID":"a","Seq_Number":2}', True, "a", 2),
    ('{"id":"a","id":"b"}', True, "b", 0),
    ('{"id":5}', False, None, None),
    ('{"seq_number":"5"}', False, None, None),
    ('{"seq_number":1.5}', False, None, None),
    ('{"seq_number":1.0}', False, None, None),
    ('{"seq_number":1e2}', False, None, None),
    ('{"seq_number":9223372036854775808}', False, None, None),
    ('{"timestamp":"2024-01-01"}', False, None, None),
    ('{"timestamp":"2024-01-01T00:00:00"}', False, None, None),
    ('{"timestamp":1700000000}', False, None, None),
    ("{'id':'a'}", False, None, None),
    ('{"id":"a"} x', False, None, None),
    ('{"id":"a"', False, None, None),
    ('[{"id":"a"}]', False, None, None),
    ("[]", False, None, None),
    ("42", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ('{"id":"a"},{"id":"b"}', False, None, None),
    ('{"id":"a"}] x', False, None, None),
    ('{"timestamp":"2024-02-30T00:00:00Z"}', False, None, None),
    ('{"id":"a","x":{"k":1,"k":2}}', True, "a", 0),
    ('{"id":"a","id":null}', True, "a", 0),
    ('{"id":"a"},{}] x', False, None, None),
    ('\ufeff{"id":"a"}', False, None, None),
    ('  {"id":"a"}\n', True, "a", 0),
    ('{"seq_number":-9223372036854775808}', True, "", -(2**63)),
    ('{"timestamp":"2024-01-01T24:00:00Z"}', False, None, None),
    ('{"timestamp":"2024-01-01T00:00:00+24:00"}', False, None, None),
    ('{"timestamp":"2024-01-01T00:00:00.1234567890Z"}', False, None, None),
    ('{"id":"a\\u00e9\\u2028<"}', True, "a\u00e9\u2028<", 0),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    allow_nested_duplicate_keys(spark)
    rows = [(i, None if v is None else bytearray(v.encode())) for i, (v, *_rest) in enumerate(WIRE_CASES)]
    df = spark.createDataFrame(rows, "case_id int, value binary")
    return {r.case_id: r for r in decode_frame(df).drop("msg_us").collect()}


@pytest.mark.parametrize("case", range(len(WIRE_CASES)))
def test_wire_case(decoded_cases, case):
    value, accepted, id_, seq = WIRE_CASES[case]
    got = decoded_cases[case]
    assert got.rejected == (not accepted)
    if accepted:
        assert (got.id, got.seq_number) == (id_, seq)
        assert got.reason is None
    else:
        assert got.reason
    expected = reference_decode(None if value is None else value.encode())
    assert (expected is None) == (not accepted)


def test_times_become_utc_microseconds(spark):
    allow_nested_duplicate_keys(spark)
    df = spark.createDataFrame(
        [(bytearray(b'{"timestamp":"2024-01-01T00:00:00.123456789-03:00"}'),)], "value binary"
    )
    r = decode_frame(df).first()
    assert r.msg_us == 1704078000123456 and r.msg_ns == 789


# Request bodies and the answer they get: (body, status, error, count).
REQUESTS = [
    ('{"count":1}', 200, None, 1),
    ('{"count": 100}', 200, None, 100),
    ('{"count":1000000}', 200, None, 1000000),
    ('{"count":0}', 400, "count must be between 1 and 1000000", 0),
    ('{"count":-1}', 400, "count must be between 1 and 1000000", -1),
    ('{"count":1000001}', 400, "count must be between 1 and 1000000", 1000001),
    ("{}", 400, "count must be between 1 and 1000000", 0),
    ('{"count":null}', 400, "count must be between 1 and 1000000", 0),
    ("null", 400, "count must be between 1 and 1000000", 0),
    ('{"count":"5"}', 400, "invalid request body", None),
    ('{"count":1.5}', 400, "invalid request body", None),
    ('{"count":1e3}', 400, "invalid request body", None),
    ('{"count":', 400, "invalid request body", None),
    ("[]", 400, "invalid request body", None),
    ('[{"count":10}]', 400, "invalid request body", None),
    ("", 400, "invalid request body", None),
    (None, 400, "invalid request body", None),
    ("count=10", 400, "invalid request body", None),
    ('{"count":99999999999999999999}', 400, "invalid request body", None),
    ('{"Count":35}', 200, None, 35),
    ('{"count":17,"count":282}', 200, None, 282),
    ('  {"count":307}  ', 200, None, 307),
    ('{ "count" : 172 }\n', 200, None, 172),
    ('{"count":23,"topic":"ignored"}', 200, None, 23),
    ('{"count":5} trailing', 200, None, 5),
    ('{"count":7,"count":null}', 200, None, 7),
]


def test_request_validation(spark):
    allow_nested_duplicate_keys(spark)
    df = spark.createDataFrame([(i, b) for i, (b, *_r) in enumerate(REQUESTS)], "request_id bigint, body string")
    got = {r.request_id: r for r in P.validate_requests(df).collect()}
    for i, (body, status, error, count) in enumerate(REQUESTS):
        assert (got[i]["status"], got[i]["error"], got[i]["count"]) == (status, error, count), body


def go_duration_text(ns: int) -> str:
    """Go's Duration.String, written out directly."""
    if ns == 0:
        return "0s"
    neg = ns < 0
    u = min(abs(ns), 2**63 - 1)

    def frac(v: int, digits: int) -> str:
        whole, rest = divmod(v, 10**digits)
        tail = str(rest).rjust(digits, "0").rstrip("0")
        return f"{whole}.{tail}" if tail else str(whole)

    if u < 1000:
        text = f"{u}ns"
    elif u < 10**6:
        text = frac(u, 3) + "µs"
    elif u < 10**9:
        text = frac(u, 6) + "ms"
    else:
        h, rem = divmod(u, 3600 * 10**9)
        m, s = divmod(rem, 60 * 10**9)
        text = (f"{h}h" if h else "") + (f"{m}m" if u >= 60 * 10**9 else "") + frac(s, 9) + "s"
    return ("-" if neg else "") + text


def test_go_duration_examples(spark):
    cases = {0: "0s", 999_000: "999µs", 1_750_000: "1.75ms", 100_000_000: "100ms", 10**9: "1s",
             62_500_000_000: "1m2.5s", 3_600_000_000_000: "1h0m0s", -1_500_000: "-1.5ms", 771_593_000: "771.593ms",
             10**20: "2562047h47m16.854775807s", -(10**20): "-2562047h47m16.854775807s", 5: "5ns"}
    df = spark.createDataFrame([(str(k),) for k in cases], "n string")
    got = {int(r.n): r.d for r in df.select("n", go_duration(F.col("n").cast("decimal(38,0)")).alias("d")).collect()}
    assert got == cases


def test_go_duration_round_trip(spark):
    rng = random.Random(7)
    values = [rng.choice([1, -1]) * rng.randrange(0, 10 ** rng.randrange(1, 19)) for _ in range(400)]
    df = spark.createDataFrame([(str(v),) for v in values], "n string")
    text = go_duration(F.col("n").cast("decimal(38,0)"))
    rows = df.select("n", text.alias("d"), parse_go_duration_ns(text).alias("back")).collect()
    for r in rows:
        assert r.d == go_duration_text(int(r.n))
        assert int(r.back) == int(r.n)


def test_parse_duration_forms(spark):
    cases = {"1.5µs": 1500, "1.5μs": 1500, "2us": 2000, "1h": 3600 * 10**9, ".5s": 5 * 10**8, "0": 0,
             "-1m2.5s": -62_500_000_000, "3m49.305699": None, "abc": None, "1.0000000001s": 10**9}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (None if r.n is None else int(r.n)) for r in df.select("t", parse_go_duration_ns(F.col("t")).alias("n")).collect()}
    assert got == cases


def go_json(msg: dict) -> str:
    """The producer's encoding, written out with Python's json and Go's extra escapes."""
    def s(v: str) -> str:
        out = json.dumps(v, ensure_ascii=False)
        out = out.replace("<", "\\u003c").replace(">", "\\u003e").replace("&", "\\u0026")
        out = out.replace("\u2028", "\\u2028").replace("\u2029", "\\u2029")
        return out.replace("\\b", "\\u0008").replace("\\f", "\\u000c")

    return (
        '{"id":' + s(msg["id"]) + ',"payload":' + s(msg["payload"]) + ',"timestamp":' + s(msg["timestamp"])
        + ',"source":' + s(msg["source"]) + ',"seq_number":' + str(msg["seq_number"]) + "}"
    )


def test_encoding_matches_go_escaping(spark):
    # Made-up payloads that exercise every escape class.
    payloads = ['{"k": 69}', "a<b>&c", 'quote " and \\ backslash', "tab\tnl\ncr\r", "ctl\x01\x08\x0c\x1f",
                "line\u2028sep\u2029", "unicodé ☃ 𝄞", "del\x7f"]
    rows = [(f"id-{i}", p, "2024-01-01 00:00:07.179575", "producer", i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "id string, payload string, ts string, source string, seq_number bigint")
    df = df.withColumn("timestamp", F.to_timestamp(F.concat(F.col("ts"), F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX"))
    got = P.encode(df).collect()
    for r in got:
        expected = go_json(
            {"id": r.id, "payload": r.payload, "timestamp": "2024-01-01T00:00:07.179575Z", "source": r.source,
             "seq_number": r.seq_number}
        )
        assert bytes(r.value).decode() == expected
        assert bytes(r.key).decode() == r.id


def test_encoding_time_forms(spark):
    times = {"2024-01-01 00:00:00.000000Z": "2024-01-01T00:00:00Z", "2024-01-01 00:00:00.500000Z": "2024-01-01T00:00:00.5Z",
             "0001-01-01 00:00:00.000000Z": "0001-01-01T00:00:00Z"}
    from partlog.functions.timeutil import rfc3339_utc

    df = spark.createDataFrame([(k,) for k in times], "t string")
    ts = F.to_timestamp(F.col("t"), "yyyy-MM-dd HH:mm:ss.SSSSSSX")
    got = {r.t: r.s for r in df.select("t", rfc3339_utc(ts).alias("s")).collect()}
    assert got == times


def test_derived_uuid(spark):
    row = spark.range(1).select(derived_uuid(F.lit(1), F.lit(0)).alias("id")).first()
    assert row.id == "81b206a8-9f89-45b1-823b-87606075c6a8"


def test_utc_buckets_are_exact_far_from_1970(spark):
    from partlog.functions.timeutil import utc_hour, utc_minute

    # (time, its hour, its minute), all UTC
    cases = [
        ("9000-05-01 13:59:59.999999", "9000-05-01 13:00:00", "9000-05-01 13:59:00"),
        ("1901-01-01 00:00:00.000001", "1901-01-01 00:00:00", "1901-01-01 00:00:00"),
        ("1969-12-31 23:59:59.999999", "1969-12-31 23:00:00", "1969-12-31 23:59:00"),
        ("2026-03-02 10:00:00", "2026-03-02 10:00:00", "2026-03-02 10:00:00"),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        df = spark.createDataFrame(cases, "t string, hour string, minute string")
        ts = F.to_timestamp("t")
        fmt = "yyyy-MM-dd HH:mm:ss"
        got = df.select(
            F.date_format(utc_hour(ts), fmt).alias("h"), F.date_format(utc_minute(ts), fmt).alias("m"), "hour", "minute"
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for row in got:
        assert (row.h, row.m) == (row.hour, row.minute)

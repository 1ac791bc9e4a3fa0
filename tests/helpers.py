"""Test helpers: test-data folders and result normalizers shared by Spark and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, TimestampNTZType, TimestampType

TABLES = [
    "topics", "group_members", "produce_requests", "delivery_outcomes", "topic_records",
    "consumer_logs", "offset_commits", "elastic_commits", "events",
]


def data_dir(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int)):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of a Spark result with times as epoch microseconds (safe for any year) and bytes as hex."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = F.struct(F.lit("ts"), F.unix_micros(c))
        elif isinstance(f.dataType, TimestampNTZType):
            c = F.struct(F.lit("ts"), F.unix_micros(c.cast("timestamp")))
        elif isinstance(f.dataType, BinaryType):
            c = F.struct(F.lit("bin"), F.lower(F.hex(c)))
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    out = []
    for r in df.select(*cols).collect():
        row = []
        for v in r:
            if v is not None and hasattr(v, "__fields__") and len(v) == 2 and v[0] in ("ts", "bin"):
                row.append(None if v[1] is None else (v[0], v[1]))
            else:
                row.append(_norm_value(v))
        out.append(tuple(row))
    return out


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm_value(v) for v in r) for r in cur.fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)

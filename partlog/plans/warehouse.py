"""Lasting daily tables of all messages: each record ends up once, as a message, as a copy of one, or as a reject.

Loads may come in any order, overlap or be repeated.  An earlier copy of a message that arrives late takes its place, and the
record it replaces moves to the copies, even if it lies on another day or topic.  Only days that lose a row are written anew.

Every load writes its rows under a name of its own and then publishes a version, a short list of the loads that count and of
the days in them that were replaced.  All three tables change with it at once, and an unfinished load is in no version.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from partlog.functions.jsoncodec import allow_nested_duplicate_keys
from partlog.functions.timeutil import utc_date
from partlog.operators import records as R
from partlog.schemas import B, L, S, T, I, schema
from partlog.sources.sinks import append_step, write_table
from partlog.sources.tables import read_table
from partlog.sources.workdir import fresh_dir, newest_folder

_PLACE = (("topic", S), ("partition", I), ("offset", L), ("timestamp", T), ("received_at", T))
MESSAGE = schema(*_PLACE, ("id", S), ("payload", S), ("msg_timestamp", T), ("source", S), ("seq_number", L))
TABLES = {"messages": MESSAGE, "copies": MESSAGE, "rejects": schema(*_PLACE, ("key", B), ("value", B), ("reason", S))}
VERSION = schema(("table", S), ("load", S), ("replaced", S))


def _day_key() -> Column:
    """One load's rows of one topic and day, as one text of partition columns only, so that files are skipped by it."""
    return F.concat_ws("/", "load", F.col("day").cast("string"), "topic")


class Warehouse:
    """The three tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _version(self) -> tuple[int, list]:
        newest = newest_folder(self.spark, os.path.join(self.path, "versions"), "step")
        if newest is None:
            return 0, []
        rows = self.spark.read.schema(VERSION).parquet(os.path.join(self.path, "versions", f"step={newest}")).collect()
        return newest, [tuple(r) for r in rows]

    def read(self, table: str) -> DataFrame:
        """Current rows of ``messages``, ``copies`` or ``rejects``, with their ``day`` and the ``load`` that wrote them."""
        rows = [r for r in self._version()[1] if r[0] == table]
        full = StructType([*TABLES[table], *StructType().add("load", S).add("day", DateType())])
        if not rows:
            return self.spark.createDataFrame([], full)
        root = os.path.join(self.path, table)
        loads = [os.path.join(root, f"load={load}") for load in sorted({r[1] for r in rows})]
        found = self.spark.read.schema(full).option("basePath", root).parquet(*loads)
        replaced = [r[2] for r in rows if r[2]]
        return found.where(~_day_key().isin(replaced)).select(full.names) if replaced else found.select(full.names)

    def load(self, records: DataFrame) -> None:
        """Adds the records that are not there yet."""
        spark = self.spark
        work = fresh_dir(spark, "warehouse-load")

        def keep(df: DataFrame, name: str) -> DataFrame:
            write_table(df, os.path.join(work, name))
            return spark.read.schema(df.schema).parquet(os.path.join(work, name))

        decoded = R.decode(R.spread_by_position(records), ["key", "value", "timestamp", "received_at"])
        raw = [F.when(F.col("rejected"), F.col(c)).alias(c) for c in ("key", "value")]
        rows = decoded.select(*MESSAGE.names, *raw, "reason", utc_date("timestamp").alias("day")).dropDuplicates(R.POSITION)
        if self._version()[0]:
            days = [r[0] for r in rows.select("day").distinct().collect()]
            stored = [self.read(t).where(F.col("day").isin(days)).select(*R.POSITION) for t in TABLES]
            rows = rows.join(reduce(DataFrame.union, stored), R.POSITION, "left_anti").select(rows.columns)
        new = keep(rows, "new")
        if new.isEmpty():
            return
        valid = new.where(F.col("reason").isNull()).select(*MESSAGE.names, "day")
        named = valid.where("id <> ''")
        order = ["timestamp", *R.POSITION]
        messages = self.read("messages")
        # The messages that have ids of this load; each id has one.
        rivals = keep(messages.join(named.select("id").distinct(), "id", "left_semi").select("id", *order, "day", "load"), "rivals")
        first = named.select("id", *order).unionByName(rivals.select("id", *order)).groupBy("id").agg(F.min(F.struct(*order)).alias("first"))
        # Joined by position, so that an id with very many copies is no hot key.
        winners = keep(first.select("first.topic", "first.partition", "first.offset"), "winners")
        moved = keep(rivals.join(winners, R.POSITION, "left_anti"), "moved")
        replaced = [r[0] for r in moved.select(_day_key()).distinct().collect()]
        touched = messages.where(_day_key().isin(replaced)).drop("load")
        parts = {
            "messages": [valid.where("id = ''"), named.join(winners, R.POSITION, "left_semi"), touched.join(moved, R.POSITION, "left_anti")],
            "copies": [named.join(winners, R.POSITION, "left_anti"), touched.join(moved, R.POSITION, "left_semi")],
            "rejects": [new.where(F.col("reason").isNotNull())],
        }
        name = uuid.uuid4().hex
        for table, pieces in parts.items():
            columns = [*TABLES[table].names, "day"]
            df = reduce(DataFrame.union, (p.select(columns) for p in pieces))
            # Files of even size, however unevenly rows fall on topics and days.
            target = os.path.join(self.path, table, f"load={name}")
            df.hint("rebalance", "topic", "day").write.option("compression", "snappy").partitionBy("topic", "day").parquet(target)
        version, listed = self._version()
        listed += [(table, name, None) for table in TABLES] + [("messages", key.split("/")[0], key) for key in replaced]
        append_step(spark.createDataFrame(listed, VERSION).coalesce(1), os.path.join(self.path, "versions"), version + 1)

    def account(self) -> DataFrame:
        """Per topic and day: how many records there are, and in which table."""
        counted = [self.read(t).groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(t)) for t in TABLES]
        counts = [F.coalesce(F.sum(F.when(F.col("table") == t, F.col("n"))), F.lit(0)).cast("long").alias(t) for t in TABLES]
        return reduce(DataFrame.unionByName, counted).groupBy("topic", "day").agg(F.sum("n").alias("records"), *counts)


def load_message_warehouse(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Loads the topic log into the tables under ``warehouse`` (by default, new ones) and accounts for every record."""
    allow_nested_duplicate_keys(spark)
    tables = Warehouse(spark, warehouse or fresh_dir(spark, "warehouse"))
    tables.load(read_table(spark, folder, "topic_records"))
    return tables.account()

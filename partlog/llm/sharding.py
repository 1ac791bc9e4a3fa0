"""Sharding over fixed virtual slots.

Every record hashes into one of a few thousand slots, and a small map says which shard owns each slot.  The map
is made from the bytes per slot, so that shards get nearly equal sizes; it is stored in versions, and growing or
rebalancing edits only the entries that have to move.  The slots of a record never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlog.llm.ranks import number_rows

SLOTS = 4096
RECORD_OVERHEAD = 16
#: Positions of the corpus that are sorted together when shards follow an order.
SPAN = 4096


def with_slots(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of the text, none for null, plus the record's overhead) and ``virtual_slot``.

    Columns of these names are replaced.  A null key has a slot like any other key; rows with equal keys share one.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD
    return docs.withColumns({"size": size, "virtual_slot": F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")})


def slot_bytes(slotted: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot``, ``bytes`` of every slot, empty ones included."""
    used = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = slotted.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def assign_slots(loads: DataFrame, shards: int, kept: DataFrame | None = None) -> DataFrame:
    """``virtual_slot``, ``shard``: the largest slot goes to the shard with the fewest bytes, and so on.

    ``kept`` (virtual_slot, bytes, shard) are slots that stay where they are; their bytes count from the start.
    The number of slots is fixed, so the whole map fits one row.
    """
    free = loads if kept is None else loads.join(kept, "virtual_slot", "left_anti")
    queue = free.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("queue"))
    if kept is None:
        start = queue.select("queue", F.expr(f"array_repeat(0L, {shards})").alias("start"))
    else:
        by_shard = kept.groupBy("shard").agg(F.sum("bytes").alias("bytes"))
        filled = kept.sparkSession.range(shards).join(by_shard, F.col("id") == F.col("shard"), "left")
        filled = filled.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bytes", F.lit(0)).alias("bytes")))).alias("filled"))
        start = queue.join(F.broadcast(filled), F.lit(True)).select("queue", F.expr("filled.bytes").alias("start"))
    placed = F.expr("""
        aggregate(queue, named_struct('bytes', start, 'owners', cast(array() AS array<int>)), (state, slot) ->
            transform(array(cast(array_position(state.bytes, array_min(state.bytes)) - 1 AS int)), least ->
                named_struct(
                    'bytes', transform(state.bytes, (b, i) -> b + IF(i = least, slot.bytes, 0L)),
                    'owners', array_append(state.owners, least)))[0]).owners""")
    fresh = start.select(F.explode(F.arrays_zip(F.expr("queue.virtual_slot").alias("virtual_slot"), placed.alias("shard"))).alias("s")).select("s.virtual_slot", "s.shard")
    return fresh if kept is None else fresh.unionByName(kept.select("virtual_slot", F.col("shard").cast("int")))


def rebalance(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The map edited for ``shards`` shards and the slots' present bytes.

    A shard keeps its slots, smallest first, up to an equal share of all bytes; only what lies beyond, and the slots of
    shards that no longer exist, moves to the shards with room.
    """
    share = loads.agg((F.sum("bytes") / shards).alias("share"))
    upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
    now = slot_map.join(loads, "virtual_slot").withColumn("upto", upto).join(F.broadcast(share), F.lit(True))
    kept = now.where((F.col("shard") < shards) & (F.col("upto") <= F.col("share"))).select("virtual_slot", "bytes", "shard")
    return assign_slots(loads, shards, kept)


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Writes one version of the map beside the earlier ones, which stay, and reads it back."""
    target = f"{path}/version={version}"
    slot_map.coalesce(1).write.parquet(target)
    return slot_map.sparkSession.read.parquet(target)


def stored_map(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a stored map."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(latest), "version").select("virtual_slot", "shard")


def place(slotted: DataFrame, slot_map: DataFrame, key: str = "doc_id", order: str | None = None) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard: 0, 1, 2, ... without gaps.

    The records of a shard follow each other by ``order``, a column of positions in the whole corpus.  Without one they go by
    virtual slot and key; equal keys are told apart by size, and rows that are equal in both take neighbouring places.
    """
    placed = slotted.drop("shard").join(F.broadcast(slot_map), "virtual_slot")
    if order is None:
        return number_rows(placed, "shard", "virtual_slot", [F.col(key), F.col("size")], "slot")
    spans = placed.withColumn("__span", F.floor(F.col(order) / SPAN))
    return number_rows(spans, "shard", "__span", [F.col(order)], "slot").drop("__span")

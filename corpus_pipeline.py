"""From raw documents to training shards: quality, near copies, benchmark passages, mixture, shards.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns what it keeps; ``run`` writes every result
to the session's shared folder and gives it to the next step.  Each step works with empty tables, null values, repeated rows
and further columns, which it passes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlog.llm import decontamination, mixing, quality, sharding, similarity
from partlog.llm.queries import LOWEST_QUALITY, SHARDS, contaminated, quality_model, stored
from partlog.sources.sinks import write_table
from partlog.sources.tables import table_path
from partlog.sources.workdir import fresh_dir

#: Column with a document's place in the mixture, between the last two steps.
PLACE = "mixture_position"


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the classifier, fitted to the folder's labels, finds too likely to be bad."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = quality.score(docs, quality_model(docs, labels), name="__quality")
    return scored.where(F.col("__quality") >= LOWEST_QUALITY).select(docs.columns)


def row_key(*columns: str) -> Column:
    """Tells rows apart by their id and text, since sources may give different documents the same id."""
    return F.xxhash64(*columns, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one row of those with the same id and text.

    Only keys are grouped; whole documents are shuffled once, to find those that stay.
    """
    keyed = docs.withColumn("__row", row_key("doc_id"))
    groups = stored(similarity.similar_groups(keyed.select("__row", "text"), lambda df: stored(df, "similarity"), key="__row"), "groups")
    copies = groups.where("id <> component").select(F.col("id").alias("__row"))
    return keyed.join(copies, "__row", "left_anti").dropDuplicates(["__row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more is benchmark text."""
    # Columns of the documents may have the names of those that are added.
    names = {c: f"__{i}" for i, c in enumerate(docs.columns)}
    marked = decontamination.mark_contamination(docs.toDF(*names.values()), spark.read.parquet(table_path(folder, "benchmark")), text=names["text"])
    return marked.where(~contaminated()).select(*(F.col(name).alias(c) for c, name in names.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's place in the mixture of all sources, which the shards follow.

    Places are worked out from sources and keys alone, and then given to the documents, which are shuffled once.
    """
    keyed = docs.withColumn("__row", row_key("doc_id", "source"))
    narrow = keyed.select("__row", "source")
    schedule = stored(mixing.schedule(narrow, mixing.natural_weights(narrow)), "mixing")
    mixed = mixing.mix(narrow, schedule, key="__row").groupBy("__row").agg(F.sort_array(F.collect_list("position")).alias("__places"))
    # Rows that are equal in all of this take their places in turn.
    turn = F.row_number().over(Window.partitionBy("__row").orderBy("__row")) - 1
    return keyed.withColumn("__turn", turn).join(mixed, "__row").select(*docs.columns, F.get("__places", F.col("__turn")).alias(PLACE))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's size, virtual slot, shard and place in the shard; each shard keeps the order of the mixture."""
    slotted = sharding.with_slots(docs)
    slot_map = sharding.store_map(sharding.assign_slots(sharding.slot_bytes(slotted), SHARDS), fresh_dir(spark, "slot-map"), 1)
    return sharding.place(slotted, slot_map, order=PLACE).drop(PLACE)


STAGES = [
    ("quality", reject_low_quality),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded corpus made from the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        write_table(stage(spark, docs, folder), path)
        docs = spark.read.parquet(path)
    return docs

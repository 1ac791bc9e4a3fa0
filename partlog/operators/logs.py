"""Consumer log lines: formatting receipts as log messages, and reading logs back.

A consumer pod logs ``<time>\\t<LEVEL>\\t<caller>\\t<message>[\\t<fields>]`` lines;
each valid message gives
``message received: id=<id> seq=<n> partition=<p> offset=<o> latency=<duration>``
with the latency in Go's duration notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlog.functions.duration import go_duration, parse_go_duration_ns
from partlog.functions.timeutil import micros, utc_hour, utc_minute
from partlog.wire import RECEIPT_FIELDS, RECEIPT_PREFIX

RECEIPT_LINE = (
    RECEIPT_PREFIX + r"id=(.*) seq=(-?[0-9]+) partition=(-?[0-9]+) offset=(-?[0-9]+) latency=([^ ]+)$"
)


def receipt_lines(decoded: DataFrame) -> DataFrame:
    """The consumer's log message per valid, read record, with the latency at nanosecond precision.

    ``decoded`` carries ``received_at`` and the decoded ``msg_us``/``msg_ns``;
    the latency is ``received_at - message time``, saturating like Go's
    ``time.Sub``.
    """
    read = decoded.where(~F.col("rejected") & F.col("received_at").isNotNull())
    nanos = (micros("received_at").cast("decimal(38,0)") - F.col("msg_us").cast("decimal(38,0)")) * F.lit(1000) - F.col(
        "msg_ns"
    ).cast("decimal(38,0)")
    values = (F.col("id"), F.col("seq_number").cast("string"), F.col("partition").cast("string"),
              F.col("offset").cast("string"), go_duration(nanos))
    parts = [F.lit(RECEIPT_PREFIX)]
    for i, (name, value) in enumerate(zip(RECEIPT_FIELDS, values)):
        parts += [F.lit((" " if i else "") + name + "="), value]
    line = F.concat(*parts)
    return read.select("partition", "offset", line.alias("line"))


def search_logs(logs: DataFrame, contains: str = RECEIPT_PREFIX.rstrip(": ")) -> DataFrame:
    """Lines of all pods containing ``contains`` (case-sensitive); repeats stay, as a merged grep shows them."""
    return logs.where(F.col("line").contains(contains)).select("pod", "logged_at", "line")


def tail_logs(logs: DataFrame, n: int = 50) -> DataFrame:
    """Each pod's ``n`` latest lines by logged_at (ties: line descending), rank 1 the latest.

    The rank filter lets Spark cut each task's rows to ``n`` per pod before the
    shuffle, so a pod with most of the log still moves only ``n`` rows per task.
    """
    w = Window.partitionBy("pod").orderBy(F.desc("logged_at"), F.desc("line"))
    ranked = logs.where(F.col("logged_at").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("pod", F.col("rank").cast("int"), "logged_at", "line")


def _between(text, left: str, right: str | None):
    """The text after the last ``left`` (and before the next ``right``), by plain substring search."""
    after = F.substring_index(text, left, -1)
    return after if right is None else F.substring_index(after, right, 1)


def parse_receipt_lines(logs: DataFrame) -> DataFrame:
    """Structured receipts from logged 'message received' lines; identical results count once.

    One regular expression checks a line's shape and keeps its message tail;
    the fields are then cut out with plain substring search.
    """
    trimmed = F.regexp_replace(F.col("line"), r"[\s\r]+$", "")
    tail = F.regexp_extract(trimmed, RECEIPT_LINE, 0)
    candidates = spread(logs.where(F.col("line").contains(RECEIPT_PREFIX + "id="))).select(
        "pod", "logged_at", tail.alias("_t")
    ).where(F.col("_t") != "")
    rest = F.substring_index(F.col("_t"), " seq=", -1)
    head = F.substring(F.col("_t"), F.lit(1), F.length("_t") - F.length(rest) - len(" seq="))
    ns = parse_go_duration_ns(_between(rest, " latency=", None))
    out = candidates.select(
        "pod",
        "logged_at",
        F.substring(head, len(RECEIPT_PREFIX + "id=") + 1, 1 << 30).alias("id"),
        F.substring_index(rest, " partition=", 1).try_cast("long").alias("seq_number"),
        _between(rest, " partition=", " offset=").try_cast("int").alias("partition"),
        _between(rest, " offset=", " latency=").try_cast("long").alias("offset"),
        (ns / F.lit(1000)).try_cast("long").alias("latency_us"),
    )
    return out.where(
        F.col("latency_us").isNotNull()
        & F.col("seq_number").isNotNull()
        & F.col("partition").isNotNull()
        & F.col("offset").isNotNull()
    ).distinct()


def spread(df: DataFrame) -> DataFrame:
    """Redistribute rows round-robin when the scan yields fewer tasks than the cluster has cores."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def log_level_counts(logs: DataFrame) -> DataFrame:
    level = F.regexp_extract("line", r"^[^\t]*\t([^\t]+)\t", 1)
    return (
        logs.where(F.col("logged_at").isNotNull())
        .select("pod", utc_hour("logged_at").alias("hour"), level.alias("level"))
        .where(F.col("level") != "")
        .groupBy("pod", "hour", "level")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def pod_throughput(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col("logged_at").isNotNull())
        .groupBy("pod", utc_minute("logged_at").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("partition").alias("partitions"),
            F.max("latency_us").alias("max_latency_us"),
        )
    )


def reconcile_logs(receipts: DataFrame, parsed: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per partition: receipts, how many were logged with the same id, logged-only positions, unlogged.

    ``receipts`` are read receipts (received_at not null) of the topic, one per
    position; ``partitions`` lists the topic's partitions.  One full outer join
    on (partition, offset, id) lines receipts up with logged lines, so the
    topic side is computed once.
    """
    r = receipts.select("partition", "offset", "id", F.lit(True).alias("_r"))
    logged = parsed.select("partition", "offset", "id").distinct().withColumn("_l", F.lit(True))
    both = r.join(logged, ["partition", "offset", "id"], "full")
    is_r, is_l = F.coalesce("_r", F.lit(False)), F.coalesce("_l", F.lit(False))
    per_position = both.groupBy("partition", "offset").agg(
        F.count_if(is_r).alias("_receipts"),
        F.count_if(is_r & is_l).alias("_logged"),
        F.max(is_l).alias("_in_log"),
    )
    per_partition = per_position.groupBy("partition").agg(
        F.sum("_receipts").alias("receipts"),
        F.sum("_logged").alias("logged"),
        F.count_if(F.col("_in_log") & (F.col("_logged") == 0)).alias("log_only"),
    )
    zero = F.lit(0).cast("long")
    return partitions.join(per_partition, "partition", "left").select(
        "partition",
        F.coalesce(F.col("receipts").cast("long"), zero).alias("receipts"),
        F.coalesce(F.col("logged").cast("long"), zero).alias("logged"),
        F.coalesce("log_only", zero).alias("log_only"),
        (F.coalesce(F.col("receipts").cast("long"), zero) - F.coalesce(F.col("logged").cast("long"), zero)).alias("unlogged"),
    )


def error_summary(logs: DataFrame) -> DataFrame:
    """Error lines per pod, UTC hour and message, where every word part with a digit reads ``#``.

    Lines that differ only in their numbers and ids count together; repeated lines count each time.
    """
    parts = F.split("line", "\t", -1)
    message = F.regexp_replace(F.coalesce(F.get(parts, 3), F.lit("")), r"[\s\x0B]+\z", "")
    blanked = F.regexp_replace(message, "[A-Za-z_-]*[0-9][A-Za-z0-9_-]*", "#")
    errors = logs.where(F.col("logged_at").isNotNull() & (F.size(parts) >= 3) & (F.get(parts, 1) == "ERROR"))
    return errors.groupBy("pod", utc_hour("logged_at").alias("hour"), blanked.alias("message")).agg(F.count(F.lit(1)).alias("lines"))

"""The operators applied to the corpus tables, one job per operator: ``job(spark, table_folder)``."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.llm import chat, decontamination, language_model, mixing, neighbours, quality, repetition, sharding, similarity, toxicity, urls, whitening
from partlog.llm import pages as web
from partlog.sources.sinks import write_table
from partlog.sources.tables import table_path
from partlog.sources.workdir import fresh_dir

SHARDS = 40
#: Documents whose probability of good quality is lower are rejected.
LOWEST_QUALITY = 0.3
#: Verdict, host and start of the path; a rule holds for the host and all below it, and the longest that fits decides.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that later steps do not compute it again."""
    path = fresh_dir(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture whose sources are weighted by the square root of their size."""
    docs = _table(spark, folder, "documents", "doc_id", "source")
    schedule = stored(mixing.schedule(docs, mixing.natural_weights(docs)), "mixing")
    return mixing.mix(docs, schedule)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes."""
    docs = sharding.with_slots(_table(spark, folder, "documents", "doc_id", "text"))
    narrow = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).drop("text")
    slot_map = sharding.store_map(sharding.assign_slots(sharding.slot_bytes(narrow), SHARDS), fresh_dir(spark, "slot-map"), 1)
    return sharding.place(narrow, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The words every document shares with the benchmark, and whether they make up a twentieth of it or more."""
    docs, benchmark = _table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "benchmark", "item_id", "text")
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def held_out(of: int, remainder: int) -> Column:
    """Whether a document belongs to the part that is kept for testing, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of == remainder


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Network:
    """A network that has not seen the held-out fifth of the labels."""
    return quality.learn(docs, labels.where(~held_out(5, 0)))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs, labels = _table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "labels", "doc_id", "quality")
    scored = quality.score(docs, quality_model(docs, labels), name="score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= LOWEST_QUALITY).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page: that of the rules where one fits, else that of the statistics learned from those."""
    whole = r"^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", "(?s)" + whole, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pages = _table(spark, folder, "pages", "page_id", "url").select(
        "page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(F.regexp_extract("url", "(?s)" + whole, 2), F.lit("")).alias("path"))
    fitting = [
        F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in sorted(URL_RULES, key=lambda rule: -len(rule[1] + rule[2]))]
    ruled = pages.withColumn("by_rule", F.coalesce(*fitting)).select("*", "by_rule.rule", "by_rule.verdict")
    model = urls.learn(ruled.select("url", (F.col("verdict") == "allow").alias("accepted")))
    score = urls.url_score(model, "url")
    return ruled.withColumn("url_score", score).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("url_score") >= model.threshold, "allow").otherwise("block")).alias("verdict"), "url_score")


def format_chats(rows: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of their turns and learned texts as read back from the output."""
    formatted = chat.format_conversations(rows)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned"))):
                turns, learned = chat.read_turns(text), "".join(chat.unescape(text[a:b]) for a, b in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                out.append((conv, len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=[c.split()[0] for c in schema.split(", ")])

    return formatted.mapInArrow(read, schema)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = neighbours.usable(_table(spark, folder, "embeddings", "vec_id", "embedding"))
    return neighbours.search(neighbours.encode(vectors), vectors.where("vec_id % 20 = 0"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages", "page_id", "url", "html").withColumn("host", F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)))
    return web.extract(pages, stored(web.infer_wrappers(pages, lambda df: stored(df, "streams")), "wrappers")).select("page_id", "url", "text", "n_chars")


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: five-word shingles, Jaccard similarity of 0.8 or more."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    groups = similarity.similar_groups(docs, lambda df: stored(df, "similarity"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a word model that has not seen the held-out seventh."""
    docs = _table(spark, folder, "documents", "doc_id", "text").withColumn("train", ~held_out(7, 2))
    scored = language_model.score_texts(docs, "train", order=3)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, by a comparison that has not seen the held-out fifth of the labels."""
    docs, labels = _table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "labels", "doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs, labels.where(~held_out(5, 0))), name="score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the four main directions of all different vectors, with equal variance in each."""
    vectors = whitening.whole_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding")).select("vec_id", "x")
    model = whitening.learn(stored(vectors.select("x").distinct(), "whitening"))
    explained = F.element_at(F.array(*[F.lit(float(e)) for e in model.explained], F.lit(0.0)), F.col("component"))
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def report_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words every document has, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return repetition.collapse_runs(docs).select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.call_function("div", 1000 * F.col("longest.length"), -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

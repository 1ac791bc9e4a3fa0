"""Main text of web pages, by wrappers inferred from pages of the same host.

Each page becomes a stream of tags and text slots.  The streams of a host are aligned one after another: parts that follow
each other again and again become repeated groups, parts that only some pages have become optional groups, and what is
left in common is the page frame.  The result is one regular expression without alternatives per host, its wrapper.
Text that most pages of the host repeat at the same place stays in the wrapper as fixed text and is left out of the pages;
text that differs there becomes a slot.  The slots tell which part of the frame holds the article on that host.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from partlog.llm.ranks import same

#: Elements whose text is never shown as text of the page.
HIDDEN = "script|style|template|noscript|svg|iframe|select|textarea|object|canvas|math"
#: Elements around an article, and words in class, id or role of elements that are not part of it.
AROUND = set("head nav header footer aside menu dialog button fieldset".split())
AROUND_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related reply respond share "
    "sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold other blocks, elements that end a block, and where an article usually is.
HOLDERS = AROUND | set("form html body main article section div ul ol dl table figure details center".split())
BLOCKS = HOLDERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot pre blockquote address hr summary figcaption legend title".split())
ARTICLE = ("article", "main")
#: An element that is mostly no part of the article, but around whole pages on some hosts.
DOUBTFUL = "form"
#: Elements around whole pages or articles, whose class says nothing about their text.
WHOLE = set(ARTICLE) | {"html", "body"}
#: Fewer pages with the same text can be copies of one article; fixed text is on so many, and on most pages of its host.
REPEATED = 3

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_WORDS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
_SLOT = re.compile(r"#[^\s()]*")
_FIXED = re.compile(r"=[0-9a-f]+:\d+")


def blocks(html: str) -> Iterator[tuple[str, str]]:
    """(tag or slot, text): tags of blocks with no text, and each block's text with the slot it fills.

    A slot is named by the elements around it; ``-`` stands for one that holds no part of an article, and ``~`` for a form or
    one whose class, id or role says so, which the host's wrapper confirms or not.  A closing tag closes what was left open
    inside it, and one that was never opened does nothing.
    """
    around: list[tuple[str, str]] = []
    text: list[str] = []

    def slot() -> str:
        return "#" + "/".join(mark for _, mark in around)

    for m in _TOKEN.finditer(html):
        if m["text"] is not None:
            text.append(m["text"])
        elif m["name"] is None:
            continue
        elif (name := m["name"].lower()) == "br":
            text.append(" ")
        elif name in BLOCKS:
            if said := _SPACE.sub(" ", unescape("".join(text))).strip(" "):
                yield slot(), said
            text = []
            yield m["end"] + name, ""
            if name in HOLDERS and m["end"]:
                at = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == name), None)
                if at is not None:
                    del around[at:]
            elif name in HOLDERS and not m["more"].endswith("/"):
                words = {w for found in _WORDS.findall(m["more"]) for w in re.split(r"[^a-z]+", "".join(found).lower())}
                around.append((name, "-" if name in AROUND else "~" if name == DOUBTFUL or name not in WHOLE and words & AROUND_WORDS else name))
    if said := _SPACE.sub(" ", unescape("".join(text))).strip(" "):
        yield slot(), said


def fixed(slot: str, text: str) -> str:
    """The token of a text that stays the same: its slot, digest and length."""
    return f"{slot}={blake2b(text.encode('utf-8', 'replace'), digest_size=8).hexdigest()}:{len(text)}"


def fold(stream: list[str]) -> list[str]:
    """Parts of up to eight tokens that repeat at once become one ``( ... )+``."""
    for size in range(1, 9):
        out, i = [], 0
        while i < len(stream):
            part, times = stream[i : i + size], 1
            while len(part) == size and stream[i + times * size : i + (times + 1) * size] == part:
                times += 1
            if times > 1:
                group = part[0] if size == 1 and part[0].endswith(")+") else f"({' '.join(part)})+"
                if not out or out[-1] != group:
                    out.append(group)
                i += times * size
            else:
                out.append(stream[i])
                i += 1
        stream = out
    return stream


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened so that it also fits another stream or wrapper; fixed texts that differ at a place become its slot."""
    out: list[str] = []
    shapes = [[_FIXED.sub("", token) for token in side] for side in (wrapper, stream)]
    for kind, a, b, c, d in SequenceMatcher(None, *shapes, autojunk=False).get_opcodes():
        left, right = wrapper[a:b], stream[c:d]
        if kind == "equal":
            out += [x if x == y else shape for x, y, shape in zip(left, right, shapes[0][a:b])]
        elif f"({' '.join(right)})+" == " ".join(left) or f"({' '.join(left)})+" == " ".join(right):
            out.append(max(" ".join(left), " ".join(right), key=len))
        else:
            for part in (left, right):
                if part:
                    group = part[0] if len(part) == 1 and part[0].endswith(")?") else f"({' '.join(part)})?"
                    if group not in out[-2:]:
                        out.append(group)
    return fold(out)


def article_slots(wrapper: str) -> list[str]:
    """The wrapper's slots inside an article element, or else all that no menu or the like surrounds."""
    free = sorted({s.split("=")[0] for s in _SLOT.findall(wrapper) if "-" not in s})
    return [s for s in free if in_article(s)] or free


def in_article(slot: str) -> bool:
    return any(e in re.split("[#/]", slot.split("=")[0]) for e in ARTICLE)


def depth(texts: list[tuple[str, str]]) -> int:
    """How many ``~`` a slot may have: the fewest with which slots hold a tenth of the text outside menus and the like."""
    sizes = [(slot.count("~"), len(text)) for slot, text in texts if "-" not in slot]
    return next((n for n in sorted({d for d, _ in sizes}) if 10 * sum(x for d, x in sizes if d <= n) >= sum(x for _, x in sizes)), 0)


def frames(streams: DataFrame) -> DataFrame:
    """``host``, ``depth`` (as for one page, over the text that changes) and ``fixed``, the texts that most streams have.

    Either is null where there is no such text, and hosts without both have no row.
    """
    token = F.explode(F.expr("array_distinct(filter(split(stream, '\t'), t -> t LIKE '#%=%' AND NOT contains(t, '-')))"))
    texts = streams.select("host", token.alias("token")).groupBy("host", "token").agg(F.count(F.lit(1)).alias("pages"))
    size = F.substring_index("token", ":", -1).cast("long") * F.col("pages")
    by_depth = texts.where(F.col("pages") < REPEATED).groupBy("host", F.expr("length(token) - length(replace(token, '~', ''))").alias("depth")).agg(F.sum(size).alias("size"))
    depths = by_depth.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("depth", "size"))).alias("d"), F.sum("size").alias("all"))
    reach = F.expr("filter(d, x -> 10 * aggregate(filter(d, y -> y.depth <= x.depth), 0L, (a, y) -> a + y.size) >= all)[0].depth")
    counted = streams.groupBy(F.col("host").alias("of_host")).agg(F.count(F.lit(1)).alias("of"))
    often = texts.where(F.col("pages") >= REPEATED).join(counted, F.expr("host <=> of_host")).where("2 * pages > of")
    most = often.groupBy("of_host").agg(F.collect_list("token").alias("fixed"))
    found = depths.select("host", reach.alias("depth")).join(most, F.expr("host <=> of_host"), "full")
    return found.select(F.coalesce("host", "of_host").alias("host"), "depth", "fixed")


def infer_wrappers(pages: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df, host: str = "host", html: str = "html", parts: int = 32) -> DataFrame:
    """``host``, ``wrapper``: one wrapper for each host, a null host included.

    Equal streams count once.  A host's streams are aligned in ``parts`` groups first, and then the groups' wrappers, so a
    host with most of the pages is no single task.  Null and empty pages have an empty stream.  ``store`` keeps the streams,
    which are read several times.
    """
    schema = StructType([StructField("host", StringType()), StructField("wrapper", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {(h, "\t".join(fixed(tag, text) if text else tag for tag, text in blocks(page or ""))) for h, page in zip(*(c.to_pylist() for c in batch.columns))}
            yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in seen], pa.string()) for i in (0, 1)], names=["host", "stream"])

    def open_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for h, stream, most, deep in zip(*(c.to_pylist() for c in batch.columns)):
                kept, deep = set(most or ()), deep or 0
                tokens = [t if t[0] != "#" or t in kept else t.split("=")[0] for t in stream.split("\t")] if stream else []
                seen.add((h, "\t".join(fold(["#-" if t[0] == "#" and t.count("~") > deep else t for t in tokens]))))
            yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in seen], pa.string()) for i in (0, 1)], names=schema.names)

    def merge(table: pa.Table) -> pa.Table:
        streams = [s.split("\t") if s else [] for s in sorted(table.column("wrapper").to_pylist(), key=lambda s: (len(s), s))]
        wrapper = streams[0]
        for stream in streams[1:]:
            wrapper = align(wrapper, stream)
        return pa.table([table.column("host")[:1].cast(pa.string()), pa.array(["\t".join(wrapper)])], names=schema.names)

    whole = store(pages.select(F.col(host).alias("host"), F.col(html).alias("html")).mapInArrow(read, "host string, stream string").distinct())
    frame = frames(whole).withColumnRenamed("host", "of_host")
    framed = whole.join(frame, F.expr("host <=> of_host"), "left").select("host", "stream", "fixed", "depth")
    streams = framed.mapInArrow(open_slots, schema).distinct()
    part = F.pmod(F.xxhash64("wrapper"), F.lit(parts))
    return streams.groupBy("host", part).applyInArrow(lambda key, table: merge(table), schema).groupBy("host").applyInArrow(merge, schema)


def main_text(html: str, slots: set[str], frame: set[str]) -> str:
    """The page's text in ``slots`` without what ``frame`` has; see ``extract`` for pages that have none."""
    said = [(slot, text) for slot, text in blocks(html) if text]
    main = [(slot, text) for slot, text in said if slot in slots]
    if not main:
        deep = depth(said)
        main = [(slot, text) for slot, text in said if "-" not in slot and slot.count("~") <= deep]
    own = [text for slot, text in main if fixed(slot, text) not in frame] if frame else []
    return "\n".join(own or [text for _, text in main])


def extract(pages: DataFrame, wrappers: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Adds ``text`` and ``n_chars``; columns of these names are replaced, and the html is left out.

    The text has every block in the article slots of the host's wrapper, in page order, one per line, without the wrapper's
    fixed text.  What an article or main element holds is the article's own, however many pages repeat it, such as headings.  A page that fills none of them gives all its blocks outside menus and the like, and one that has fixed text
    alone keeps it.  Null and empty pages give an empty text.
    """
    kept = [c for c in pages.columns if c not in ("text", "n_chars", html)]
    plan = wrappers.select(F.col("host").alias(host), F.col("wrapper").alias("__wrapper"))
    joined = pages.join(plan, same(pages, plan, [host]), "left").select(*(pages[c] for c in kept), pages[html].alias("__html"), "__wrapper")
    schema = StructType([*(pages.schema[c] for c in kept), StructField("text", StringType()), StructField("n_chars", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[set[str], set[str]]] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column("__html").to_pylist(), batch.column("__wrapper").to_pylist()):
                if (wrapper or "") not in known:
                    known.clear() if len(known) > 1000 else None
                    known[wrapper or ""] = set(article_slots(wrapper or "")), {s for s in _SLOT.findall(wrapper or "") if "=" in s and not in_article(s)}
                texts.append(main_text(page or "", *known[wrapper or ""]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return joined.mapInArrow(run, schema)

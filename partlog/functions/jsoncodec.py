"""Strict JSON decoding of message values, and request bodies, as column expressions.

The consuming service decodes every record value into a fixed five-field message
with Go's ``encoding/json`` rules, which are stricter than Spark's ``from_json``:

* the value must be exactly one JSON value (an object, or ``null`` for all-zero
  fields) with optional white space around it -- no trailing text, arrays,
  scalars, byte-order mark or empty input;
* object keys match the field names in any letter case and the last non-null
  occurrence wins; unknown keys are ignored;
* ``id``, ``payload`` and ``source`` must be JSON strings, ``seq_number`` an
  integer literal within signed 64 bits, ``timestamp`` an RFC 3339 string with a
  zone; any other type rejects the whole value;
* missing or null fields take their zero values.

Everything here stays JVM-side.  The value is parsed once with ``from_json`` into
an ``array<map<string, variant>>``: the text is wrapped as
``[<value>, {"<md5 of value>": 0}]`` so that trailing text or a second value
shows up as a malformed array or a missing sentinel (the md5 makes the sentinel
unforgeable), while the map keeps keys in order with duplicates, and each
variant keeps the JSON type of its value for the type checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.functions.timeutil import ZERO_TIME_MICROS

# Jackson options that make from_json reject what Go's decoder rejects.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    # Fields that are not read may hold values of any size.  Only nesting stays bounded (at the parser's 1,000 levels), since
    # parsed values are built recursively, and deeper ones can end the JVM.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# The parser refuses keys of more than 50,000 characters, whatever its options; none of the fields that are read has such a name.
LONGEST_KEY = 50_000


def _with_short_keys(text: Column) -> Column:
    """The JSON text with a short name in place of every key that the parser would refuse."""
    long_key = rf'"[^"\\]{{{LONGEST_KEY},}}+"(\s*+:)'
    return F.when(F.length(text) > LONGEST_KEY, F.regexp_replace(text, long_key, '"-"$1')).otherwise(text)


def _single_value(text: Column, sentinel: Column, values: str = "variant") -> Column:
    """``[<text>, {"<sentinel>": 0}]`` parsed as an array of objects with ``values`` of that type."""
    wrapped = F.concat(F.lit("["), _with_short_keys(text), F.lit(',{"'), sentinel, F.lit('":0}]'))
    return F.from_json(wrapped, f"array<map<string,{values}>>", STRICT_JSON_OPTIONS)


# RFC 3339 as Go's strict parser accepts it: two-digit clock fields in range, a
# point and 1..9 fraction digits, and a Z or +hh:mm / -hh:mm zone.
RFC3339_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def allow_nested_duplicate_keys(spark: SparkSession) -> None:
    """Let variant parsing accept repeated keys inside nested values.

    Go ignores the contents of unknown fields, so ``{"id":"a","x":{"k":1,"k":2}}``
    decodes; Spark's variant builder rejects repeated keys unless this is set.
    Top-level repeats never reach the variant builder (they are map entries).
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


#: The message's fields.
FIELDS = ("id", "payload", "timestamp", "source", "seq_number")


def _present_entries(obj: Column) -> Column:
    """Entries of a parsed object that are fields of a message and not JSON null, keys lower-cased, with JSON type."""
    entries = F.coalesce(F.map_entries(obj), F.array().cast("array<struct<key:string,value:variant>>"))
    read = F.filter(entries, lambda e: F.lower(e["key"]).isin(*FIELDS))
    typed = F.transform(
        read,
        lambda e: F.struct(
            F.lower(e["key"]).alias("k"),
            e["value"].alias("v"),
            F.schema_of_variant(e["value"]).alias("t"),
        ),
    )
    return F.filter(typed, lambda e: e["t"] != F.lit("VOID"))


def _field(entries: Column, name: str) -> Column:
    return F.filter(entries, lambda e: e["k"] == F.lit(name))


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def rfc3339_parts(s: Column) -> Column:
    """Parse RFC 3339 text to struct(us: epoch micros, ns: sub-microsecond nanos), null if invalid.

    The time is moved to UTC and cut to microseconds; the 7th-9th fraction digits
    are kept apart in ``ns`` for durations that need nanosecond precision.
    """
    zone = F.regexp_extract(s, r"([+-]\d\d:\d\d)\z", 1)
    minutes = F.when(zone == "", 0).otherwise(
        (F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")) * F.when(zone.startswith("-"), -1).otherwise(1)
    )
    base = F.try_to_timestamp(F.concat(F.substring(s, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    frac = F.regexp_extract(s, r"^.{19}\.(\d{1,9})", 1)
    frac_us = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long"))
    frac_ns = F.when(F.length(frac) <= 6, F.lit(0)).otherwise(F.rpad(F.substring(frac, 7, 3), 3, "0").cast("int"))
    valid = s.rlike(RFC3339_PATTERN) & base.isNotNull()
    return F.when(valid, F.struct((F.unix_micros(base) - minutes.cast("long") * 60_000_000 + frac_us).alias("us"), frac_ns.alias("ns")))


def _stage(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Project ``keep`` plus ``exprs`` behind a generator, so each expression is evaluated once per row.

    Catalyst would otherwise inline an expensive expression (the JSON parse) into
    every later expression that refers to it; a one-element ``inline`` is a
    projection it cannot collapse.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def decode_frame(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode the JSON message in column ``value`` (binary or string); adds the decoded fields.

    Added columns: ``rejected`` (boolean), ``reason`` (null unless rejected),
    ``id``, ``payload``, ``source`` (strings), ``seq_number`` (bigint), ``msg_us``
    (epoch microseconds of the message time, UTC) and ``msg_ns`` (its
    nanoseconds below the microsecond).  Decoded fields are null on rejects.
    Works on batch and streaming DataFrames alike.

    Three stages, each behind a generator so its result is computed once: the
    parse, the typed entries of the object, and the per-field checks and values.
    """
    cols = list(df.columns)
    text = F.col(value).cast("string")
    sentinel = F.md5(text)
    s1 = _stage(
        df, cols,
        _parsed=_single_value(text, sentinel),
        _sentinel=sentinel,
    )
    parsed, tail = F.col("_parsed"), F.get(F.col("_parsed"), 1)
    is_one = F.coalesce(
        parsed.isNotNull() & (F.size(parsed) == 2) & (F.size(tail) == 1) & F.map_contains_key(tail, F.col("_sentinel")),
        F.lit(False),
    )
    s2 = _stage(s1, cols, _one=is_one, _entries=_present_entries(F.get(parsed, 0)))
    entries = F.col("_entries")

    def of(name: str) -> Column:
        return _field(entries, name)

    def typed(name: str, t: str) -> Column:
        return F.forall(of(name), lambda e: e["t"] == F.lit(t))

    def last(name: str) -> Column:
        return F.try_element_at(of(name), F.lit(-1))["v"]

    def text_of(name: str) -> Column:
        # Only strings are read as text: an array or object would be written out.
        return F.coalesce(F.when(typed(name, "STRING"), _as_text(last(name))), F.lit(""))

    v = F.col(value)
    reason = (
        F.when(v.isNull(), F.lit("null value"))
        .when(F.length(v) == 0, F.lit("empty value"))
        .when(v.cast("string").startswith("\ufeff"), F.lit("byte-order mark"))
        .when(~F.col("_one"), F.lit("not a single JSON object"))
        .when(~typed("id", "STRING"), F.lit("id is not a string"))
        .when(~typed("payload", "STRING"), F.lit("payload is not a string"))
        .when(~typed("source", "STRING"), F.lit("source is not a string"))
        .when(~typed("seq_number", "BIGINT"), F.lit("seq_number is not a 64-bit integer"))
    )
    s3 = _stage(
        s2, cols,
        _reason=reason,
        _ts=F.transform(of("timestamp"), lambda e: F.when(e["t"] == F.lit("STRING"), rfc3339_parts(_as_text(e["v"])))),
        _id=text_of("id"),
        _payload=text_of("payload"),
        _source=text_of("source"),
        _seq=F.coalesce(F.try_variant_get(last("seq_number"), "$", "bigint"), F.lit(0).cast("long")),
    )
    ts_last = F.try_element_at(F.col("_ts"), F.lit(-1))
    full_reason = F.coalesce(
        F.col("_reason"),
        F.when(~F.forall(F.col("_ts"), lambda p: p.isNotNull()), F.lit("timestamp is not RFC 3339")),
    )
    out = s3.withColumn("reason", full_reason)
    ok = F.col("reason").isNull()
    return out.select(
        *cols,
        (~ok).alias("rejected"),
        "reason",
        F.when(ok, F.col("_id")).alias("id"),
        F.when(ok, F.col("_payload")).alias("payload"),
        F.when(ok, F.col("_source")).alias("source"),
        F.when(ok, F.col("_seq")).alias("seq_number"),
        F.when(ok, F.coalesce(ts_last["us"], F.lit(ZERO_TIME_MICROS).cast("long"))).alias("msg_us"),
        F.when(ok, F.coalesce(ts_last["ns"], F.lit(0))).alias("msg_ns"),
    )


def json_type(t: Column) -> Column:
    """JSON type name of a variant schema string: string, integer, number, boolean, null, object, array."""
    return (
        F.when(t == "STRING", "string")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def top_level_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``fields``: distinct (field, json_type) pairs when ``value`` is exactly one JSON object, else null.

    Keys are lower-cased.  Integer means a number literal without fraction or exponent.  Variants do not tell that of
    literals beyond 64 bits, so objects with such numbers are parsed once more with their values as text.
    """
    cols = list(df.columns)
    text = F.col(value).cast("string")
    sentinel = F.md5(text)
    s1 = _stage(
        df, cols,
        _parsed=_single_value(text, sentinel),
        _sentinel=sentinel,
    )
    parsed, tail = F.col("_parsed"), F.get(F.col("_parsed"), 1)
    is_one = F.coalesce(
        parsed.isNotNull() & (F.size(parsed) == 2) & (F.size(tail) == 1) & F.map_contains_key(tail, F.col("_sentinel")),
        F.lit(False),
    )
    obj = F.get(parsed, 0)
    typed = F.transform(
        F.coalesce(F.map_entries(obj), F.array().cast("array<struct<key:string,value:variant>>")),
        lambda e: F.struct(F.lower(e["key"]).alias("field"), F.schema_of_variant(e["value"]).alias("t")),
    )
    s2 = _stage(s1, [*cols, "_sentinel"], _typed=F.when(is_one & obj.isNotNull(), typed))
    large = r"^(DOUBLE|DECIMAL\((19|[23]\d),0\))$"
    literals = F.map_values(F.get(_single_value(text, F.col("_sentinel"), "string"), 0))
    s3 = _stage(s2, [*cols, "_typed"], _literals=F.when(F.exists("_typed", lambda e: e["t"].rlike(large)), literals))
    pairs = F.transform(
        "_typed",
        lambda e, i: F.struct(
            e["field"].alias("field"),
            F.when(e["t"].rlike(large), F.when(F.get("_literals", i).rlike(r"^-?\d+$"), F.lit("integer")).otherwise(F.lit("number")))
            .otherwise(json_type(e["t"]))
            .alias("json_type"),
        ),
    )
    return s3.select(*cols, F.array_distinct(pairs).alias("fields"))


def request_count(body: Column) -> Column:
    """Validate a produce request body; struct(count bigint, invalid boolean).

    The body is one JSON value with white space around it and anything after the
    first complete value ignored.  It must be an object (or ``null``, giving 0);
    keys match ``count`` in any case and the last non-null one wins; the value
    must be an integer literal within 64 bits.
    """
    parsed = F.from_json(body, "map<string,variant>", STRICT_JSON_OPTIONS)
    is_null_literal = body.rlike(r"^[ \t\r\n]*null")
    entries = F.filter(
        F.coalesce(F.map_entries(parsed), F.array().cast("array<struct<key:string,value:variant>>")),
        lambda e: (F.lower(e["key"]) == F.lit("count")) & (F.schema_of_variant(e["value"]) != F.lit("VOID")),
    )
    types_ok = F.forall(entries, lambda e: F.schema_of_variant(e["value"]) == F.lit("BIGINT"))
    count = F.coalesce(
        F.try_variant_get(F.try_element_at(entries, F.lit(-1))["value"], "$", "bigint"), F.lit(0).cast("long")
    )
    starts_object = body.rlike(r"^[ \t\r\n]*\{")
    invalid = (
        body.isNull()
        | (~is_null_literal & (parsed.isNull() | ~starts_object))
        | (parsed.isNotNull() & ~types_ok)
    )
    return F.struct(
        F.when(~invalid, F.when(is_null_literal, F.lit(0).cast("long")).otherwise(count)).alias("count"),
        invalid.alias("invalid"),
    )

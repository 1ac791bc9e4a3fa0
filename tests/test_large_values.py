"""Fields that the consumer does not read may hold values of any size, and large numbers keep their kind."""

from __future__ import annotations

import pytest

from partlog.functions.jsoncodec import decode_frame, top_level_fields


@pytest.mark.parametrize("field", ['"x":' + "1" * 50_000, '"x":0.' + "3" * 5000, '"%s":1' % ("k" * 60_000), '"x":{"%s": [2]}' % ("k" * 60_000), '"x":' + "[" * 900 + "]" * 900])
def test_large_unknown_fields_are_ignored(spark, field):
    rows = spark.createDataFrame([('{"id":"a",%s,"payload":"p"}' % field,), ('{"id":"a",%s' % field,)], "value string")
    assert [(r.rejected, r.id, r.payload) for r in decode_frame(rows).collect()] == [(False, "a", "p"), (True, None, None)]


def test_kinds_of_large_numbers(spark):
    numbers = {"1234567890123456789012.0": "number", "1.0": "number", "1e3": "number", "9223372036854775808": "integer", "-" + "7" * 60: "integer", "-0": "integer"}
    rows = spark.createDataFrame([(n, '{"a":"1","b":%s}' % n) for n in numbers], "n string, value string")
    assert {r.n: [tuple(f) for f in r.fields] for r in top_level_fields(rows).collect()} == {n: [("a", "string"), ("b", kind)] for n, kind in numbers.items()}

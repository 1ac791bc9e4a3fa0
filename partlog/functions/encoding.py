"""Canonical JSON encoding of messages, byte for byte as the producer writes them.

Spark's ``to_json`` escapes differently from Go's ``encoding/json`` (it leaves
``<``, ``>``, ``&`` alone and prints control characters in upper-case hex), so
the producer's wire format is assembled from string expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Go's encoder escapes, with their escapes, applied after the
# backslash and the quote: short escapes for newline, carriage return and tab;
# \u escapes for the HTML-sensitive characters and the two JavaScript line
# separators.
_COMMON_ESCAPES = [
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\t", "\\t"),
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
]

# The remaining C0 control characters (all of U+0000..U+001F except \t, \n, \r)
# are written as \u00xx with lower-case hex digits.
_OTHER_CONTROLS = [c for c in range(0x20) if c not in (0x09, 0x0A, 0x0D)]
_OTHER_CONTROL_CLASS = "[" + "".join(f"\\x{c:02x}" for c in _OTHER_CONTROLS) + "]"


def go_json_string(s: Column) -> Column:
    """JSON string literal (with quotes) of ``s`` in Go's escaping."""
    out = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for raw, esc in _COMMON_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    rare = out
    for c in _OTHER_CONTROLS:
        rare = F.replace(rare, F.lit(chr(c)), F.lit(f"\\u{c:04x}"))
    body = F.when(s.rlike(_OTHER_CONTROL_CLASS), rare).otherwise(out)
    return F.concat(F.lit('"'), body, F.lit('"'))


def message_json(id_: Column, payload: Column, timestamp_text: Column, source: Column, seq_number: Column) -> Column:
    """Compact JSON object with the producer's key order and escaping, as a string."""
    return F.concat(
        F.lit('{"id":'), go_json_string(id_),
        F.lit(',"payload":'), go_json_string(payload),
        F.lit(',"timestamp":'), go_json_string(timestamp_text),
        F.lit(',"source":'), go_json_string(source),
        F.lit(',"seq_number":'), seq_number.cast("string"),
        F.lit("}"),
    )

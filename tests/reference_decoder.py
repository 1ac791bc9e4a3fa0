"""A slow, obviously-correct message decoder in plain Python, to test the Spark decoder against.

It follows the consumer's rules directly: one JSON value (object or null) with
white space around it; keys matched case-insensitively with the last non-null
one winning; strict types; RFC 3339 times with a zone.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

FIELDS = ("id", "payload", "timestamp", "source", "seq_number")
ZERO_US = -62135596800000000
_RFC3339 = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?(Z|([+-])([01]\d|2[0-3]):([0-5]\d))$"
)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class _Int(int):
    pass


def _parse_int(text: str) -> int:
    return _Int(text)


def _reject_constant(text: str):
    raise ValueError(f"not JSON: {text}")


def rfc3339_micros(s: str) -> tuple[int, int] | None:
    m = _RFC3339.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    try:
        base = datetime(y, mo, d, h, mi, se, tzinfo=timezone.utc)
    except ValueError:
        return None
    frac = (m.group(7) or "").ljust(9, "0")
    us = (base - _EPOCH) // __import__("datetime").timedelta(microseconds=1) + int(frac[:6])
    if m.group(8) != "Z":
        sign = 1 if m.group(9) == "+" else -1
        us -= sign * (int(m.group(10)) * 3600 + int(m.group(11)) * 60) * 1_000_000
    return us, int(frac[6:9])


def decode(value: bytes | None) -> dict | None:
    """Decoded fields, or None when the consumer would reject the value."""
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        return None
    pairs_seen: list = []

    def hook(pairs):
        pairs_seen.append(pairs)
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=hook, parse_int=_parse_int, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if obj is None:
        top = []
    elif isinstance(obj, dict):
        top = pairs_seen[-1]
    else:
        return None
    out = {"id": "", "payload": "", "source": "", "seq_number": 0, "msg_us": ZERO_US, "msg_ns": 0}
    for key, val in top:
        k = key.lower()
        if k not in FIELDS or val is None:
            continue
        if k in ("id", "payload", "source"):
            if not isinstance(val, str):
                return None
            out[k] = val
        elif k == "seq_number":
            if not isinstance(val, _Int) or not (-(2**63) <= val < 2**63):
                return None
            out[k] = int(val)
        else:
            if not isinstance(val, str):
                return None
            parsed = rfc3339_micros(val)
            if parsed is None:
                return None
            out["msg_us"], out["msg_ns"] = parsed
    return out

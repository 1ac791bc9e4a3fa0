"""Slow spells and the progress of runs against plain Python and batch reports."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from helpers import data_dir

from partlog.functions.timeutil import micros
from partlog.operators.spells import slow_spells
from partlog.plans import summary_jobs
from partlog.sources.tables import read_table


def _spells(rows, least):
    """Spells of one topic's (received, partition, offset, latency) by one walk through them."""
    latencies = sorted(r[3] for r in rows)
    usual = latencies[(len(rows) + 1) // 2 - 1]
    found, level, spell = [], 0, None
    for at, _, _, latency in [*sorted(rows), *[(None, 0, 0, usual)] * len(rows)]:
        if latency > 10 * usual:
            level += 1
            spell = spell or {"from": at, "n": 0, "slow": 0, "max": latency, "peak": 0}
        elif level:
            level -= 1
        if spell:
            spell["n"] += 1
            spell["slow"] += latency > 10 * usual
            spell["max"] = max(spell["max"], latency)
            if level > spell["peak"]:
                spell |= {"peak": level, "best": (spell["from"], at, spell["n"], spell["slow"], spell["max"])}
            if level == 0:
                found += [spell["best"]] if spell["peak"] >= least else []
                spell = None
    return found


@pytest.mark.parametrize("name,least,bucket", [("sf0.01", 10, 3_600_000_000), ("sf0.01", 2, 60_000_000), ("odd", 1, 7_000_000_000)])
def test_slow_spells_equal_one_walk_through_the_receipts(spark, name, least, bucket):
    receipts = summary_jobs.timed_receipts(spark, data_dir(name))
    rows = defaultdict(list)
    for r in receipts.select("topic", micros("received_at"), "partition", "offset", "latency_us").collect():
        rows[r[0]].append(tuple(r)[1:])
    expected = {(topic, *spell) for topic, of_topic in rows.items() for spell in _spells(of_topic, least)}
    got = slow_spells(receipts, least=least, bucket_us=bucket)
    found = [tuple(r) for r in got.select("topic", micros("slow_from"), micros("slow_until"), "receipts", "slow", "max_latency_us").collect()]
    assert len(found) == len(expected) and set(found) == expected

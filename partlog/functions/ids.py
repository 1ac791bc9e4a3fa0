"""Deterministic message ids.

The producer gives each message a random UUID.  For reproducible runs, the id
is derived from the run and sequence number instead: the md5 of
``'<run_id>:<seq_number>'`` laid out as UUID text with the version nibble set to 4
and the variant nibble set to 8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_uuid(run_id: Column, seq_number: Column) -> Column:
    h = F.md5(F.concat(run_id.cast("string"), F.lit(":"), seq_number.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

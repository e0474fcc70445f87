"""Deterministic surrogate keys.

Both are XXH64 with seed 42 as Spark's ``xxhash64`` computes it: the hash of
each argument seeds the next. A string is hashed over its UTF-8 bytes and a
date over its int32 day count, so equal inputs always give equal keys on any
cluster, and no lookup table or sequence generator is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def meter_key(meter_id: str | Column = "meter_id") -> Column:
    """Key of a meter's first version: XXH64(meter_id)."""
    return F.xxhash64(F.col(meter_id) if isinstance(meter_id, str) else meter_id)


def version_key(meter_id: str | Column = "meter_id", effective_from: str | Column = "effective_from") -> Column:
    """Key of a meter version: XXH64 over meter_id, then the start date."""
    m = F.col(meter_id) if isinstance(meter_id, str) else meter_id
    d = F.col(effective_from) if isinstance(effective_from, str) else effective_from
    return F.xxhash64(m, d.cast("date"))

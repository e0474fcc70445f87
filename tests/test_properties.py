"""Property tests on random small batches: silver equals a brute-force
latest-wins reduction, every input row is kept, rejected or superseded, and
upserting batches split by ingestion time equals curating them all at once."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattline.operators import curate, merges
from wattline.schemas import RAW_SCHEMA, READING_KEYS

METERS = st.sampled_from(["MTR1", " mtr1", "MTR2", "MTR2\t", None, "   "])
TIMES = st.sampled_from(["2025-01-01 00:00:00", "2025-01-01T00:00:00", "2025-01-01 01:00:00", "bad", None])
REGIONS = st.sampled_from(["north", " North ", "south", None])
KWH = st.sampled_from(["1.5", "2", "-1", "NaN", "Infinity", "n/a", None, " 3.25 "])
FILES = st.sampled_from(["a.csv", "b.csv"])
HOURS = st.integers(min_value=0, max_value=3)
ROWS = st.lists(st.tuples(METERS, TIMES, REGIONS, KWH, FILES, HOURS), min_size=0, max_size=25)


def to_raw(spark, rows):
    return spark.createDataFrame(
        [(m, t, r, k, "energy_meter_csv", f, dt.datetime(2025, 1, 2, h)) for m, t, r, k, f, h in rows], RAW_SCHEMA)


def order_key(row):
    """Latest first: ingestion, file, kWh (NaN highest), region, system; NULLs last."""
    def part(v):
        if v is None:
            return (0, 0)
        if isinstance(v, float) and math.isnan(v):
            return (1, (1, 0.0))
        return (1, (0, v) if isinstance(v, float) else v)
    return tuple(part(v) for v in (row.ingested_at, row.source_file, row.energy_kwh, row.region, row.source_system))


def brute_silver(classified_rows):
    best = {}
    for row in classified_rows:
        if row.dq_status != "VALID":
            continue
        k = (row.meter_id, row.reading_timestamp)
        if k not in best or order_key(row) > order_key(best[k]):
            best[k] = row
    return best


def canon(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_silver_is_the_latest_valid_row_per_key(spark, rows):
    classified = curate.classify_rows(curate.standardize(to_raw(spark, rows)))
    c = classified.collect()
    silver = curate.keep_latest(classified).collect()
    assert canon(silver) == canon(brute_silver(c).values())
    rejected = [r for r in c if r.dq_status == "REJECTED"]
    superseded = len([r for r in c if r.dq_status == "VALID"]) - len(silver)
    assert len(rows) == len(silver) + len(rejected) + superseded


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=HOURS)
def test_upserting_ingestion_batches_equals_full_curation(spark, rows, cut):
    early = [r for r in rows if r[5] <= cut]
    late = [r for r in rows if r[5] > cut]
    target = curate.keep_latest(curate.classify_rows(curate.standardize(to_raw(spark, early))))
    source = curate.keep_latest(curate.classify_rows(curate.standardize(to_raw(spark, late))))
    merged = merges.upsert_newer(target, source, READING_KEYS)
    full = curate.keep_latest(curate.classify_rows(curate.standardize(to_raw(spark, rows))))
    assert canon(merged.collect()) == canon(full.collect())
    assert canon(merges.upsert_newer(merged, source, READING_KEYS).collect()) == canon(merged.collect())

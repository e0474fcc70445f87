"""Type 2 history: change detection, expiry, application, and the whole feed
applied in effective-date order, checked against a brute-force replay that
applies one change at a time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wattline.functions.keys import version_key
from wattline.operators import scd2

VERSIONS = ("meter_id string, region string, meter_key bigint, effective_from date, effective_to date, "
            "is_current boolean")
FEED = "change_id bigint, meter_id string, region string, as_of date, source_system string, received_at timestamp"
OPEN = dt.date(9999, 12, 31)


def null_first(row):
    """Sort key for rows holding NULLs."""
    return tuple((v is not None, v) if v is not None else (False, 0) for v in row)


def brute_force(spark, versions, feed):
    """One change at a time, days ascending, exactly as the rules read."""
    keys = {}

    def key(meter, day):
        if (meter, day) not in keys:
            df = spark.createDataFrame([(meter, day)], "meter_id string, effective_from date")
            keys[(meter, day)] = df.select(version_key().alias("k")).first().k
        return keys[(meter, day)]

    dim = [dict(r.asDict()) for r in versions.collect()]
    seen, per_day = set(), {}
    for c in feed.collect():
        if c.change_id in seen:
            continue
        seen.add(c.change_id)
        region = c.region.strip(" ").lower() if c.region is not None else None
        k = (c.meter_id, c.as_of)
        cand = (c.received_at, c.change_id, region)
        if k not in per_day or cand[:2] > per_day[k][:2]:
            per_day[k] = cand
    refused = []
    for (meter, day), (_, change_id, region) in sorted(per_day.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        current = [v for v in dim if v["meter_id"] == meter and v["is_current"]]
        cur = max(current, key=lambda v: (v["effective_from"], v["meter_key"])) if current else None
        if cur is not None and day < cur["effective_from"]:
            refused.append(change_id)
            continue
        if cur is not None and region == cur["region"]:
            continue
        if cur is not None and cur["effective_from"] == day:
            cur["region"] = region
            continue
        for v in current:
            v["effective_to"], v["is_current"] = day, False
        dim.append(dict(meter_id=meter, region=region, meter_key=key(meter, day), effective_from=day,
                        effective_to=OPEN, is_current=True))
    return sorted((tuple(v[c] for c in versions.columns) for v in dim), key=null_first), sorted(refused)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=null_first)


def test_changes_keep_only_regions_that_differ(spark):
    start, later = dt.date(2025, 1, 1), dt.date(2025, 3, 9)
    versions = spark.createDataFrame([(m, "coastal", k, start, OPEN, True) for k, m in enumerate(("K", "L"))], VERSIONS)
    feed = spark.createDataFrame([(k, m, region, later, "asset_register", dt.datetime(2025, 3, 8, k))
                                  for k, (m, region) in enumerate([("L", "coastal"), ("K", "Highland "), ("Z", None)])], FEED)
    assert rows_of(scd2.scd2_changes(versions, feed)) == [("K", "highland"), ("Z", None)]


def test_expiry_before_the_current_version_fails_whatever_is_read(spark):
    versions = spark.createDataFrame([("K", "coastal", 1, dt.date(2025, 2, 1), OPEN, True)], VERSIONS)
    changes = spark.createDataFrame([("K", "north")], "meter_id string, region string")
    assert scd2.scd2_expire(versions, changes, dt.date(2025, 2, 1)).count() == 1
    with pytest.raises(Exception, match="change date before current version start"):
        scd2.scd2_expire(versions, changes, dt.date(2025, 1, 31)).count()


def test_null_regions_compare_as_values(spark):
    d0, d1 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    current = spark.createDataFrame([("A", None, 1, d0, OPEN, True), ("B", "north", 2, d0, OPEN, True),
                                     ("C", None, 3, d0, OPEN, True)], VERSIONS)
    feed = spark.createDataFrame([(1, "A", "north", d1, "a", dt.datetime(2025, 2, 1)),
                                  (2, "B", None, d1, "a", dt.datetime(2025, 2, 1)),
                                  (3, "C", None, d1, "a", dt.datetime(2025, 2, 1))], FEED)
    assert rows_of(scd2.scd2_changes(current, feed)) == [("A", "north"), ("B", None)]


def test_apply_expires_and_adds_one_current_row(spark):
    d0, d = dt.date(2025, 1, 1), dt.date(2025, 4, 1)
    current = spark.createDataFrame([("A", "north", 1, d0, OPEN, True)], VERSIONS)
    feed = spark.createDataFrame([(1, "A", "south", dt.date(2025, 3, 1), "a", dt.datetime(2025, 3, 1))], FEED)
    applied = scd2.scd2_apply(current, scd2.scd2_changes(current, feed), d)
    rows = rows_of(applied)
    assert [r[5] for r in rows].count(True) == 1
    assert ("A", "north", 1, d0, d, False) in rows
    again = scd2.scd2_apply(applied, scd2.scd2_changes(applied, feed), d)
    assert rows_of(again) == rows


def test_expire_before_current_start_fails(spark):
    current = spark.createDataFrame([("A", "north", 1, dt.date(2025, 5, 1), OPEN, True)], VERSIONS)
    feed = spark.createDataFrame([(1, "A", "south", dt.date(2025, 3, 1), "a", dt.datetime(2025, 3, 1))], FEED)
    with pytest.raises(Exception):
        scd2.scd2_expire(current, scd2.scd2_changes(current, feed), dt.date(2025, 4, 1)).collect()


def test_feed_hand_cases_match_brute_force(spark):
    d0 = dt.date(2025, 1, 10)
    current = spark.createDataFrame([("A", "north", 1, d0, OPEN, True), ("B", "north", 2, d0, OPEN, True),
                                     ("B", "east", 9, dt.date(2024, 1, 1), OPEN, True),
                                     ("C", None, 3, d0, OPEN, True)], VERSIONS)
    r = dt.datetime(2025, 3, 1)
    feed = spark.createDataFrame([
        (1, "A", "south", dt.date(2025, 2, 1), "a", r), (2, "A", "west", dt.date(2025, 2, 1), "a",
                                                          r + dt.timedelta(hours=1)),
        (2, "A", "west", dt.date(2025, 2, 1), "a", r + dt.timedelta(hours=1)),
        (3, "A", "west", dt.date(2025, 2, 5), "a", r), (4, "A", "north", dt.date(2024, 5, 1), "a", r),
        (5, "B", "south", d0, "a", r), (6, "B", "central", dt.date(2025, 3, 1), "a", r),
        (7, "C", None, dt.date(2025, 2, 1), "a", r), (8, "D", None, dt.date(2025, 2, 1), "a", r),
        (9, "D", "west", dt.date(2025, 2, 3), "a", r)], FEED)
    dim, refused = scd2.apply_feed(current, feed)
    want_dim, want_refused = brute_force(spark, current, feed)
    assert rows_of(dim) == want_dim
    assert sorted(r.change_id for r in refused.collect()) == want_refused == [4]
    rerun, _ = scd2.apply_feed(dim, feed)
    assert rows_of(rerun) == want_dim


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_feed_on_tables_matches_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    versions = spark.read.parquet(f"{root}/meter_versions.parquet")
    feed = spark.read.parquet(f"{root}/meter_changes.parquet")
    dim, refused = scd2.apply_feed(versions, feed)
    want_dim, want_refused = brute_force(spark, versions, feed)
    assert rows_of(dim) == want_dim
    assert sorted(r.change_id for r in refused.collect()) == want_refused
    assert dim.filter(F.col("is_current")).groupBy("meter_id").count().filter("count > 1").count() <= \
        versions.filter(F.col("is_current")).groupBy("meter_id").count().filter("count > 1").count()

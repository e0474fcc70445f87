"""Upserts under the strictly-newer rule, change capture, KPI upsert and
KPI refresh."""

import datetime as dt

from pyspark.sql import functions as F

from frames import compare, spark_result
from wattline.operators import measures, merges
from wattline.sources import tables

SCHEMA = "k string, v string, ingested_at timestamp"


def t(h):
    return None if h is None else dt.datetime(2025, 1, 1, h)


def test_upsert_cases(spark):
    target = spark.createDataFrame([("a", "t", t(1)), ("b", "t", t(2)), ("c", "t", t(3)), ("d", "t", None),
                                    ("e", "t", t(1)), ("f", "t", t(1)), (None, "t", t(1))], SCHEMA)
    source = spark.createDataFrame([("a", "s", t(2)), ("b", "s", t(2)), ("c", "s", t(2)), ("d", "s", t(2)),
                                    ("e", "s", None), ("g", "s", t(2)), (None, "s", t(2))], SCHEMA)
    out = sorted(((r.k or ""), r.v) for r in merges.upsert_newer(target, source, ["k"]).collect())
    assert out == [("", "s"), ("", "t"), ("a", "s"), ("b", "t"), ("c", "t"), ("d", "t"), ("e", "t"), ("f", "t"),
                   ("g", "s")]


def test_upsert_replay_changes_nothing(spark):
    target = spark.createDataFrame([("a", "t", t(1)), ("b", "t", t(5))], SCHEMA)
    source = spark.createDataFrame([("a", "s", t(2)), ("b", "s", t(2)), ("c", "s", t(3))], SCHEMA)
    once = merges.upsert_newer(target, source, ["k"])
    twice = merges.upsert_newer(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_change_feed_images(spark):
    target = spark.createDataFrame([("a", "t", t(1)), ("b", "t", t(5))], SCHEMA)
    source = spark.createDataFrame([("a", "s", t(2)), ("b", "s", t(2)), ("c", "s", t(3))], SCHEMA)
    feed = sorted((r.change_type, r.k, r.v) for r in merges.change_feed(target, source, ["k"]).collect())
    assert feed == [("insert", "c", "s"), ("update_postimage", "a", "s"), ("update_preimage", "a", "t")]


def kpi_rows(spark, rows):
    return spark.createDataFrame(rows, "date_key date, region string, total_energy_kwh double, "
                                       "avg_meter_reading_kwh double, active_meter_count bigint, reading_count bigint, "
                                       "kwh_per_active_meter double")


def test_kpi_upsert_replaces_matched_groups_and_keeps_others(spark):
    d = dt.date(2025, 1, 1)
    target = kpi_rows(spark, [(d, "north", 10.0, 1.0, 1, 10, 10.0), (d, "south", 5.0, 1.0, 1, 5, 5.0)])
    source = kpi_rows(spark, [(d, "north", 1.0, 1.0, 1, 1, 1.0), (d, "east", 2.0, 2.0, 1, 1, 2.0)])
    out = {r.region: r.total_energy_kwh for r in merges.kpi_upsert(target, source).collect()}
    assert out == {"north": 1.0, "south": 5.0, "east": 2.0}


def test_a_full_write_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            computed.add(len(part))
            yield part

    days = spark.range(1000, numPartitions=4).selectExpr("date_add(DATE'2025-01-01', cast(id % 3 AS int)) AS day", "id")
    rows = tables.clustered(days.mapInPandas(count, "day date, id long"), ["day"], ["id"])
    tables.overwrite_table(rows, str(tmp_path / "table"), ["day"])
    assert computed.value == 1000
    assert spark.read.parquet(str(tmp_path / "table")).count() == 1000

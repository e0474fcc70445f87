"""Standardization, the five quality rules, the quarantine split and the
latest-wins deduplication."""

import datetime as dt
import math

from pyspark.sql import functions as F

from wattline.operators import curate
from wattline.schemas import RAW_SCHEMA

T0 = dt.datetime(2026, 8, 1, 0, 0)


def raw(spark, rows):
    """Raw rows in the landed layout; times and kWh are text."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


def row(meter="MTR001", ts="2026-08-01 00:00:00", region="north", kwh="1.0", system="energy_meter_csv",
        file="file.csv", ingested=dt.datetime(2026, 8, 1, 2, 0)):
    return (meter, ts, region, kwh, system, file, ingested)


def classify(spark, rows):
    return curate.classify_rows(curate.standardize(raw(spark, rows))).collect()


def test_negative_energy_is_rejected_with_reason(spark):
    r = classify(spark, [row(kwh="-1.0")])[0]
    assert (r.dq_status, r.dq_reason) == ("REJECTED", "NEGATIVE_ENERGY")


def test_bad_text_becomes_null_and_is_classified_without_error(spark):
    rows = classify(spark, [row(ts="bad"), row(kwh="abc"), row(region=None), row(kwh="1,234.5"),
                            row(ts="31/01/2025 10:00"), row(ts="2025-13-45 25:61:00"), row(kwh="n/a"),
                            row(kwh=""), row(ts="")])
    assert [r.dq_reason for r in rows] == ["INVALID_TIMESTAMP", "MISSING_ENERGY", "MISSING_REGION",
                                          "MISSING_ENERGY", "INVALID_TIMESTAMP", "INVALID_TIMESTAMP",
                                          "MISSING_ENERGY", "MISSING_ENERGY", "INVALID_TIMESTAMP"]


def test_first_failing_rule_wins(spark):
    r = classify(spark, [row(meter=None, kwh="-5")])[0]
    assert r.dq_reason == "MISSING_METER_ID"


def test_edge_values_that_pass(spark):
    rows = classify(spark, [row(meter="   "), row(kwh="0"), row(kwh="NaN"), row(kwh="Infinity"),
                            row(kwh=" 12.5 "), row(kwh="3.7e-10")])
    assert all(r.dq_status == "VALID" for r in rows)
    assert rows[0].meter_id == ""
    assert math.isnan(rows[2].energy_kwh) and rows[3].energy_kwh == float("inf")
    assert rows[4].energy_kwh == 12.5


def test_minus_infinity_is_negative(spark):
    assert classify(spark, [row(kwh="-Infinity")])[0].dq_reason == "NEGATIVE_ENERGY"


def test_standardize_trims_spaces_only_and_cases(spark):
    r = curate.standardize(raw(spark, [row(meter="  mtr000000007\t", region="  NoRtH ")])).first()
    assert r.meter_id == "MTR000000007\t"
    assert r.region == "north"


def test_time_variants_parse_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = curate.standardize(raw(spark, [row(ts="2025-01-01 21:53:06.001"), row(ts="2025-01-01T21:53:06"),
                                              row(ts="2025-01-01 21:53:06")])).select(
            F.unix_micros("reading_timestamp").alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2025, 1, 1, 21, 53, 6, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert [r.us for r in rows] == [base + 1000, base, base]


def test_rejected_rows_keep_repeats_and_lose_nothing(spark):
    rows = [row(kwh="-1"), row(kwh="-1"), row(), row(meter=None)]
    classified = curate.classify_rows(curate.standardize(raw(spark, rows)))
    rejected = curate.rejected_rows(classified)
    assert rejected.count() == 3
    assert rejected.count() + curate.valid_rows(classified).count() == len(rows)


def test_latest_ingestion_wins(spark):
    rows = [row(kwh="10.0", ingested=dt.datetime(2026, 8, 1, 1)), row(kwh="12.0", ingested=dt.datetime(2026, 8, 1, 2))]
    silver = curate.keep_latest(curate.classify_rows(curate.standardize(raw(spark, rows)))).collect()
    assert len(silver) == 1 and silver[0].energy_kwh == 12.0


def test_newer_rejected_row_never_hides_older_valid_one(spark):
    rows = [row(kwh="10.0", ingested=dt.datetime(2026, 8, 1, 1)), row(kwh="-3", ingested=dt.datetime(2026, 8, 1, 2))]
    classified = curate.classify_rows(curate.standardize(raw(spark, rows)))
    assert [r.energy_kwh for r in curate.keep_latest(classified).collect()] == [10.0]
    assert curate.rejected_rows(classified).count() == 1


def test_ties_break_the_same_way_under_any_partitioning(spark):
    same_time = dt.datetime(2026, 8, 1, 2)
    rows = [row(kwh="1.0", file="a.csv", ingested=same_time), row(kwh="2.0", file="b.csv", ingested=same_time),
            row(kwh="3.0", file="b.csv", ingested=same_time), row(kwh="NaN", file="b.csv", ingested=same_time)]
    winners = set()
    for n in (1, 3, 7):
        df = raw(spark, rows).repartition(n)
        w = curate.keep_latest(curate.classify_rows(curate.standardize(df))).collect()
        winners.add((w[0].source_file, str(w[0].energy_kwh)))
    assert winners == {("b.csv", "nan")}


def test_rule_violation_counts_count_every_rule(spark):
    rows = [row(meter=None, kwh="-2"), row(region=None), row()]
    out = {r.rule_code: r for r in curate.rule_violation_counts(
        curate.classify_rows(curate.standardize(raw(spark, rows)))).collect()}
    assert set(out) == set(curate.RULE_CODES)
    assert out["NEGATIVE_ENERGY"].violations == 1 and out["NEGATIVE_ENERGY"].first_failures == 0
    assert out["MISSING_METER_ID"].first_failures == 1
    assert out["MISSING_REGION"].share == 1 / 3
    assert out["INVALID_TIMESTAMP"].violations == 0


def test_each_text_is_parsed_once_however_many_conditions_use_it(spark, tmp_path):
    raw(spark, [row()]).write.parquet(str(tmp_path / "raw"))
    stored = spark.read.parquet(str(tmp_path / "raw"))
    valid = curate.valid_rows(curate.classify_rows(curate.standardize(stored)))
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # one for the time, one for the kWh

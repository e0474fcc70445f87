"""Approximate aggregates within their stated bounds, stuck-value runs
stitched across days (against a whole-history brute force), reading gaps,
billing lookups and the forecast's error bound."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from wattline.operators import billing, curate, sketches, timeseries
from wattline.plans import queries
from wattline.plans.layers import Layers
from wattline.schemas import SILVER_SCHEMA

MID = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def silver(spark, rows):
    full = [(m, ts, "north", k, "energy_meter_csv", "f.csv", dt.datetime(2025, 6, 1), "VALID", None)
            for m, ts, k in rows]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_approx_distinct_within_five_percent(spark):
    L = Layers(spark, MID)
    est = sketches.approx_active_meters(L.fact).alias("e")
    exact = L.kpis.alias("k")
    j = est.join(exact, ["date_key", "region"], "full_outer").collect()
    assert all(abs(x.estimated_meters - x.active_meter_count) <= 0.05 * x.active_meter_count for x in j)


def test_quantiles_within_rank_bound(spark):
    L = Layers(spark, MID)
    finite = L.silver.filter(~F.isnan("energy_kwh") & (F.abs("energy_kwh") != float("inf")))
    values = {}
    for row in finite.select("region", "energy_kwh").collect():
        values.setdefault(row.region, []).append(row.energy_kwh)
    for q in sketches.approx_reading_quantiles(L.silver).collect():
        v = sorted(values[q.region])
        assert q.n == len(v)
        for p, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            target = math.ceil(p * q.n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * q.n + 1


def test_heavy_hitters_exact_share(spark):
    L = Layers(spark, MID)
    valid = curate.valid_rows(L.classified)
    n = valid.count()
    counts = {r.meter_id: r["count"] for r in valid.groupBy("meter_id").count().collect()}
    got = {r.meter_id: r.estimated_rows for r in sketches.heavy_hitter_meters(L.classified).collect()}
    assert set(got) == {m for m, c in counts.items() if c >= 0.01 * n}
    assert all(abs(got[m] - counts[m]) <= 0.001 * n for m in got)


def brute_runs(rows, min_len=6):
    """Runs over each meter's whole history in time order."""
    out, by_meter = [], {}
    for m, ts, k in rows:
        by_meter.setdefault(m, []).append((ts, k))
    for m, seq in by_meter.items():
        seq.sort()
        start = 0
        for i in range(1, len(seq) + 1):
            same = i < len(seq) and seq[i][1] == seq[i - 1][1] and not math.isnan(seq[i][1])
            if not same:
                if i - start >= min_len:
                    out.append((m, seq[start][0], seq[i - 1][0], i - start, seq[start][1]))
                start = i
    return sorted(out)


def test_stuck_runs_stitch_across_days(spark):
    base = dt.datetime(2025, 1, 1, 20)
    rows = [("A", base + dt.timedelta(hours=h), 0.0) for h in range(10)]          # spans midnight
    rows += [("A", base + dt.timedelta(hours=10 + h), 1.0 + h) for h in range(3)]
    rows += [("B", dt.datetime(2025, 1, d, 12), 2.0) for d in range(1, 8)]        # one reading a day
    rows += [("C", base + dt.timedelta(hours=h), float("nan")) for h in range(8)]  # NaN never equal
    rows += [("D", base + dt.timedelta(hours=h), 5.0) for h in range(5)]           # too short
    got = sorted(tuple(r) for r in timeseries.stuck_meter_runs(silver(spark, rows)).collect())
    assert got == brute_runs(rows)
    assert [g[0] for g in got] == ["A", "B"]


def test_stuck_runs_on_tables_match_brute_force(spark):
    s = Layers(spark, MID).silver
    rows = [(r.meter_id, r.reading_timestamp, r.energy_kwh) for r in s.select(
        "meter_id", "reading_timestamp", "energy_kwh").collect()]
    got = sorted(tuple(r) for r in timeseries.stuck_meter_runs(s).collect())
    assert got == brute_runs(rows)


def test_gap_runs(spark):
    rows = [("A", dt.datetime(2025, 1, d, 1), 1.0) for d in (1, 2, 5, 6, 9)]
    from wattline.operators import dimensions
    s = silver(spark, rows)
    gaps = sorted(tuple(r) for r in timeseries.reading_gap_runs(dimensions.fact_readings(
        s, dimensions.dim_meter(s))).collect())
    assert gaps == [("A", dt.date(2025, 1, 3), dt.date(2025, 1, 4), 2), ("A", dt.date(2025, 1, 7), dt.date(2025, 1, 8), 2)]


def test_effective_statement_rules(spark):
    schema = ("statement_id bigint, account_id bigint, period_start date, period_end date, billed_kwh double, "
              "billed_amount double, currency string, status string, issued_at timestamp")
    p0, p1 = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    rows = [(1, 10, p0, p1, 5.0, 1.0, "EUR", "issued", dt.datetime(2025, 2, 1)),
            (2, 10, p0, p1, 6.0, 1.0, "EUR", "reissued", dt.datetime(2025, 2, 5)),
            (3, 11, p0, p1, 7.0, 1.0, "EUR", "issued", dt.datetime(2025, 2, 1)),
            (4, 11, p0, p1, 7.0, 1.0, "EUR", "cancelled", dt.datetime(2025, 2, 9)),
            (5, 12, p0, p1, 1.0, 1.0, "EUR", "issued", dt.datetime(2025, 2, 1)),
            (6, 12, p0, p1, 2.0, 1.0, "EUR", "issued", dt.datetime(2025, 2, 1))]
    got = sorted(r.statement_id for r in billing.effective_statements(spark.createDataFrame(rows, schema)).collect())
    assert got == [2, 6]


def test_account_on_day_takes_the_open_account(spark):
    days = spark.createDataFrame([("M", dt.date(2025, 1, 10)), ("M", dt.date(2025, 1, 20))],
                                 "meter_id string, date_key date")
    accounts = spark.createDataFrame(
        [(1, "M", "RES-STD", "residential", dt.date(2020, 1, 1), dt.date(2025, 1, 15)),
         (2, "M", "RES-TOU", None, dt.date(2025, 1, 15), None)],
        "account_id bigint, meter_id string, tariff_code string, segment string, opened_on date, closed_on date")
    got = {r.date_key: r.account_id for r in billing.account_on_day(days, accounts).collect()}
    assert got == {dt.date(2025, 1, 10): 1, dt.date(2025, 1, 20): 2}


def test_temperature_sensitivity_values(spark):
    rows = [("up", 2.0 * t, float(t)) for t in range(5)] + [("up", 99.0, None), ("up", float("nan"), 3.0)]
    rows += [("down", -1.0 * t, float(t)) for t in range(5)] + [("flat", 1.0, float(t)) for t in range(5)] + [("one", 1.0, 1.0)]
    got = {r.region: (r.days, r.correlation) for r in billing.temperature_sensitivity(
        spark.createDataFrame(rows, "region string, total_energy_kwh double, mean_temp_c double")).collect()}
    assert got == {"up": (5, pytest.approx(1.0)), "down": (5, pytest.approx(-1.0)), "flat": (5, None), "one": (1, None)}

"""One function per report or operator, each taking (spark, root) where root is
the folder holding the input tables (``<root>/<table>.parquet``).

Reports are lazy DataFrames over the whole input tables. Steps that store
layers live in ``wattline.plans.jobs``; the functions here that need stored
tables run those jobs in a fresh folder below the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.timeparts import utc_date, utc_instant
from wattline.operators import (billing, curate, dimensions, measures, merges, quality, scd2, sketches,
                                timeseries)
from wattline.plans.layers import Layers
from wattline.schemas import BRONZE_COLUMNS, DIM_DATE_SCHEMA, DIM_METER_SCHEMA, READING_KEYS, SILVER_COLUMNS
from wattline.session import new_work_dir
from wattline.sources import tables


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return curate.standardize(Layers(spark, root).bronze).select(*BRONZE_COLUMNS)


def classify_rows(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).classified


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).quarantine


def keep_latest(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver


def rule_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return curate.rule_violation_counts(Layers(spark, root).classified)


def time_attributes(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.time_attributes(Layers(spark, root).silver)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).date_bounds


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_date


def dim_meter(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_meter


def fact_readings(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.current_versions(Layers(spark, root).table("meter_versions"))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.surrogate_keys(Layers(spark, root).table("meter_versions"))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root, stored=True)
    return dimensions.star_join(L.fact, L.dim_date, L.dim_meter)


def point_in_time_fact(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    readings = L.written(L.valid.select(*READING_KEYS).distinct(), "reading_keys")
    return dimensions.point_in_time_fact(readings, L.table("meter_versions"))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).kpis


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return measures.kpi_report(Layers(spark, root).kpis)


def region_totals(spark: SparkSession, root: str) -> DataFrame:
    return measures.region_totals(Layers(spark, root).silver)


def total_energy(spark: SparkSession, root: str) -> DataFrame:
    return measures.total_energy(Layers(spark, root).fact)


def active_meters(spark: SparkSession, root: str) -> DataFrame:
    return measures.active_meters(dimensions.time_attributes(Layers(spark, root).valid))


def average_reading(spark: SparkSession, root: str) -> DataFrame:
    return measures.average_reading(Layers(spark, root).fact)


def kwh_per_active_meter(spark: SparkSession, root: str) -> DataFrame:
    return measures.kwh_per_active_meter(Layers(spark, root).fact)


def meter_daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    return measures.meter_daily_consumption(Layers(spark, root).fact)


def meter_average_consumption(spark: SparkSession, root: str) -> DataFrame:
    return measures.meter_average_consumption(measures.meter_daily_consumption(Layers(spark, root).fact))


def reading_completeness(spark: SparkSession, root: str, expected: int = 24) -> DataFrame:
    L = Layers(spark, root, stored=True)
    return measures.reading_completeness(L.dim_meter, L.dim_date, L.fact, expected)


def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return measures.hourly_load_profile(L.fact, L.dim_date)


def monthly_region_trend(spark: SparkSession, root: str) -> DataFrame:
    return measures.monthly_region_trend(Layers(spark, root).fact)


def rolling_7day_region_energy(spark: SparkSession, root: str) -> DataFrame:
    return measures.rolling_7day_region_energy(Layers(spark, root).kpis)


def peak_hour_per_region_day(spark: SparkSession, root: str) -> DataFrame:
    return measures.peak_hour_per_region_day(Layers(spark, root).fact)


def top_meters_per_region(spark: SparkSession, root: str) -> DataFrame:
    return measures.top_meters_per_region(Layers(spark, root).fact)


def reading_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.reading_gap_runs(dimensions.time_attributes(Layers(spark, root).valid))


def stuck_meter_runs(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.stuck_meter_runs(Layers(spark, root).silver)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(Layers(spark, root).classified)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(Layers(spark, root).classified)


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_metrics(Layers(spark, root).classified, READING_KEYS)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate(quality.quality_metrics(Layers(spark, root).classified, READING_KEYS))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root, stored=True)
    return quality.layer_counts({
        "bronze": L.bronze, "silver": L.silver, "quarantine": L.quarantine, "dim_meter": L.dim_meter,
        "dim_date": L.dim_date, "fact_energy": L.fact, "energy_daily_kpis": L.kpis,
    })


def data_contract_checks(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root, stored=True)
    return quality.data_contract_checks(L.silver, L.fact, L.table("meter_versions"), L.table("meter_accounts"),
                                        L.table("billing_statements"))


def approx_active_meters(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_active_meters(Layers(spark, root).fact)


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_reading_quantiles(Layers(spark, root).silver)


def heavy_hitter_meters(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_meters(Layers(spark, root).classified)


def account_dimension(spark: SparkSession, root: str, on: dt.date = billing.DEFAULT_STATUS_DATE) -> DataFrame:
    L = Layers(spark, root)
    return billing.account_dimension(L.table("meter_accounts"), L.valid, on)


def effective_statements(spark: SparkSession, root: str) -> DataFrame:
    return billing.effective_statements(Layers(spark, root).table("billing_statements"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.daily_revenue(L.meter_days, L.table("meter_accounts"), L.table("tariffs"))


def monthly_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.monthly_revenue_by_segment(L.meter_days, L.table("meter_accounts"), L.table("tariffs"))


def billing_variance(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.billing_variance(L.table("billing_statements"), L.table("meter_accounts"), L.silver)


def unbilled_consumption(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.unbilled_consumption(L.meter_days, L.table("meter_accounts"), L.table("billing_statements"))


def bill_amount_check(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.bill_amount_check(L.table("billing_statements"), L.table("meter_accounts"), L.meter_days,
                                     L.table("tariffs"))


def measure_cube(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_cube(Layers(spark, root).fact)


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    return measures.kpi_restatements(Layers(spark, root).valid)


def weather_enriched_kpis(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.weather_enriched_kpis(L.kpis, L.table("weather_daily"))


def temperature_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return billing.temperature_sensitivity(billing.weather_enriched_kpis(L.kpis, L.table("weather_daily")))


def scd2_changes(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return scd2.scd2_changes(L.table("meter_versions"), L.table("meter_changes"))


def scd2_expire(spark: SparkSession, root: str, change_date: dt.date = scd2.DEFAULT_CHANGE_DATE) -> DataFrame:
    L = Layers(spark, root)
    versions = L.table("meter_versions")
    return scd2.scd2_expire(versions, scd2.scd2_changes(versions, L.table("meter_changes")), change_date)


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return merges.change_feed(L.silver, L.updates_source.select(*SILVER_COLUMNS), READING_KEYS)


# ------------------------------------------------------------------ stored jobs


AUDIT_CLOCK_START = dt.datetime(2025, 4, 2, 6, 0, 0, tzinfo=dt.timezone.utc)


def stepping_clock(start: dt.datetime = AUDIT_CLOCK_START, step: dt.timedelta = dt.timedelta(seconds=1)):
    """A deterministic clock for audit times: each call is one step later."""
    state = {"now": start - step}

    def clock() -> dt.datetime:
        state["now"] = state["now"] + step
        return state["now"]
    return clock


# ------------------------------------------------------------------ models


def meter_region_changes(spark: SparkSession, root: str) -> DataFrame:
    return measures.meter_region_changes(Layers(spark, root).fact)


def source_system_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    return measures.source_system_daily_mix(Layers(spark, root).fact)


def measures_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """The BI measures on working days, per month and region."""
    return measures.measures_by_slice(star_join(spark, root))


def meter_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.hourly_series(Layers(spark, root, stored=True).silver)


def meter_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.level_shifts(Layers(spark, root).silver)


def rule_violation_alerts(spark: SparkSession, root: str) -> DataFrame:
    return quality.rule_violation_alerts(Layers(spark, root).classified)


def validity_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Days with several valid accounts of a meter, tariffs of a code and region, or versions of a meter."""
    L = Layers(spark, root)
    sources = {"meter_accounts": ("meter_id", "opened_on", "closed_on"),
               "tariffs": ("concat(tariff_code, '/', region)", "valid_from", "valid_to"),
               "meter_versions": ("meter_id", "effective_from", "effective_to")}
    periods = [L.table(name).selectExpr(f"'{name}' AS source_table", f"{owner} AS owner", f"{start} AS first_day",
                                        f"{end} AS end_day") for name, (owner, start, end) in sources.items()]
    return quality.validity_overlaps(periods[0].unionByName(periods[1]).unionByName(periods[2]))

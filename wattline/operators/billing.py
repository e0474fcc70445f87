"""Accounts, tariffs and bills joined to metered consumption.

Every lookup that depends on a reading's day (which account served the meter,
which tariff price applied) is resolved at (meter, day, region) grain after the
readings have been summed to that grain, so the range conditions touch a
meter-day table instead of the reading rows, and a meter with millions of
readings a day contributes one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timeparts import utc_date

DEFAULT_STATUS_DATE = dt.date(2025, 3, 31)


def account_dimension(accounts: DataFrame, readings: DataFrame, on: dt.date | str = DEFAULT_STATUS_DATE) -> DataFrame:
    """Accounts with ``is_open`` on a date and whether their meter is in ``readings``."""
    d = F.lit(on).cast("date")
    reporting = readings.select("meter_id").distinct().withColumn("meter_reports", F.lit(True))
    return (accounts.join(reporting, "meter_id", "left")
                    .select("account_id", "meter_id", "tariff_code", "segment", "opened_on", "closed_on",
                            ((F.col("opened_on") <= d) & (F.col("closed_on").isNull() | (F.col("closed_on") > d)))
                            .alias("is_open"),
                            F.coalesce("meter_reports", F.lit(False)).alias("meter_reports")))


def effective_statements(statements: DataFrame) -> DataFrame:
    """One bill per (account, period): the latest issue (ties to the greatest
    statement id) unless that one is a cancellation."""
    cols = ["statement_id", "account_id", "period_start", "period_end", "billed_kwh", "billed_amount",
            "currency", "status", "issued_at"]
    latest = F.max(F.struct("issued_at", "statement_id", *[c for c in cols if c not in ("issued_at", "statement_id")]))
    return (statements.groupBy("account_id", "period_start", "period_end").agg(latest.alias("_w"))
                      .select(*[F.col(f"_w.{c}").alias(c) for c in cols])
                      .filter(F.col("status") != "cancelled"))


def meter_day_region_kwh(silver: DataFrame) -> DataFrame:
    """Silver summed to (meter_id, date_key, region): kWh, reading count, first and last reading time."""
    return (silver.withColumn("date_key", utc_date("reading_timestamp"))
                  .groupBy("meter_id", "date_key", "region")
                  .agg(F.sum("energy_kwh").alias("kwh"), F.count(F.lit(1)).alias("readings"),
                       F.min("reading_timestamp").alias("first_at"), F.max("reading_timestamp").alias("last_at")))


def account_on_day(meter_days: DataFrame, accounts: DataFrame) -> DataFrame:
    """For distinct (meter_id, date_key): the serving account, open on that day
    (opened_on <= day < closed_on or still open); the greatest id if several."""
    a = accounts.select("meter_id", "account_id", "tariff_code", "segment", "opened_on", "closed_on")
    days = meter_days.select("meter_id", "date_key").distinct()
    cond = ((days["meter_id"] == a["meter_id"]) & (a["opened_on"] <= days["date_key"])
            & (a["closed_on"].isNull() | (days["date_key"] < a["closed_on"])))
    pick = F.max(F.struct(a["account_id"], a["tariff_code"], a["segment"]))
    return (days.join(a, cond, "inner").groupBy(days["meter_id"], days["date_key"]).agg(pick.alias("_a"))
                .select("meter_id", "date_key", F.col("_a.account_id").alias("account_id"),
                        F.col("_a.tariff_code").alias("tariff_code"), F.col("_a.segment").alias("segment")))


def with_tariff(rows: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the price and standing charge valid on each row's ``date_key`` for its
    tariff_code and region: the latest start if several, NULL if none.

    The tariffs of one code and region are gathered into one row. At most one
    starts a day, so the calendar bounds them, and ``rows`` meets them on an equi-join.
    """
    steps = (tariffs.dropDuplicates(["tariff_code", "region", "valid_from"]).groupBy("tariff_code", "region")
                    .agg(F.collect_list(F.struct("valid_from", "valid_to", "price_per_kwh", "standing_charge_per_day"))
                         .alias("_tariffs")))
    day = F.col("date_key")
    valid = F.filter("_tariffs", lambda t: (t["valid_from"] <= day) & (t["valid_to"].isNull() | (day < t["valid_to"])))
    return (rows.join(steps, ["tariff_code", "region"], "left").withColumn("_tariff", F.array_max(valid))
                .select(*rows.columns, "_tariff.price_per_kwh", "_tariff.standing_charge_per_day"))


def priced_meter_days(meter_days: DataFrame, accounts: DataFrame, tariffs: DataFrame) -> DataFrame:
    """(meter, day, region) kWh with the serving account and the tariff price
    (both NULL when no account or no price applies)."""
    served = meter_days.join(account_on_day(meter_days, accounts), ["meter_id", "date_key"], "left")
    return with_tariff(served, tariffs)


def revenue_fact(meter_days: DataFrame, accounts: DataFrame, tariffs: DataFrame) -> DataFrame:
    """One row per account, day and region with readings; price and revenue are NULL without a valid tariff."""
    return (priced_meter_days(meter_days, accounts, tariffs).filter(F.col("account_id").isNotNull())
            .select("account_id", "date_key", "region", "tariff_code", F.col("kwh").alias("energy_kwh"),
                    "price_per_kwh", (F.col("kwh") * F.col("price_per_kwh")).alias("revenue")))


def daily_revenue(meter_days: DataFrame, accounts: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per (day, region): priced kWh, revenue (kWh x price) and unpriced kWh.
    Standing charges are not included."""
    p = priced_meter_days(meter_days, accounts, tariffs)
    priced = F.col("price_per_kwh").isNotNull()
    return (p.groupBy("date_key", "region")
             .agg(F.sum(F.when(priced, F.col("kwh")).otherwise(F.lit(0.0))).alias("priced_kwh"),
                  F.sum(F.when(priced, F.col("kwh") * F.col("price_per_kwh")).otherwise(F.lit(0.0))).alias("revenue"),
                  F.sum(F.when(~priced, F.col("kwh")).otherwise(F.lit(0.0))).alias("unpriced_kwh")))


def monthly_revenue_by_segment(meter_days: DataFrame, accounts: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per (year, month, segment; NULL segment its own group): priced kWh,
    revenue and the distinct accounts with priced readings."""
    p = priced_meter_days(meter_days, accounts, tariffs).filter(F.col("price_per_kwh").isNotNull())
    return (p.groupBy(F.year("date_key").alias("reading_year"), F.month("date_key").alias("reading_month"), "segment")
             .agg(F.sum("kwh").alias("priced_kwh"), F.sum(F.col("kwh") * F.col("price_per_kwh")).alias("revenue"),
                  F.count_distinct("account_id").alias("accounts")))


def region_on_day(days: DataFrame, meter_days: DataFrame) -> DataFrame:
    """For each (meter_id, date_key) of ``days``: the region of the meter's latest
    reading up to the end of that day, or of its first reading if none is that
    early. NULL for meters without readings. The window runs over days, not readings."""
    read = meter_days.groupBy("meter_id", "date_key").agg(F.max(F.struct("last_at", "region")).alias("_last"),
                                                          F.min(F.struct("first_at", "region")).alias("_first"))
    every = days.select("meter_id", "date_key").distinct().join(read, ["meter_id", "date_key"], "full")
    meter = Window.partitionBy("meter_id")
    so_far = F.last("_last", ignorenulls=True).over(meter.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0))
    return every.select("meter_id", "date_key",
                        F.coalesce(so_far["region"], F.min("_first").over(meter)["region"]).alias("region"))


def bill_amount_check(statements: DataFrame, accounts: DataFrame, meter_days: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each effective bill's amount against metered kWh at the tariffs valid on
    the reading days, plus the standing charges of all billed days."""
    bills = effective_statements(statements).join(accounts.select("account_id", "meter_id", "tariff_code"), "account_id")
    days = bills.select("statement_id", "meter_id", "tariff_code",
                        F.explode(F.sequence("period_start", "period_end")).alias("date_key"))
    used = with_tariff(days.join(meter_days, ["meter_id", "date_key"]), tariffs).groupBy("statement_id").agg(
        F.sum(F.col("kwh") * F.col("price_per_kwh")).alias("_energy"),
        F.sum(F.when(F.col("price_per_kwh").isNull(), F.col("kwh"))).alias("_unpriced"))
    standing = with_tariff(days.join(region_on_day(days, meter_days), ["meter_id", "date_key"], "left"), tariffs)
    charged = standing.groupBy("statement_id").agg(
        F.sum("standing_charge_per_day").alias("_standing"),
        F.count_if(F.col("standing_charge_per_day").isNull()).alias("uncharged_days"))
    zero = F.lit(0.0)
    return (bills.join(used, "statement_id", "left").join(charged, "statement_id", "left")
                 .select("statement_id", "account_id", "billed_amount", F.coalesce("_energy", zero).alias("energy_amount"),
                         F.coalesce("_unpriced", zero).alias("unpriced_kwh"),
                         F.coalesce("_standing", zero).alias("standing_amount"), "uncharged_days")
                 .withColumn("expected_amount", F.col("energy_amount") + F.col("standing_amount"))
                 .withColumn("difference", F.col("billed_amount") - F.col("expected_amount")))


def billed_days(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per effective bill and day it covers, with the account's meter and tariff code."""
    return (effective_statements(statements).join(accounts.select("account_id", "meter_id", "tariff_code"), "account_id")
            .select("statement_id", "account_id", "meter_id", "tariff_code",
                    F.explode(F.sequence("period_start", "period_end")).alias("date_key")))


def days_to_rebill(bill_days: DataFrame, changes: DataFrame) -> DataFrame:
    """All days of the bills that ``changes`` touch, with the ``changed_readings`` of the whole bill.

    A change that left energy and region as they were touches no bill.
    """
    same = F.col("replaces") & F.col("energy_kwh").eqNullSafe(F.col("old_energy_kwh")) & F.col("region").eqNullSafe(F.col("old_region"))
    per_day = (changes.filter(~same).groupBy("meter_id", F.col("reading_date").alias("date_key"))
               .agg(F.count(F.lit(1)).alias("_changed")))
    touched = (bill_days.join(per_day, ["meter_id", "date_key"]).groupBy("statement_id")
               .agg(F.sum("_changed").alias("changed_readings")))
    return bill_days.join(touched, "statement_id")


def bill_adjustments(rebilled: DataFrame, silver: DataFrame, changes: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Energy amount of each bill in ``rebilled`` before and after ``changes``, and the difference to charge or credit.

    Changed readings are taken from ``changes`` alone, so the result is the same
    whether ``silver`` holds them already or not. Readings without a tariff add
    nothing; standing charges stay out.
    """
    keys, none = ["meter_id", "reading_timestamp"], F.lit(None).cast("double")
    days = rebilled.select("meter_id", "date_key").distinct()
    kept = (silver.withColumn("date_key", utc_date("reading_timestamp")).join(days, ["meter_id", "date_key"], "left_semi")
            .join(changes.select(*keys), keys, "left_anti"))
    changed = changes.withColumn("date_key", F.col("reading_date"))
    place = ["meter_id", "date_key"]
    sums = (kept.select(*place, "region", F.col("energy_kwh").alias("before"), F.col("energy_kwh").alias("after"))
            .unionByName(changed.select(*place, "region", none.alias("before"), F.col("energy_kwh").alias("after")))
            .unionByName(changed.filter("replaces").select(*place, F.col("old_region").alias("region"),
                                                           F.col("old_energy_kwh").alias("before"), none.alias("after")))
            .groupBy(*place, "region").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    amount = lambda kwh: F.coalesce(F.sum(F.col(kwh) * F.col("price_per_kwh")), F.lit(0.0))
    return (with_tariff(rebilled.join(sums, place), tariffs).groupBy("statement_id", "account_id", "changed_readings")
            .agg(amount("before").alias("old_amount"), amount("after").alias("new_amount"))
            .withColumn("adjustment", F.round(F.col("new_amount") - F.col("old_amount"), 8)))


def billing_variance(statements: DataFrame, accounts: DataFrame, silver: DataFrame) -> DataFrame:
    """Billed against metered kWh of the account's meter over the billed days.

    Each bill expands to its days (a month at most), which then meet the
    meter's daily totals on an equi-join; no bill is paired with days outside
    its period.
    """
    eff = effective_statements(statements).join(accounts.select("account_id", "meter_id"), "account_id", "inner")
    daily = (silver.withColumn("date_key", utc_date("reading_timestamp"))
                   .groupBy("meter_id", "date_key").agg(F.sum("energy_kwh").alias("kwh")))
    bill_days = eff.select("statement_id", "meter_id",
                           F.explode(F.sequence("period_start", "period_end")).alias("date_key"))
    metered = (bill_days.join(daily, ["meter_id", "date_key"], "inner")
                        .groupBy("statement_id").agg(F.sum("kwh").alias("_metered")))
    out = eff.join(metered, "statement_id", "left").withColumn("metered_kwh", F.coalesce("_metered", F.lit(0.0)))
    variance = F.col("billed_kwh") - F.col("metered_kwh")
    return out.select("statement_id", "account_id", "billed_kwh", "metered_kwh", variance.alias("variance_kwh"),
                      F.when(F.col("metered_kwh") != 0, variance / F.col("metered_kwh")).alias("variance_ratio"))


def unbilled_consumption(meter_days: DataFrame, accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Account-months with attributed readings and no effective bill whose
    period overlaps that calendar month."""
    usage = (meter_days.join(account_on_day(meter_days, accounts), ["meter_id", "date_key"], "inner")
               .groupBy("account_id", F.year("date_key").alias("reading_year"),
                        F.month("date_key").alias("reading_month"))
               .agg(F.sum("kwh").alias("unbilled_kwh"), F.sum("readings").alias("reading_count")))
    months = F.sequence(F.trunc("period_start", "month"), F.trunc("period_end", "month"), F.expr("interval 1 month"))
    covered = (effective_statements(statements)
               .select("account_id", F.explode(months).alias("m"))
               .select("account_id", F.year("m").alias("reading_year"), F.month("m").alias("reading_month"))
               .distinct())
    return (usage.join(covered, ["account_id", "reading_year", "reading_month"], "left_anti")
                 .select("account_id", "reading_year", "reading_month", "unbilled_kwh",
                         F.col("reading_count").cast("long")))


def weather_by_day(weather: DataFrame) -> DataFrame:
    """One weather row per (region, obs_date); repeated rows are identical."""
    return weather.groupBy("region", "obs_date").agg(F.max("mean_temp_c").alias("mean_temp_c"),
                                                     F.max("precipitation_mm").alias("precipitation_mm"))


def weather_enriched_kpis(kpis: DataFrame, weather: DataFrame) -> DataFrame:
    w = weather_by_day(weather).withColumnRenamed("obs_date", "date_key")
    return (kpis.join(w, ["date_key", "region"], "left")
                .select("date_key", "region", "total_energy_kwh", "active_meter_count", "reading_count",
                        "mean_temp_c", "precipitation_mm"))


def temperature_sensitivity(enriched: DataFrame) -> DataFrame:
    """Pearson correlation of daily regional kWh against mean temperature; NULL
    with fewer than two days or where either never varies."""
    finite = ~F.isnan("total_energy_kwh") & (F.abs("total_energy_kwh") != F.lit(float("inf")))
    usable = enriched.filter(F.col("mean_temp_c").isNotNull() & F.col("total_energy_kwh").isNotNull() & finite)
    # Built from its parts: the built-in correlation divides by zero when a side is constant.
    spread = F.stddev_pop("total_energy_kwh") * F.stddev_pop("mean_temp_c")
    return usable.groupBy("region").agg(
        F.count(F.lit(1)).alias("days"),
        F.try_divide(F.covar_pop("total_energy_kwh", "mean_temp_c"), spread).alias("correlation"))

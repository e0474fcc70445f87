"""Measures over the reading fact. Non-additive measures (distinct meters,
means, ratios) are always computed from readings, never by re-aggregating
daily rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timeparts import utc_date
from wattline.operators.dimensions import region_by_reading_day
from wattline.schemas import KPI_COLUMNS


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Per (date_key, region): total and mean kWh, distinct meters, readings and
    kWh per active meter. The distinct count is exact; Spark first reduces to
    (day, region, meter) on the map side, so a busy meter costs one row per task."""
    return (fact.groupBy("date_key", "region")
                .agg(F.sum("energy_kwh").alias("total_energy_kwh"),
                     F.avg("energy_kwh").alias("avg_meter_reading_kwh"),
                     F.count_distinct("meter_id").alias("active_meter_count"),
                     F.count(F.lit(1)).alias("reading_count"))
                .withColumn("kwh_per_active_meter",
                            F.try_divide("total_energy_kwh", F.col("active_meter_count").cast("double")))
                .select(*KPI_COLUMNS))


def kpi_report(kpis: DataFrame) -> DataFrame:
    """KPIs in report order: day, then region by code point."""
    return kpis.orderBy(F.col("date_key").asc(), F.col("region").asc())


def region_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("region").agg(F.sum("energy_kwh").alias("total_energy_kwh"))


def total_energy(fact: DataFrame) -> DataFrame:
    """Total kWh by calendar year, month and reading region."""
    return (fact.groupBy(F.col("reading_year").alias("year"), F.col("reading_month").alias("month"), "region")
                .agg(F.sum("energy_kwh").alias("total_energy_kwh")))


def measure_cube(fact: DataFrame) -> DataFrame:
    """Total kWh, distinct meters, mean reading and kWh per active meter for every
    combination of month, weekday and meter region, subtotals included (NULL: all).

    Readings are first summed per meter, month and weekday, so the eightfold
    expansion of the cube meets a few rows per meter instead of its readings.
    A meter's region is that of its latest reading.
    """
    cells = (fact.groupBy("meter_id", F.struct(F.col("reading_year").alias("year"), F.col("reading_month").alias("month"))
                          .alias("_month"), F.dayofweek("date_key").alias("day_of_week"))
                 .agg(F.sum("energy_kwh").alias("_kwh"), F.count(F.lit(1)).alias("_readings"),
                      F.max(F.struct("reading_timestamp", "region")).alias("_latest"))
                 .withColumn("meter_region", F.max("_latest").over(Window.partitionBy("meter_id"))["region"]))
    total, meters = F.col("total_energy_kwh"), F.col("active_meters")
    return (cells.cube("_month", "day_of_week", "meter_region")
                 .agg(F.sum("_kwh").alias("total_energy_kwh"), F.count_distinct("meter_id").alias("active_meters"),
                      F.sum("_readings").alias("_readings"))
                 .select("_month.year", "_month.month", "day_of_week", "meter_region", "total_energy_kwh", "active_meters",
                         F.try_divide(total, F.col("_readings").cast("double")).alias("average_reading_kwh"),
                         F.try_divide(total, meters.cast("double")).alias("kwh_per_active_meter")))


def kpi_restatements(valid: DataFrame, lags: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Daily regional consumption as known some days after the day, against the final figures.

    ``valid`` holds all valid rows, replaced ones too. The reading known at each
    lag is a grouped maximum in the order of latest-wins curation, so one pass
    combined on the map side serves all lags.
    """
    version = F.struct("ingested_at", "source_file", "energy_kwh", "region", "source_system")
    late = F.datediff(utc_date("ingested_at"), utc_date("reading_timestamp"))
    names = {f"_known_{lag}": lag for lag in lags}
    best = (valid.groupBy("meter_id", "reading_timestamp")
                 .agg(F.max(version).alias("_final"), *[F.max(F.when(late <= lag, version)).alias(n) for n, lag in names.items()]))
    views = F.explode(F.array(*[F.struct(F.lit(lag).alias("lag"), F.col(n).alias("row"))
                                for n, lag in {**names, "_final": None}.items()])).alias("_v")
    totals = (best.select(utc_date("reading_timestamp").alias("date_key"), views).filter(F.col("_v.row").isNotNull())
                  .groupBy("date_key", F.col("_v.row.region").alias("region"), F.col("_v.lag").alias("_lag"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("_v.row.energy_kwh").alias("kwh")))

    def at(lag) -> list[Column]:
        here = F.col("_lag").eqNullSafe(F.lit(lag))
        return [F.coalesce(F.max(F.when(here, F.col("n"))), F.lit(0)).alias("readings"),
                F.coalesce(F.max(F.when(here, F.col("kwh"))), F.lit(0.0)).alias("kwh")]

    return (totals.groupBy("date_key", "region")
                  .agg(F.struct(*at(None)).alias("_f"),
                       F.array(*[F.struct(F.lit(lag).alias("lag_days"), *at(lag)) for lag in lags]).alias("_lags"))
                  .select("date_key", "region", "_f", F.explode("_lags").alias("_k"))
                  .select("date_key", "region", "_k.lag_days", F.col("_k.readings").alias("known_readings"),
                          F.col("_k.kwh").alias("known_kwh"), F.col("_f.readings").alias("final_readings"),
                          F.col("_f.kwh").alias("final_kwh"))
                  .filter((F.col("known_readings") > 0) | (F.col("final_readings") > 0)))


def active_meters(fact: DataFrame) -> DataFrame:
    """Distinct meters per day across all regions."""
    return fact.groupBy("date_key").agg(F.count_distinct("meter_id").alias("active_meters"))


def average_reading(fact: DataFrame) -> DataFrame:
    """Mean kWh per reading by region and UTC hour of day."""
    return (fact.groupBy("region", "reading_hour")
                .agg(F.avg("energy_kwh").alias("avg_reading_kwh"), F.count(F.lit(1)).alias("reading_count")))


def kwh_per_active_meter(fact: DataFrame) -> DataFrame:
    """Total kWh divided by distinct meters, per month and region."""
    return (fact.groupBy("reading_year", "reading_month", "region")
                .agg(F.sum("energy_kwh").alias("total_energy_kwh"),
                     F.count_distinct("meter_id").alias("active_meters"))
                .withColumn("kwh_per_active_meter",
                            F.try_divide("total_energy_kwh", F.col("active_meters").cast("double"))))


def meter_daily_consumption(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("meter_id", "date_key")
                .agg(F.sum("energy_kwh").alias("total_kwh"), F.count(F.lit(1)).alias("reading_count")))


def meter_average_consumption(daily: DataFrame) -> DataFrame:
    """Mean daily kWh per meter over the days it reported."""
    return (daily.groupBy("meter_id")
                 .agg(F.count(F.lit(1)).alias("reading_days"), F.sum("total_kwh").alias("total_kwh"))
                 .withColumn("avg_daily_kwh", F.col("total_kwh") / F.col("reading_days")))


def reading_completeness(meters: DataFrame, dates: DataFrame, fact: DataFrame, expected: int = 24) -> DataFrame:
    """Actual against expected readings for every (current meter, calendar day).

    The meter-day grid is the output itself. Each current meter row expands the
    calendar's contiguous range with ``sequence``, a generator on that row, so
    no join pairs rows up; the daily counts are then an equi-join on
    (meter_id, date_key).
    """
    lo = dates.agg(F.min("date_key")).scalar()
    hi = dates.agg(F.max("date_key")).scalar()
    current = meters.filter(F.col("is_current")).select("meter_id").distinct()
    grid = current.select("meter_id", F.explode(F.sequence(lo, hi)).alias("date_key"))
    counts = fact.groupBy("meter_id", "date_key").agg(F.count(F.lit(1)).alias("actual_readings"))
    return (grid.join(counts, ["meter_id", "date_key"], "left")
                .select("meter_id", "date_key",
                        F.coalesce("actual_readings", F.lit(0)).cast("long").alias("actual_readings"),
                        F.lit(expected).cast("long").alias("expected_readings"))
                .withColumn("completeness",
                            F.try_divide(F.col("actual_readings").cast("double"), F.col("expected_readings"))))


def hourly_load_profile(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per region and hour: total kWh and its average per calendar day, where
    days without readings count as zero."""
    days = dates.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (fact.groupBy("region", "reading_hour").agg(F.sum("energy_kwh").alias("total_kwh"))
                .withColumn("avg_hourly_kwh", F.try_divide(F.col("total_kwh"), days.cast("double"))))


def monthly_region_trend(fact: DataFrame) -> DataFrame:
    """Monthly regional totals with the previous calendar month's total and the
    relative change. The window is per region over months, tiny by construction."""
    monthly = (fact.groupBy("region", "reading_year", "reading_month")
                   .agg(F.sum("energy_kwh").alias("total_kwh"))
                   .withColumn("_m", F.col("reading_year") * 12 + F.col("reading_month") - 1))
    w = Window.partitionBy("region").orderBy("_m").rangeBetween(-1, -1)
    return (monthly.withColumn("prev_month_kwh", F.max("total_kwh").over(w))
                   .withColumn("change_ratio",
                               F.when(F.col("prev_month_kwh") != 0,
                                      (F.col("total_kwh") - F.col("prev_month_kwh")) / F.col("prev_month_kwh")))
                   .drop("_m"))


def rolling_7day_region_energy(kpis: DataFrame) -> DataFrame:
    """Trailing seven calendar days per region (by date range, not row count)."""
    daily = (kpis.groupBy("region", "date_key").agg(F.sum("total_energy_kwh").alias("daily_kwh"))
                 .withColumn("_d", F.unix_date("date_key")))
    w = Window.partitionBy("region").orderBy("_d").rangeBetween(-6, 0)
    return (daily.withColumn("rolling_7d_kwh", F.sum("daily_kwh").over(w))
                 .withColumn("days_in_window", F.count(F.lit(1)).over(w).cast("int"))
                 .select("region", "date_key", "daily_kwh", "rolling_7d_kwh", "days_in_window"))


def peak_hour_per_region_day(fact: DataFrame) -> DataFrame:
    """Hour with the largest summed kWh per (day, region); NaN above numbers,
    ties to the earliest hour. Two grouped aggregates, no window."""
    hourly = (fact.groupBy("date_key", "region", "reading_hour")
                  .agg(F.sum("energy_kwh").alias("hour_kwh")))
    # Largest kWh first; among equal kWh the earliest hour, hence the negated hour.
    best = F.max(F.struct(F.col("hour_kwh"), (-F.col("reading_hour")).alias("neg_hour")))
    return (hourly.groupBy("date_key", "region")
                  .agg(best.alias("_b"), F.sum("hour_kwh").alias("day_kwh"))
                  .select("date_key", "region", (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"),
                          F.col("_b.hour_kwh").alias("peak_kwh"), "day_kwh"))


def top_meters_per_region(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k largest consuming meters per region (NaN ranks first, ties by meter id)."""
    totals = fact.groupBy("region", "meter_id").agg(F.sum("energy_kwh").alias("total_kwh"))
    w = Window.partitionBy("region").orderBy(F.col("total_kwh").desc(), F.col("meter_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select("region", F.col("rank").cast("int"), "meter_id", "total_kwh"))


def meter_region_changes(fact: DataFrame) -> DataFrame:
    """Region moves seen in the readings: per meter and reading day, the region
    of its latest reading; a change is a day whose region differs from the
    meter's previous reading day. The per-day reduction is a map-side
    combined aggregate, so the window runs over reading days, not readings."""
    daily = region_by_reading_day(fact)
    w = Window.partitionBy("meter_id").orderBy("date_key")
    return (daily.withColumn("from_region", F.lag("region").over(w))
                 .filter(F.col("from_region").isNotNull() & (F.col("from_region") != F.col("region")))
                 .select("meter_id", F.col("date_key").alias("change_date"), "from_region",
                         F.col("region").alias("to_region")))


def source_system_daily_mix(fact: DataFrame) -> DataFrame:
    """Readings and kWh per day and origin system, with the system's share of
    the day's readings."""
    per = (fact.groupBy("date_key", "source_system")
               .agg(F.count(F.lit(1)).alias("reading_count"), F.sum("energy_kwh").alias("total_kwh")))
    day = F.sum("reading_count").over(Window.partitionBy("date_key"))
    return per.withColumn("reading_share", F.col("reading_count") / day)


def measures_by_slice(star: DataFrame, by: Sequence[str] = ("year", "month", "region"),
                      where: str = "day_of_week BETWEEN 2 AND 6") -> DataFrame:
    """The four BI measures for any grouping columns of the star and any SQL condition on it.

    Distinct meters are counted over the readings of each slice, so a meter
    counts once however many finer slices it is in. Without grouping columns
    there is one row, also where no reading meets the condition.
    """
    return (star.filter(where).groupBy(*by)
            .agg(F.sum("energy_kwh").alias("total_energy_kwh"), F.count_distinct("meter_id").alias("active_meters"),
                 F.avg("energy_kwh").alias("average_reading_kwh"))
            .withColumn("kwh_per_active_meter", F.try_divide("total_energy_kwh", F.col("active_meters").cast("double"))))

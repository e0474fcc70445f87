"""Per-meter sequence analytics: gaps between reading days and runs of a
stuck (unchanged) value.

Both are gaps-and-islands problems. Windows are ordered per meter, but never
over a meter's whole reading history in one group: gaps work on distinct
reading days, and stuck runs are first found inside each (meter, minute) and
then stitched, from at most two open runs per minute within a day and at most
two per day across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timeparts import utc_date


def reading_gap_runs(fact: DataFrame) -> DataFrame:
    """Maximal runs of days without a reading strictly between a meter's first
    and last reading day."""
    days = fact.select("meter_id", "date_key").distinct()
    w = Window.partitionBy("meter_id").orderBy("date_key")
    nxt = F.lead("date_key").over(w)
    return (days.withColumn("_next", nxt)
                .filter(F.datediff("_next", "date_key") > 1)
                .select("meter_id", F.date_add("date_key", 1).alias("gap_start"),
                        F.date_sub("_next", 1).alias("gap_end"))
                .withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("int")))


def _same_value(a, b):
    """Equal kWh where NaN never equals anything."""
    return (a == b) & ~F.isnan(a) & ~F.isnan(b)


def _merge_equal(runs: DataFrame, bucket: Column) -> DataFrame:
    """Merge neighbouring runs of equal kWh within each (meter, bucket).

    Runs of one ``_part``, the bucket of the level before, are already merged
    and never join again. Only a bucket's first and last run can still grow;
    the others are closed and from then on stand in groups of their own.
    """
    group = ["meter_id", "_bucket", "_alone"]
    in_order = Window.partitionBy(*group).orderBy("run_start")
    joins = ((F.lag("_part").over(in_order) != F.col("_part"))
             & _same_value(F.lag("energy_kwh").over(in_order), F.col("energy_kwh")))
    merged = (runs.withColumns({"_bucket": bucket, "_alone": F.when(F.col("_closed"), F.col("run_start"))})
                  .withColumn("_new", F.when(joins, 0).otherwise(1))
                  .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*group, "_run")
                  .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                       F.sum("reading_count").alias("reading_count"), F.first("energy_kwh").alias("energy_kwh"),
                       F.max("_closed").alias("_closed")))
    inner = (F.col("_run") > 1) & (F.col("_run") < F.max("_run").over(Window.partitionBy(*group)))
    return merged.withColumn("_closed", F.col("_closed") | inner).withColumn("_part", F.col("_bucket"))


def stuck_meter_runs(silver: DataFrame, min_readings: int = 6) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings of one meter with
    an equal kWh value (NaN never equal)."""
    ts = F.col("reading_timestamp")
    runs = silver.select("meter_id", ts.alias("run_start"), ts.alias("run_end"), F.lit(1).cast("long").alias("reading_count"),
                         "energy_kwh", F.lit(False).alias("_closed"), ts.alias("_part"))
    for bucket in (F.date_trunc("minute", "run_start"), utc_date("run_start"), F.lit(0)):
        runs = _merge_equal(runs, bucket).filter(~F.col("_closed") | (F.col("reading_count") >= min_readings))
    return (runs.filter(F.col("reading_count") >= min_readings)
                .select("meter_id", "run_start", "run_end", "reading_count", "energy_kwh"))


def _finite(silver: DataFrame) -> DataFrame:
    return silver.filter(~F.isnan("energy_kwh") & (F.col("energy_kwh") < float("inf")))


def hourly_series(silver: DataFrame, longest_gap_hours: int = 24) -> DataFrame:
    """Consumption per meter and UTC clock hour from readings at any times.

    A reading covers the time since the meter's previous one, or the hour before
    it if that is missing or more than ``longest_gap_hours`` back; its kWh are
    spread evenly over that time. So a meter's total is kept and long gaps stay
    empty. NaN and infinite readings are left out.

    The previous reading is sought within each (meter, day) first and, for the
    first reading of a day, in the last day before that has any. No window
    spans all readings of a busy meter. The time covered is divided at midnight
    and dealt out by day before it is divided into hours, so the many hours of
    long gaps are made where they are summed.
    """
    hour, day = 3_600_000_000, 86_400_000_000
    rows = _finite(silver).select("meter_id", "energy_kwh", F.unix_micros("reading_timestamp").alias("_end")).withColumn(
        "_day", F.expr(f"_end - pmod(_end, {day})"))
    days = rows.groupBy("meter_id", "_day").agg(F.max("_end").alias("_last")).withColumn(
        "_before", F.lag("_last").over(Window.partitionBy("meter_id").orderBy("_day")))
    within = F.lag("_end").over(Window.partitionBy("meter_id", "_day").orderBy("_end"))
    covered = (rows.withColumn("_within", within).join(days, ["meter_id", "_day"])
               .withColumn("_previous", F.coalesce("_within", "_before"))
               .withColumn("_start", F.expr(f"if(_end - _previous <= {longest_gap_hours * hour}, _previous, _end - {hour})"))
               .withColumn("_start", F.coalesce("_start", F.col("_end") - hour)))
    pieces = covered.select("meter_id", "energy_kwh", "_start", "_end", F.explode(F.expr(
        f"sequence(_start - pmod(_start, {day}), _end - 1 - pmod(_end - 1, {day}), {day}L)")).alias("_day")).repartition(
        "meter_id", "_day")
    parts = pieces.select("*", F.explode(F.expr(
        f"""sequence(greatest(_day, _start - pmod(_start, {hour})),
                     least(_day + {day - hour}, _end - 1 - pmod(_end - 1, {hour})), {hour}L)""")).alias("_hour"))
    overlap = F.expr(f"least(_end, _hour + {hour}) - greatest(_start, _hour)")
    return (parts.withColumn("_overlap", overlap).groupBy("meter_id", "_day", "_hour")
            .agg(F.sum(F.expr("energy_kwh * _overlap / (_end - _start)")).alias("energy_kwh"),
                 (F.sum("_overlap") / 60_000_000).alias("covered_minutes"))
            .select("meter_id", F.timestamp_micros("_hour").alias("hour_start"), "energy_kwh", "covered_minutes"))


def level_shifts(silver: DataFrame, min_days: int = 7) -> DataFrame:
    """The day on which each meter's daily mean reading changed most.

    A meter's days with readings are split in two parts of at least ``min_days``
    so that the values differ least from the mean of their part. The sum of
    squares that a split explains is n1 * n2 / n * (difference of the means) ** 2, so
    running sums suffice. Of equally good splits (to nine digits) the earliest
    counts. Meters with too few days, or whose readings are all equal, give no
    row; ``explained`` is NULL where only the daily values are equal.
    """
    days = (_finite(silver).groupBy("meter_id", utc_date("reading_timestamp").alias("day"))
            .agg(F.avg("energy_kwh").alias("x"), F.min("energy_kwh").alias("low"), F.max("energy_kwh").alias("high")))
    meter = Window.partitionBy("meter_id")
    before = meter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Values are taken relative to the meter's mean: sums of squares then keep their digits.
    sums = days.withColumns({
        "n": F.count("*").over(meter), "mean": F.avg("x").over(meter),
        "varies": F.min("low").over(meter) < F.max("high").over(meter),
    }).filter(F.col("varies") & (F.col("n") >= 2 * min_days)).withColumn("d", F.col("x") - F.col("mean")).withColumns({
        "n1": F.count("*").over(before), "s1": F.sum("d").over(before), "s": F.sum("d").over(meter),
        "squares": F.sum(F.col("d") * F.col("d")).over(meter)})
    splits = (sums.filter((F.col("n1") >= min_days) & (F.col("n") - F.col("n1") >= min_days))
              .withColumns({"m1": F.col("s1") / F.col("n1"), "m2": (F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))})
              .withColumn("gain", F.expr("n1 * (n - n1) / n * (m1 - m2) * (m1 - m2)")))
    best = F.struct("day", "mean", "m1", "m2", "gain", "squares")
    return (splits.withColumn("_most", F.max("gain").over(meter)).filter("gain >= _most * (1 - 1e-9)")
            .groupBy("meter_id").agg(F.min(best).alias("b"))
            .select("meter_id", F.col("b.day").alias("shift_date"), F.expr("b.mean + b.m1 AS mean_before"),
                    F.expr("b.mean + b.m2 AS mean_after"), F.expr("try_divide(b.gain, b.squares) AS explained")))

"""Approximate aggregates with stated error bounds. All are mergeable
aggregates, combined on the map side before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.curate import VALID


def approx_active_meters(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct meters per (day, region)."""
    return (fact.groupBy("date_key", "region")
                .agg(F.approx_count_distinct("meter_id", rsd=rsd).cast("double").alias("estimated_meters")))


def approx_reading_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of finite kWh per region; rank error at most
    n / accuracy, plus the exact count n."""
    finite = ~F.isnan("energy_kwh") & (F.abs("energy_kwh") != F.lit(float("inf")))
    q = F.percentile_approx("energy_kwh", [0.5, 0.9, 0.99], accuracy)
    return (silver.filter(finite).groupBy("region")
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                  .select("region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99")))


def heavy_hitter_meters(classified: DataFrame, share: float = 0.01) -> DataFrame:
    """Meters sending at least ``share`` of all VALID rows.

    Counts per meter are combined on the map side, so the shuffle carries one
    row per meter and task; the total is a scalar subquery in the same plan.
    The counts reported are exact, which is within any stated error bound.
    """
    valid = classified.filter(F.col("dq_status") == VALID)
    total = valid.agg(F.count(F.lit(1))).scalar()
    return (valid.groupBy("meter_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
                 .filter(F.col("estimated_rows") >= total * F.lit(share)))


def active_meter_summaries(fact: DataFrame, lg_size: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the active meters per day and region, to be stored and united later.

    With 2 ** 14 registers the standard error of a united estimate is 0.8%. Ids
    are hashed first, since sketches skip empty text, which is a valid id here.
    """
    return fact.groupBy("date_key", "region").agg(F.hll_sketch_agg(F.xxhash64("meter_id"), lg_size).alias("meters"))


def active_meters_by_span(summaries: DataFrame, dates: DataFrame, span_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Estimated distinct meters per region over the ``span_days`` days up to each day of ``dates``.

    Only the summaries are read: each joins the spans that hold its day, and the
    sketches of a span are united on the map side first.
    """
    spans = F.explode(F.array(*[F.lit(n).cast("int") for n in span_days])).alias("span_days")
    members = summaries.select("*", spans).select("*", F.explode(F.expr(
        "sequence(date_key, date_add(date_key, span_days - 1))")).alias("end_date"))
    return (members.join(dates.select(F.col("date_key").alias("end_date")), "end_date", "left_semi")
            .groupBy("span_days", "end_date", "region")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("meters")).cast("double").alias("estimated_meters")))

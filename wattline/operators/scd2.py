"""Type 2 history for the meter dimension.

Validity intervals are [effective_from, effective_to); an open version ends on
9999-12-31. Detection and application are set-based: per-meter ordering uses
windows over the (small) change rows of a meter, never over readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.keys import version_key
from wattline.functions.parsing import trim_spaces
from wattline.operators.dimensions import OPEN_END, current_version_per_meter
from wattline.schemas import DIM_METER_COLUMNS

DEFAULT_CHANGE_DATE = dt.date(2025, 4, 1)


def normalise_feed(feed: DataFrame) -> DataFrame:
    """Resent messages (same change_id) count once; region is trimmed of outer
    spaces and lower-cased."""
    pick = F.max(F.struct("received_at", "meter_id", "region", "as_of", "source_system"))
    return (feed.groupBy("change_id").agg(pick.alias("_c"))
                .select("change_id", "_c.meter_id", F.lower(trim_spaces("_c.region")).alias("region"),
                        "_c.as_of", "_c.source_system", "_c.received_at"))


def latest_change_per_meter(feed: DataFrame) -> DataFrame:
    """Per meter, the change with the greatest (as_of, received_at, change_id)."""
    pick = F.max(F.struct("as_of", "received_at", "change_id", "region"))
    return (normalise_feed(feed).groupBy("meter_id").agg(pick.alias("_c"))
                .select("meter_id", F.col("_c.region").alias("region"), F.col("_c.as_of").alias("as_of")))


def scd2_changes(versions: DataFrame, feed: DataFrame) -> DataFrame:
    """(meter_id, region) of feed meters that are new or whose region differs
    from the current version, NULL compared as a value."""
    incoming = latest_change_per_meter(feed)
    current = current_version_per_meter(versions).select("meter_id", F.col("region").alias("_cur"),
                                                          F.lit(True).alias("_has"))
    j = incoming.join(current, "meter_id", "left")
    return j.filter(F.col("_has").isNull() | ~F.col("region").eqNullSafe(F.col("_cur"))).select("meter_id", "region")


def scd2_expire(versions: DataFrame, changes: DataFrame, change_date: dt.date | str = DEFAULT_CHANGE_DATE) -> DataFrame:
    """Close every open row of each changed meter at ``change_date``.

    A change date before the start of a changed meter's current version fails
    the query when it runs, whichever columns it uses: the check is a filter.
    """
    d = F.lit(change_date).cast("date")
    changed = changes.select("meter_id").distinct().withColumn("_changed", F.lit(True))
    start = current_version_per_meter(versions).select("meter_id", F.col("effective_from").alias("_start"))
    j = versions.join(changed, "meter_id", "left").join(start, "meter_id", "left")
    hit = F.coalesce(F.col("_changed"), F.lit(False)) & F.col("is_current")
    guard = F.when(hit & (d < F.col("_start")),
                   F.raise_error(F.concat(F.lit("change date before current version start of meter "),
                                          F.col("meter_id"))))
    return j.filter(guard.isNull()).select(
        "meter_id", "region", "meter_key", "effective_from",
        F.when(hit, d).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )


def scd2_apply(versions: DataFrame, changes: DataFrame, change_date: dt.date | str = DEFAULT_CHANGE_DATE) -> DataFrame:
    """Expire changed meters and add each change as the open version from ``change_date``."""
    d = F.lit(change_date).cast("date")
    new_rows = changes.select(
        "meter_id", "region", version_key(F.col("meter_id"), d).alias("meter_key"),
        d.alias("effective_from"), F.lit(OPEN_END).alias("effective_to"), F.lit(True).alias("is_current"))
    return scd2_expire(versions, changes, change_date).unionByName(new_rows).select(*DIM_METER_COLUMNS)


def versions_by_day(region_days: DataFrame) -> DataFrame:
    """Add to each meter's reading days the start of the version valid then.

    A version starts on a meter's first reading day and on every later one
    whose region differs from the reading day before.
    """
    by_day = Window.partitionBy("meter_id").orderBy("date_key")
    starts = F.coalesce(F.lag("region").over(by_day) != F.col("region"), F.lit(True))
    return (region_days.withColumn("_start", F.when(starts, F.col("date_key")))
                       .withColumn("effective_from", F.last("_start", ignorenulls=True).over(
                           by_day.rowsBetween(Window.unboundedPreceding, 0)))
                       .drop("_start"))


def history_from_days(days: DataFrame) -> DataFrame:
    """The type 2 dimension that ``versions_by_day`` implies: each version lasts until the meter's next one."""
    nxt = F.lead("effective_from").over(Window.partitionBy("meter_id").orderBy("effective_from"))
    return (days.filter(F.col("date_key") == F.col("effective_from"))
                .withColumns({"meter_key": version_key("meter_id", "effective_from"),
                              "effective_to": F.coalesce(nxt, F.lit(OPEN_END)), "is_current": nxt.isNull()})
                .select(*DIM_METER_COLUMNS))


def apply_feed(versions: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply an attribute feed in effective-date order, keeping full history.

    Returns (dimension, refused). Per meter and day only the change with the
    greatest (received_at, change_id) counts. A change before the start of the
    meter's current version is refused. Because days apply in ascending order,
    the region a change meets is the region of the meter's previous accepted
    change (or the current version's), so a ``lag`` over the meter's changes
    decides which changes are no-ops; the remaining ones become versions whose
    end is the next effective change's day. A change on the current version's
    start day rewrites its region in place. Rerunning the same feed changes
    nothing.
    """
    per_day = (normalise_feed(feed)
               .groupBy("meter_id", "as_of")
               .agg(F.max(F.struct("received_at", "change_id", "region", "source_system")).alias("_c"))
               .select("meter_id", "as_of", F.col("_c.region").alias("region"),
                       F.col("_c.change_id").alias("change_id"), F.col("_c.received_at").alias("received_at"),
                       F.col("_c.source_system").alias("source_system")))
    current = current_version_per_meter(versions).select(
        "meter_id", F.col("region").alias("cur_region"), F.col("effective_from").alias("cur_start"),
        F.col("meter_key").alias("cur_key"))
    c = per_day.join(current, "meter_id", "left")
    refused = c.filter(F.col("cur_start").isNotNull() & (F.col("as_of") < F.col("cur_start"))).select(
        "change_id", "meter_id", "region", "as_of", "source_system", "received_at",
        F.col("cur_start").alias("current_version_start"))
    accepted = c.filter(F.col("cur_start").isNull() | (F.col("as_of") >= F.col("cur_start")))
    by_day = Window.partitionBy("meter_id").orderBy("as_of")
    first = F.lag("as_of").over(by_day).isNull()
    region_before = F.when(first, F.col("cur_region")).otherwise(F.lag("region").over(by_day))
    has_current = F.col("cur_start").isNotNull()
    # A meter without a current version takes its first change whatever the
    # region; otherwise a change counts only if it alters the region it meets.
    is_effective = (first & ~has_current) | ~F.col("region").eqNullSafe(region_before)
    effective = accepted.withColumn("_effective", is_effective).filter("_effective")
    seq = Window.partitionBy("meter_id").orderBy("as_of")
    effective = (effective.withColumn("_next", F.lead("as_of").over(seq))
                          .withColumn("_rank", F.row_number().over(seq))
                          .withColumn("_in_place", (F.col("_rank") == 1) & has_current
                                      & (F.col("as_of") == F.col("cur_start"))))
    # The first effective change that opens a new version closes every open row.
    close = (effective.filter(~F.col("_in_place"))
                      .groupBy("meter_id").agg(F.min("as_of").alias("_close_on")))
    in_place = effective.filter("_in_place").select(
        "meter_id", F.col("cur_key").alias("meter_key"), F.col("region").alias("_new_region"),
        F.lit(True).alias("_rewrite"))
    v = versions.join(close, "meter_id", "left").join(in_place, ["meter_id", "meter_key"], "left")
    is_rewritten = F.coalesce(F.col("_rewrite"), F.lit(False)) & F.col("is_current")
    closing = F.col("is_current") & F.col("_close_on").isNotNull()
    old = v.select(
        "meter_id",
        F.when(is_rewritten, F.col("_new_region")).otherwise(F.col("region")).alias("region"),
        "meter_key", "effective_from",
        F.when(closing, F.col("_close_on")).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    new = effective.filter(~F.col("_in_place")).select(
        "meter_id", "region", version_key("meter_id", "as_of").alias("meter_key"),
        F.col("as_of").alias("effective_from"),
        F.coalesce(F.col("_next"), F.lit(OPEN_END)).alias("effective_to"),
        F.col("_next").isNull().alias("is_current"))
    return old.unionByName(new).select(*DIM_METER_COLUMNS), refused

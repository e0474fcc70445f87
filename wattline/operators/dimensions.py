"""Star-schema building blocks: time attributes, the meter and date
dimensions, the reading fact, and version lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.keys import meter_key, version_key
from wattline.functions.timeparts import utc_date, utc_hour
from wattline.schemas import DIM_DATE_COLUMNS, DIM_METER_COLUMNS, FACT_COLUMNS

OPEN_END = dt.date(9999, 12, 31)
DEFAULT_FIRST_VERSION_START = dt.date(2026, 1, 1)


def with_time_attributes(df: DataFrame, ts: str = "reading_timestamp") -> DataFrame:
    """Add date_key, reading_hour, reading_year and reading_month, all in UTC."""
    return (df.withColumn("date_key", utc_date(ts))
              .withColumns({
                  "reading_hour": utc_hour(ts),
                  "reading_year": F.year("date_key"),
                  "reading_month": F.month("date_key"),
              }))


def time_attributes(silver: DataFrame) -> DataFrame:
    return with_time_attributes(silver.select("meter_id", "reading_timestamp")).select(
        "meter_id", "reading_timestamp", "date_key", "reading_hour", "reading_year", "reading_month")


def dim_meter(silver: DataFrame, start: dt.date | str = DEFAULT_FIRST_VERSION_START) -> DataFrame:
    """One open version per meter: the region of its latest reading (ties to the
    greatest region), keyed by XXH64(meter_id).

    A grouped ``max`` over (time, region) aggregates partially on the map side,
    so a meter holding a third of all rows still shuffles one row per task.
    """
    latest = F.max(F.struct("reading_timestamp", "region"))
    return (silver.groupBy("meter_id").agg(latest.alias("_latest"))
                  .select("meter_id", F.col("_latest.region").alias("region"))
                  .withColumns({
                      "meter_key": meter_key("meter_id"),
                      "effective_from": F.lit(start).cast("date"),
                      "effective_to": F.lit(OPEN_END),
                      "is_current": F.lit(True),
                  })
                  .select(*DIM_METER_COLUMNS))


def date_bounds(silver: DataFrame) -> DataFrame:
    """One row: first and last UTC reading date (both NULL without readings)."""
    d = utc_date("reading_timestamp")
    return silver.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Every day from min_date to max_date inclusive with its calendar parts.

    The calendar has one row per day, so its size is bounded by the span of
    time, never by the number of readings. NULL bounds give no rows.
    """
    return (bounds.select(F.explode(F.sequence("min_date", "max_date")).alias("date_key"))
                  .withColumns({
                      "year": F.year("date_key"),
                      "month": F.month("date_key"),
                      "day": F.dayofmonth("date_key"),
                      "day_of_week": F.dayofweek("date_key"),
                  })
                  .select(*DIM_DATE_COLUMNS))


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar dimension over the silver date range, gap days included; Sunday is 1."""
    return calendar(date_bounds(silver))


def current_versions(versions: DataFrame) -> DataFrame:
    """Every open row of a type 2 dimension, unchanged (duplicates kept)."""
    return versions.filter(F.col("is_current"))


def current_version_per_meter(versions: DataFrame) -> DataFrame:
    """One open version per meter: latest effective_from, then greatest meter_key."""
    best = F.max(F.struct("effective_from", "meter_key", "region", "effective_to", "is_current"))
    return (current_versions(versions).groupBy("meter_id").agg(best.alias("_v"))
                .select("meter_id", "_v.region", "_v.meter_key", "_v.effective_from", "_v.effective_to",
                        "_v.is_current"))


def fact_readings(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """The reading fact: every silver row with its meter's current key (NULL when the
    meter has none) and UTC time attributes. Region comes from the reading.

    Joining only one current version per meter keeps the fact at reading grain
    even when the dimension holds history. Spark picks the join strategy from
    sizes at run time; a broadcast of the dimension happens only while it stays
    under the session's broadcast threshold, otherwise a shuffle join with
    skew splitting takes over.
    """
    lookup = current_version_per_meter(dimension).select("meter_id", "meter_key")
    return with_time_attributes(silver.join(lookup, "meter_id", "left")).select(*FACT_COLUMNS)


def fact_with_own_dimension(silver: DataFrame) -> DataFrame:
    """The reading fact when the meter dimension is ``dim_meter`` of this same
    silver: that dimension holds exactly one current row for every silver
    meter, keyed by XXH64(meter_id), so the lookup is the key function itself.
    Same rows as ``fact_readings(silver, dim_meter(silver))`` without a second
    pass over silver or a join of the reading table."""
    return with_time_attributes(silver).withColumn("meter_key", meter_key("meter_id")).select(*FACT_COLUMNS)


def star_join(fact: DataFrame, dates: DataFrame, meters: DataFrame) -> DataFrame:
    """Each fact row with its date attributes and its meter's dimension region.

    Both lookups are reduced to one row per key first, so no fact row repeats.
    """
    date_attrs = dates.groupBy("date_key").agg(
        F.min("year").alias("year"), F.min("month").alias("month"), F.min("day").alias("day"),
        F.min("day_of_week").alias("day_of_week"))
    meter_attrs = meters.groupBy("meter_key").agg(F.max("region").alias("meter_region"))
    return (fact.join(date_attrs, "date_key", "left")
                .join(meter_attrs, "meter_key", "left")
                .select("meter_key", "date_key", "meter_id", "reading_timestamp", "region", "energy_kwh",
                        "year", "month", "day", "day_of_week", "meter_region"))


def version_on_day(keys: DataFrame, versions: DataFrame, day: str = "date_key") -> DataFrame:
    """For distinct (meter_id, day) pairs: the version valid that day,
    effective_from <= day < effective_to; if several, latest start, then
    greatest key. Works at meter-day grain, so the range join never sees the
    reading rows themselves."""
    v = versions.select("meter_id", "meter_key", F.col("region").alias("version_region"),
                        "effective_from", "effective_to")
    cond = ((keys["meter_id"] == v["meter_id"]) & (v["effective_from"] <= keys[day])
            & (keys[day] < v["effective_to"]))
    best = F.max(F.struct(v["effective_from"], v["meter_key"], v["version_region"]))
    return (keys.join(v, cond, "left")
                .groupBy(keys["meter_id"], keys[day])
                .agg(best.alias("_v"))
                .select("meter_id", day, F.col("_v.meter_key").alias("meter_key"),
                        F.col("_v.version_region").alias("version_region")))


def point_in_time_fact(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Each silver reading with the meter version valid on its UTC date."""
    readings = silver.select("meter_id", "reading_timestamp").withColumn("date_key", utc_date("reading_timestamp"))
    per_day = version_on_day(readings.select("meter_id", "date_key").distinct(), versions)
    return (readings.join(per_day, ["meter_id", "date_key"], "left")
                    .select("meter_id", "reading_timestamp", "date_key", "meter_key", "version_region"))


def region_by_reading_day(fact: DataFrame) -> DataFrame:
    """Per meter and UTC day with readings: the region of the day's latest reading."""
    return (fact.groupBy("meter_id", "date_key").agg(F.max(F.struct("reading_timestamp", "region")).alias("_l"))
                .select("meter_id", "date_key", F.col("_l.region").alias("region")))


def surrogate_keys(versions: DataFrame) -> DataFrame:
    """The version key recomputed for every stored dimension row, repeats kept."""
    return versions.select("meter_id", "effective_from", version_key("meter_id", "effective_from").alias("new_key"))

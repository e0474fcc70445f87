"""Surrogate keys, the meter and date dimensions, the reading fact and
version lookups."""

import datetime as dt

from wattline.operators import dimensions
from wattline.schemas import DIM_DATE_COLUMNS, SILVER_SCHEMA


def silver(spark, rows):
    """Silver rows (meter, reading time, region, kWh) with fixed lineage."""
    full = [(m, ts, r, k, "energy_meter_csv", "file.csv", dt.datetime(2026, 8, 2), "VALID", None)
            for m, ts, r, k in rows]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_meter_keys_match_published_values(spark):
    df = spark.createDataFrame([("MTR001",), ("MTR002",), ("MTR003",), (None,)], "meter_id string")
    keys = [r.k for r in df.select(dimensions.meter_key("meter_id").alias("k")).collect()]
    assert keys == [-2521964852822497486, -8979470769957424447, -8966087409635216584, 42]


def test_version_key_chains_meter_id_and_date(spark):
    df = spark.createDataFrame([("MTR001", dt.date(2026, 1, 1))], "meter_id string, effective_from date")
    assert df.select(dimensions.version_key().alias("k")).first().k == 4476904696746440647


def test_dim_meter_one_current_row_with_latest_region(spark):
    s = silver(spark, [("MTR001", dt.datetime(2026, 8, 1, 0), "north", 1.0),
                       ("MTR001", dt.datetime(2026, 8, 1, 5), "south", 1.0),
                       ("MTR002", dt.datetime(2026, 8, 1, 1), "east", 1.0)])
    rows = {r.meter_id: r for r in dimensions.dim_meter(s).collect()}
    assert rows["MTR001"].region == "south" and rows["MTR002"].region == "east"
    assert rows["MTR001"].meter_key == -2521964852822497486
    assert all(r.is_current and r.effective_from == dt.date(2026, 1, 1) and r.effective_to == dt.date(9999, 12, 31)
               for r in rows.values())


def test_dim_date_covers_gap_days_and_sunday_is_one(spark):
    s = silver(spark, [("A", dt.datetime(2024, 2, 27, 10), "north", 1.0), ("A", dt.datetime(2024, 3, 1, 3), "north", 1.0)])
    days = dimensions.dim_date(s).orderBy("date_key").collect()
    assert [d.date_key for d in days] == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                                         dt.date(2024, 3, 1)]
    one = dimensions.dim_date(silver(spark, [("A", dt.datetime(2026, 8, 2), "n", 1.0)])).first()
    assert one.day_of_week == 1


def test_dim_date_of_no_readings_is_empty_with_five_columns(spark):
    d = dimensions.dim_date(silver(spark, []))
    assert d.columns == DIM_DATE_COLUMNS and d.count() == 0


def test_fact_keeps_unknown_meters_and_one_row_per_reading(spark):
    s = silver(spark, [("MTR001", dt.datetime(2026, 8, 1, 1), "north", 12.4),
                       ("MTR009", dt.datetime(2026, 8, 1, 2), "west", 2.0)])
    versions = spark.createDataFrame(
        [("MTR001", "north", 1, dt.date(2026, 1, 1), dt.date(2026, 5, 1), False),
         ("MTR001", "south", 2, dt.date(2026, 5, 1), dt.date(9999, 12, 31), True)],
        "meter_id string, region string, meter_key bigint, effective_from date, effective_to date, is_current boolean")
    fact = {r.meter_id: r for r in dimensions.fact_readings(s, versions).collect()}
    assert len(fact) == 2
    assert fact["MTR001"].meter_key == 2 and fact["MTR001"].region == "north"
    assert fact["MTR009"].meter_key is None
    assert (fact["MTR001"].date_key, fact["MTR001"].reading_hour) == (dt.date(2026, 8, 1), 1)


def test_time_attributes_ignore_the_session_time_zone(spark):
    s = silver(spark, [("A", dt.datetime(2025, 3, 31, 23, 30, 0, 999000), "n", 1.0)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = dimensions.time_attributes(s).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.date_key, r.reading_hour, r.reading_year, r.reading_month) == (dt.date(2025, 3, 31), 23, 2025, 3)


def test_point_in_time_picks_version_valid_on_the_day(spark):
    s = silver(spark, [("M", dt.datetime(2025, 1, 10), "n", 1.0), ("M", dt.datetime(2025, 2, 10), "n", 1.0),
                       ("X", dt.datetime(2025, 2, 10), "n", 1.0)])
    versions = spark.createDataFrame(
        [("M", "north", 1, dt.date(2024, 1, 1), dt.date(2025, 2, 1), False),
         ("M", "south", 2, dt.date(2025, 2, 1), dt.date(9999, 12, 31), True),
         ("M", "east", 3, dt.date(2025, 1, 15), dt.date(9999, 12, 31), True)],
        "meter_id string, region string, meter_key bigint, effective_from date, effective_to date, is_current boolean")
    out = {(r.meter_id, r.date_key): (r.meter_key, r.version_region)
           for r in dimensions.point_in_time_fact(s, versions).collect()}
    assert out[("M", dt.date(2025, 1, 10))] == (1, "north")
    assert out[("M", dt.date(2025, 2, 10))] == (2, "south")
    assert out[("X", dt.date(2025, 2, 10))] == (None, None)


def test_star_join_repeats_no_fact_row(spark):
    s = silver(spark, [("MTR001", dt.datetime(2026, 8, 1, 1), "north", 1.0)])
    meters = dimensions.dim_meter(s)
    fact = dimensions.fact_readings(s, meters)
    star = dimensions.star_join(fact, dimensions.dim_date(s), meters.unionByName(meters)).collect()
    assert len(star) == 1 and star[0].meter_region == "north" and star[0].day_of_week == 7

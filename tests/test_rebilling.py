"""Charges and credits that follow from corrected readings."""

import datetime as dt

import pytest
from wattline.operators import billing


def test_amounts_follow_the_changed_reading_only(spark):
    day, noon = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 12)
    rebilled = spark.createDataFrame([(1, 7, "M", "T", day, 2)],
                                     "statement_id long, account_id long, meter_id string, tariff_code string, date_key date, "
                                     "changed_readings long")
    tariffs = spark.createDataFrame([("T", "north", day, None, 2.0, 0.0)],
                                    "tariff_code string, region string, valid_from date, valid_to date, price_per_kwh double, "
                                    "standing_charge_per_day double")
    changes = spark.createDataFrame([("M", noon, day, "north", 5.0, "north", 3.0, True),
                                     ("M", noon.replace(hour=13), day, "north", 1.0, None, None, False),
                                     ("M", noon.replace(hour=14), day, "nowhere", 1.0, "north", 4.0, True)],
                                    "meter_id string, reading_timestamp timestamp, reading_date date, region string, "
                                    "energy_kwh double, old_region string, old_energy_kwh double, replaces boolean")
    before = [("M", noon, "north", 3.0), ("M", noon.replace(hour=14), "north", 4.0), ("M", noon.replace(hour=15), "north", 10.0)]
    after = [("M", noon, "north", 5.0), ("M", noon.replace(hour=13), "north", 1.0), ("M", noon.replace(hour=14), "nowhere", 1.0),
             ("M", noon.replace(hour=15), "north", 10.0)]
    for rows in before, after:  # the same whether silver holds the changes yet or not
        silver = spark.createDataFrame(rows, "meter_id string, reading_timestamp timestamp, region string, energy_kwh double")
        assert [tuple(r) for r in billing.bill_adjustments(rebilled, silver, changes, tariffs).collect()] == [
            (1, 7, 2, 34.0, 32.0, -2.0)]

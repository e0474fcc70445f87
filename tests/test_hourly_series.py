"""The hourly series per meter: exact values across midnight and long gaps, and how rows move."""

import datetime as dt
import random

import pytest

from frames import compare, spark_result
from wattline.operators.timeseries import hourly_series

START = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)


def readings(spark):
    """Made-up readings at irregular times over several days."""
    rng = random.Random(5)
    rows = {(m, START + dt.timedelta(minutes=rng.choice([rng.randint(0, 9000), 60 * rng.randint(0, 150)]))): rng.random()
            for m in ("M1", "M2") for _ in range(40)}
    return rows, spark.createDataFrame([(m, t, v) for (m, t), v in rows.items()],
                                       "meter_id string, reading_timestamp timestamp, energy_kwh double")


@pytest.mark.parametrize("longest_gap_hours", [24, 60])
def test_hours_equal_a_plain_walk_over_each_meter(spark, longest_gap_hours):
    rows, silver = readings(spark)
    want, previous = {}, {}
    for (meter, end), kwh in sorted(rows.items()):
        start = previous.get(meter)
        if start is None or end - start > longest_gap_hours * HOUR:
            start = end - HOUR
        previous[meter], hour = end, start.replace(minute=0)
        while hour < end:
            part = min(end, hour + HOUR) - max(start, hour)
            total = want.setdefault((meter, hour), [0.0, 0.0])
            total[0] += kwh * (part / (end - start))
            total[1] += part.total_seconds() / 60
            hour += HOUR
    got = spark_result(hourly_series(silver, longest_gap_hours))
    assert compare(got, (got[0], [(*key, *total) for key, total in want.items()])) == []


def test_single_hours_are_summed_where_they_are_made(spark):
    plan = hourly_series(readings(spark)[1])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode(")]

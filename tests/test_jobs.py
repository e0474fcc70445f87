"""Stored layers: checked appends, safe overwrites, the quarantine sink,
incremental upserts by date partition, replay laws and the audited run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wattline.schemas import RAW_SCHEMA
from wattline.session import LARGEST_SPLIT
from wattline.sources import tables


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def r(meter, ts, kwh, ingested, region="north", file="f.csv"):
    return (meter, ts, region, kwh, "energy_meter_csv", file, ingested)


def test_append_checked_refuses_drift_and_keeps_table(spark, tmp_path):
    path = str(tmp_path / "bronze")
    batch = raw(spark, [r("M1", "2025-01-01 00:00:00", "1.0", dt.datetime(2025, 1, 2))])
    tables.append_checked(batch, path, schema=RAW_SCHEMA)
    tables.append_checked(batch, path)
    for drifted in (batch.withColumn("x", F.lit(1)), batch.drop("region"),
                    batch.withColumn("energy_kwh", F.col("energy_kwh").try_cast("double")),
                    batch.select(*reversed(batch.columns))):
        with pytest.raises(tables.SchemaMismatchError):
            tables.append_checked(drifted, path)
    assert tables.table_scan(spark, path, RAW_SCHEMA).count() == 2


def test_overwrite_from_the_table_itself_keeps_new_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.overwrite_table(spark.range(5), path)
    tables.overwrite_table(spark.read.parquet(path).withColumn("id", F.col("id") + 10), path)
    assert sorted(x.id for x in spark.read.parquet(path).collect()) == [10, 11, 12, 13, 14]


@pytest.mark.parametrize("spelling", ["{}", "file:{}", "{}/", "//{}", "relative"])
def test_overwrite_notices_its_own_table_however_the_path_is_written(spark, tmp_path, spelling):
    import os
    path = str(tmp_path / "my table")
    tables.overwrite_table(spark.range(5), path)
    written = os.path.relpath(path) if spelling == "relative" else spelling.format(path)
    tables.overwrite_table(spark.read.parquet(path).withColumn("id", F.col("id") + 10), written)
    assert sorted(x.id for x in spark.read.parquet(path).collect()) == [10, 11, 12, 13, 14]


def files_of(path):
    return {str(f) for f in path.rglob("*.parquet")}

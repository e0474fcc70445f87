"""Layers derived lazily from a folder of input tables.

``Layers(spark, root)`` reads ``<root>/<table>.parquet`` and exposes each
layer of the pipeline as a DataFrame: bronze is the raw reading table as
landed, then classified rows, silver, quarantine, the dimensions, the fact and
the daily KPIs. Nothing is computed until a caller acts on a result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import billing, curate, dimensions, measures
from wattline.session import configure, new_work_dir
from wattline.sources.tables import read_input


class Layers:
    """``stored=True`` writes silver once (Parquet, below the shared checkpoint
    root) and reads it back, for reports that use silver in several branches:
    each branch then scans the stored rows with column pruning instead of
    repeating the parse and the deduplication shuffle over the raw input."""

    def __init__(self, spark: SparkSession, root: str,
                 first_version_start: dt.date = dimensions.DEFAULT_FIRST_VERSION_START, stored: bool = False):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.first_version_start = first_version_start
        self.stored = stored

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.table("meter_readings")

    @cached_property
    def classified(self) -> DataFrame:
        return curate.classify_rows(curate.standardize(self.bronze))

    @cached_property
    def silver(self) -> DataFrame:
        silver = curate.keep_latest(self.classified)
        if not self.stored:
            return silver
        return self.written(silver, "silver")

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` stored below the shared checkpoint root and read back, for reports that use it in several branches."""
        path = new_work_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def valid(self) -> DataFrame:
        """All VALID rows, replaced ones too. They hold exactly silver's keys, so
        reports that use only meters and times skip the deduplication."""
        return curate.valid_rows(self.classified)

    @cached_property
    def meter_days(self) -> DataFrame:
        """Readings summed per meter, UTC day and region, written once: account and tariff lookups start from it."""
        return self.written(billing.meter_day_region_kwh(self.silver), "meter_days")

    @cached_property
    def quarantine(self) -> DataFrame:
        return curate.rejected_rows(self.classified)

    @cached_property
    def dim_meter(self) -> DataFrame:
        return dimensions.dim_meter(self.silver, self.first_version_start)

    @cached_property
    def date_bounds(self) -> DataFrame:
        """First and last reading date of silver. Silver holds exactly the keys
        of the VALID rows, so the bounds are taken from those rows directly,
        before the deduplication shuffle."""
        return dimensions.date_bounds(self.silver if self.stored else self.valid)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.calendar(self.date_bounds)

    @cached_property
    def fact(self) -> DataFrame:
        return dimensions.fact_with_own_dimension(self.silver)

    @cached_property
    def kpis(self) -> DataFrame:
        return measures.daily_kpis(self.fact)

    @cached_property
    def updates_classified(self) -> DataFrame:
        return curate.classify_rows(curate.standardize(self.table("reading_updates")))

    @cached_property
    def updates_source(self) -> DataFrame:
        """The correction batch reduced to one VALID row per key (latest first,
        NULL ingestion times last)."""
        return curate.keep_latest(self.updates_classified)

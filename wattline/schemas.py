"""Layer schemas, in column order. Readers use them so that a stored layer
always comes back with its declared types and order."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The four columns of a landed meter export file.
SOURCE_SCHEMA = _schema(
    ("meter_id", StringType()), ("reading_timestamp", TimestampType()),
    ("region", StringType()), ("energy_kwh", DoubleType()),
)
# The same four columns kept as text, as a file holds them before parsing.
SOURCE_TEXT_SCHEMA = _schema(
    ("meter_id", StringType()), ("reading_timestamp", StringType()),
    ("region", StringType()), ("energy_kwh", StringType()),
)
LINEAGE_FIELDS = (("source_system", StringType()), ("source_file", StringType()), ("ingested_at", TimestampType()))

BRONZE_SCHEMA = _schema(*[(f.name, f.dataType) for f in SOURCE_SCHEMA.fields], *LINEAGE_FIELDS)
# Raw rows as the ingestion writes them when times and kWh stay text.
RAW_SCHEMA = _schema(*[(f.name, f.dataType) for f in SOURCE_TEXT_SCHEMA.fields], *LINEAGE_FIELDS)
SILVER_SCHEMA = _schema(*[(f.name, f.dataType) for f in BRONZE_SCHEMA.fields],
                        ("dq_status", StringType()), ("dq_reason", StringType()))

DIM_METER_SCHEMA = _schema(
    ("meter_id", StringType()), ("region", StringType()), ("meter_key", LongType()),
    ("effective_from", DateType()), ("effective_to", DateType()), ("is_current", BooleanType()),
)
DIM_DATE_SCHEMA = _schema(
    ("date_key", DateType()), ("year", IntegerType()), ("month", IntegerType()),
    ("day", IntegerType()), ("day_of_week", IntegerType()),
)
FACT_SCHEMA = _schema(
    ("meter_key", LongType()), ("date_key", DateType()), ("meter_id", StringType()),
    ("reading_timestamp", TimestampType()), ("reading_hour", IntegerType()),
    ("reading_year", IntegerType()), ("reading_month", IntegerType()), ("region", StringType()),
    ("energy_kwh", DoubleType()), ("source_system", StringType()), ("source_file", StringType()),
    ("ingested_at", TimestampType()),
)
KPI_SCHEMA = _schema(
    ("date_key", DateType()), ("region", StringType()), ("total_energy_kwh", DoubleType()),
    ("avg_meter_reading_kwh", DoubleType()), ("active_meter_count", LongType()),
    ("reading_count", LongType()), ("kwh_per_active_meter", DoubleType()),
)
# Readings summed per day, region and meter; see ``wattline.operators.totals``.
TOTALS_SCHEMA = _schema(
    ("date_key", DateType()), ("region", StringType()), ("meter_id", StringType()), ("odd_kwh", DoubleType()),
    ("readings", LongType()), ("kwh", DecimalType(38, 16)),
)
AUDIT_SCHEMA = _schema(
    ("pipeline_name", StringType()), ("run_id", StringType()), ("environment", StringType()),
    ("layer", StringType()), ("status", StringType()), ("input_rows", LongType()),
    ("output_rows", LongType()), ("rejected_rows", LongType()), ("started_at", StringType()),
    ("completed_at", StringType()), ("error_message", StringType()),
)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
DIM_METER_COLUMNS = [f.name for f in DIM_METER_SCHEMA.fields]
DIM_DATE_COLUMNS = [f.name for f in DIM_DATE_SCHEMA.fields]
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
KPI_COLUMNS = [f.name for f in KPI_SCHEMA.fields]
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

# Business key of a reading.
READING_KEYS = ["meter_id", "reading_timestamp"]

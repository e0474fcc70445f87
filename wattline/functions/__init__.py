"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from wattline.functions.parsing import parse_kwh, parse_reading_time, trim_spaces
from wattline.functions.timeparts import utc_date, utc_hour, utc_hour_start
from wattline.functions.keys import meter_key, version_key

__all__ = [
    "parse_kwh", "parse_reading_time", "trim_spaces",
    "utc_date", "utc_hour", "utc_hour_start",
    "meter_key", "version_key",
]

"""Text parsing for raw readings.

Landed exports carry times and kWh as text. A value that does not have the
accepted shape becomes NULL rather than failing the job (ANSI mode stays on for
everything else), so the quality rules can quarantine it with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading time text: yyyy-MM-dd HH:mm:ss, 'T' allowed in place of the
# space, optional fraction of a second. Anything else (day-first, empty, words)
# is not a reading time.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Accepted kWh text after removing surrounding spaces: an optionally signed
# decimal number (exponent allowed), NaN or Infinity. Thousands separators
# and placeholders such as n/a are rejected.
KWH_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and inner spaces stay."""
    return F.trim(_col(c))


def parse_reading_time(c: str | Column) -> Column:
    """Text to a timestamp read as UTC, independent of the session time zone.

    Out-of-range fields (month 13, hour 25) give NULL through ``try_cast``.
    """
    text = _col(c)
    as_utc = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(READING_TIME_PATTERN), as_utc)


def parse_kwh(c: str | Column) -> Column:
    """Text to a double: signed decimals, NaN and +/-Infinity; other text is NULL."""
    text = trim_spaces(c)
    return F.when(text.rlike(KWH_PATTERN), text.try_cast("double"))

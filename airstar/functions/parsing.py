"""Strict text-to-value parsers as Column expressions (all JVM-side).

Each parser first checks the text against a pattern, so values such as
'', 'unavailable', 'nan', 'inf' or '1d' never become numbers, and then uses a
``try_`` conversion so an overflow or an impossible date gives NULL instead of
failing the task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ also matches before a final line end.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date, 'T' or one blank, time, then an optional 'Z' or +HH:MM / -HH:MM offset of less than 19 hours.
TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                     r"(?:Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])?\z")
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_int(text: Column) -> Column:
    """Optional sign and digits to int; anything else (or overflow) is NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Decimal number with optional sign, fraction and exponent, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _date_or_null(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text (already pattern-checked) as a DATE, NULL if not a real day."""
    return text.try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd[T ]HH:mm:ss[Z|±HH:MM]`` to a UTC instant.

    The offset, when present, is applied; text without one is read as UTC
    whatever the session zone is.  Impossible values (hour 24, Feb 30, an
    offset above 18 hours) are NULL.  The instant is computed arithmetically (days since the epoch,
    seconds of the day, offset), so no time zone is resolved per row.
    """
    def number(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("int")

    seconds = (F.unix_date(_date_or_null(F.substring(text, 1, 10))).cast("long") * 86400
               + number(12) * 3600 + number(15) * 60 + number(18))
    offset = F.when(F.length(text) > 20, (number(21) * 60 + number(24)) * F.when(F.substring(text, 20, 1) == "-", -60).otherwise(60))
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.timestamp_seconds(seconds - F.coalesce(offset, F.lit(0))))


def strict_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar day as a DATE, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), _date_or_null(text))

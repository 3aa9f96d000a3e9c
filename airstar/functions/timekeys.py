"""Hour keys and calendar fields, computed from instants without the session zone.

``time_id`` is the number of whole hours since 2015-01-01 00:00 UTC, floored,
so 2023-04-08 00:00 is 72456 and 2014-12-31 23:30 is -1.  Facts are stored
partitioned by ``day_id = floor(time_id / 24)``, the UTC day number since the
same epoch, which lets range queries prune whole partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstar.schemas import TIME_EPOCH_SECONDS

_EPOCH = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def time_id(ts: Column) -> Column:
    """Floored whole hours from the epoch to the instant ``ts``."""
    return F.floor((F.unix_seconds(ts) - F.lit(TIME_EPOCH_SECONDS)) / 3600).cast("int")


def hour_start(tid: Column) -> Column:
    """The instant at which hour ``tid`` starts."""
    return F.timestamp_seconds(F.lit(TIME_EPOCH_SECONDS) + tid.cast("long") * 3600)


def day_id(tid: Column) -> Column:
    """Day partition of an hour key (UTC days since the epoch)."""
    return F.floor(tid / 24).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of day (0 to 23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def calendar_fields(ts: Column) -> dict[str, Column]:
    """year, month (1-12), day_of_week (Monday 0 .. Sunday 6) and isweekend, in UTC."""
    d = utc_date(ts)
    dow = F.weekday(d)
    return {
        "year": F.year(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "day_of_week": dow.cast("smallint"),
        "isweekend": dow.isin(5, 6),
    }


def hour_key_of(moment: dt.datetime) -> int:
    """Python-side time_id of an aware or naive-UTC datetime (for pruning bounds)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int((moment - _EPOCH).total_seconds() // 3600)


def as_utc(moment: dt.datetime | str) -> dt.datetime:
    """Accept a datetime or ISO text; naive values are taken as UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def hour_range_filter(tid: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Hour keys whose hour start lies in [start, end), as a pruning predicate.

    An hour with start h is in range iff start <= h < end; with whole-hour keys
    that is ceil(start) <= tid < ceil(end).
    """
    lo = -(-int((start - _EPOCH).total_seconds()) // 3600)
    hi = -(-int((end - _EPOCH).total_seconds()) // 3600)
    return (tid >= lo) & (tid < hi)


def day_range_filter(did: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Day partitions that can hold hours of [start, end)."""
    lo = int((start - _EPOCH).total_seconds() // 86400)
    hi = int((end - _EPOCH).total_seconds() // 86400)
    return (did >= lo) & (did <= hi)


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants bounding a calendar year, half-open."""
    return (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc),
            dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc))


def wall_clock_as_utc(ts: Column) -> Column:
    """A zone-less timestamp (TIMESTAMP_NTZ) read as a UTC instant.

    Built from its fields, so the result does not depend on the session zone.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                            F.minute(ts), F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))

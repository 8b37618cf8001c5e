"""Parsing of observation times and history dates without any time zone.

Observation times are naive UTC.  They are parsed into ``timestamp_ntz`` from
their parts, so the session time zone can never move a value (a DST gap such
as ``2024-03-10T02:30:00`` in a US zone stays as written).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBS_TIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
_HISTORY_DATE = r"^(\d{4})(\d{2})(\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_obs_time(text: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` to ``timestamp_ntz``; NULL when not a real time."""
    t = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(t.rlike(_OBS_TIME), ts)


def parse_history_date(text: str | Column) -> Column:
    """``yyyyMMdd`` to midnight of that day as ``timestamp_ntz``; NULL when not a real date."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _HISTORY_DATE, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(_HISTORY_DATE), ts)


def day_index(ts: str | Column) -> Column:
    """Whole days since 1970-01-01 of a ``timestamp_ntz`` (zone free, monotone)."""
    return F.datediff(F.to_date(_col(ts)), F.lit("1970-01-01").cast("date"))


def hour_index(ts: str | Column) -> Column:
    """Whole hours since 1970-01-01T00 of a ``timestamp_ntz`` (zone free, monotone)."""
    return day_index(ts).cast("long") * 24 + F.hour(_col(ts))


def seconds_index(ts: str | Column) -> Column:
    """Seconds since 1970-01-01T00 of a ``timestamp_ntz`` (zone free, monotone)."""
    t = _col(ts)
    return hour_index(t) * 3600 + F.minute(t) * 60 + F.second(t)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or ISO text), independent of any time zone.

    Built from text: a Python ``datetime`` literal would be read as an instant
    in the Python process's zone and then shifted into the session's zone.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value).replace("T", " ")
    return F.lit(text).cast("timestamp_ntz")


def truncate_to_hour(ts: str | Column) -> Column:
    """The whole hour of a ``timestamp_ntz``, still ``timestamp_ntz`` and zone free.

    ``date_trunc`` works on zoned timestamps, so it would shift naive times
    through the session's zone (and lose or double an hour at DST changes).
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def format_obs_time(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss`` text, zone free."""
    text = _col(ts).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))


def hour_series(first: str | Column, last: str | Column) -> Column:
    """Array of every whole hour from ``first`` to ``last`` (both whole hours), zone free."""
    a, b = _col(first), _col(last)
    steps = F.sequence(F.lit(0).cast("long"), hour_index(b) - hour_index(a))
    return F.transform(steps, lambda k: a + F.make_dt_interval(hours=k.cast("int")))

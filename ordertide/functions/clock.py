"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``timestampdiff``, ``date_format`` and casts to ``timestamp`` all use the session
time zone and shift timestamps that fall into one of its daylight-saving gaps. These expressions
use intervals from the epoch instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.schemas import TIME

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def floor_datetime(dt: datetime, seconds: int) -> datetime:
    """Round ``dt`` down to a multiple of ``seconds`` since the epoch."""
    dt = as_utc(dt)
    return dt - (dt - EPOCH) % timedelta(seconds=seconds)


def ceil_datetime(dt: datetime, seconds: int) -> datetime:
    """Round ``dt`` up to a multiple of ``seconds`` since the epoch."""
    dt = as_utc(dt)
    return dt + (EPOCH - dt) % timedelta(seconds=seconds)


def time_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would treat a naive datetime as system local time."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def interval(seconds: int) -> Column:
    """Build a constant interval to add to or subtract from a timestamp."""
    return F.make_dt_interval(secs=F.lit(seconds))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the epoch, negative before 1970."""
    elapsed = _to_column(timestamp) - time_literal(EPOCH)
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return time_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` to ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def utc_now() -> Column:
    """Return the UTC start time of the current query or streaming micro-batch."""
    return to_utc_ntz(F.current_timestamp())


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period, even before 1970."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return _to_column(timestamp).cast("date")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return _to_column(day).cast(TIME)


def in_time_range(
    timestamp: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether ``timestamp`` is in ``[start, end)``. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= _to_column(timestamp) >= time_literal(start)
    if end is not None:
        condition &= _to_column(timestamp) < time_literal(end)
    return condition


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

"""Date and timestamp arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session and system
time zones.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, lit, trunc, unix_micros

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 1_440 * _MICROS_PER_MINUTE

_MAX_TIME_RANGES = 16


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return ``run_time`` in UTC, defaulting to the current time truncated to seconds."""
    return as_utc(run_time) if run_time else datetime.now(UTC).replace(microsecond=0)


def aligned_time_range(
    start: datetime, end: datetime, interval: timedelta
) -> list[datetime]:
    """Return the epoch-aligned multiples of ``interval`` from ``start`` to ``end`` inclusive."""
    first_index = -((EPOCH - as_utc(start)) // interval)
    last_index = (as_utc(end) - EPOCH) // interval
    return [EPOCH + index * interval for index in range(first_index, last_index + 1)]


def collect_times(df: DataFrame, time_col: str) -> list[datetime]:
    """Collect a small DataFrame's non-null timestamps, sorted and in UTC. Plain ``collect`` uses the system zone."""
    rows = df.select(unix_micros(time_col)).collect()
    return sorted(
        EPOCH + timedelta(microseconds=micros)
        for (micros,) in rows
        if micros is not None
    )


def _floor_div(micros: str, unit: int) -> str:
    return f"(({micros}) - pmod({micros}, {unit})) div {unit}"


def from_utc_ntz(time_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return expr(
        f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time_col}))"
    )


def to_utc_ntz(time_col: str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({time_col}), TIMESTAMP_NTZ '1970-01-01')"
    )


def epoch_day(time_col: str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return expr(f"int({_floor_div(f'unix_micros({time_col})', _MICROS_PER_DAY)})")


def build_day_range_filter(df: DataFrame, time_col: str) -> Column:
    """Build a Parquet pushdown predicate on ``time_col`` that covers every UTC day in ``df``.

    Only the distinct days are collected. The largest gaps between them are excluded, so a few
    late-arriving rows do not trigger a scan of all the history in between.
    """
    days = sorted(
        day
        for (day,) in df.select(epoch_day(time_col)).distinct().collect()
        if day is not None
    )
    if not days:
        return lit(False)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in zip(days, days[1:])
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    start_days = [days[0], *(next_day for _, next_day in largest_gaps)]
    end_days = [*(prev_day for prev_day, _ in largest_gaps), days[-1]]
    predicates = [
        f"{time_col} >= timestamp_seconds({start * 86_400}) AND {time_col} < timestamp_seconds({(end + 1) * 86_400})"
        for start, end in zip(start_days, end_days)
    ]
    return expr(" OR ".join(predicates))


def utc_day(time_col: str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_day(time_col))


def utc_midnight(time_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return expr(
        f"timestamp_micros({_floor_div(f'unix_micros({time_col})', _MICROS_PER_DAY)} * {_MICROS_PER_DAY})"
    )


def utc_month(time_col: str) -> Column:
    """Return the first day of the UTC calendar month."""
    return trunc(utc_day(time_col), "month")


def truncate_to_seconds(time_col: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return expr(
        f"timestamp_seconds({_floor_div(f'unix_micros({time_col})', _MICROS_PER_SECOND)})"
    )


def shift_time(time_col: str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return expr(
        f"timestamp_micros(unix_micros({time_col}) + {offset // timedelta(microseconds=1)})"
    )


def is_minute_aligned(time_col: str, minutes: int) -> Column:
    """Check whether the UTC minute of the hour is a multiple of ``minutes``. Seconds are ignored."""
    return expr(
        f"(pmod(unix_micros({time_col}), {60 * _MICROS_PER_MINUTE}) div {_MICROS_PER_MINUTE}) % {minutes:d} = 0"
    )


def lead_days(issued_col: str, target_col: str) -> Column:
    """Return the lead time in 24-hour periods, rounded down. A forecast issued just after its target yields -1."""
    return expr(
        f"int({_floor_div(f'unix_micros({target_col}) - unix_micros({issued_col})', _MICROS_PER_DAY)})"
    )

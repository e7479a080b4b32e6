"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert a TIMESTAMP_NTZ using the session time
zone, which shifts times that fall into a daylight-saving gap. These builders avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

SECOND_MICROS = 1_000_000
DAY_MICROS = 86_400 * SECOND_MICROS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def as_datetime(moment: date) -> datetime:
    """Convert to a naive datetime: midnight for a date, the same wall-clock time for a datetime."""
    return datetime.combine(
        moment, moment.time() if isinstance(moment, datetime) else time.min
    )


def cutoff_for(as_of: date, retention_days: int) -> date:
    """Return the earliest date to retain, ignoring the time component of ``as_of``."""
    return as_datetime(as_of).date() - timedelta(days=retention_days)


def timestamp(moment: date) -> str:
    """Build a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{as_datetime(moment).isoformat(sep=' ')}'"


def interval(duration: timedelta) -> str:
    """Build an interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds from ``start`` to ``end``."""
    return f"((({end}) - ({start})) DIV {_MICROSECOND})"


def epoch_micros(moment: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, moment)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + ({micros}) * {_MICROSECOND})"


def time_bucket(moment: str, width_micros: int) -> str:
    """Compute the index of the fixed-width bucket containing ``moment``, counted from the epoch."""
    micros = epoch_micros(moment)
    return f"(({micros} - pmod({micros}, {width_micros})) DIV {width_micros})"


def clock_seconds_between(start: str, end: str) -> str:
    """Compute the seconds between two timestamps after truncating each to the second."""
    return f"({time_bucket(end, SECOND_MICROS)} - {time_bucket(start, SECOND_MICROS)})"


def month_start(moment: str) -> str:
    """Truncate to the first day of the month."""
    return f"trunc(CAST({moment} AS DATE), 'MONTH')"


def week_start(moment: str) -> str:
    """Truncate to the Monday of the week."""
    return f"trunc(CAST({moment} AS DATE), 'WEEK')"


def month_label(moment: str) -> str:
    """Format the month as YYYY-MM."""
    return f"date_format(CAST({moment} AS DATE), 'yyyy-MM')"


def time_of_day(moment: str) -> str:
    """Format the time as HH:MM:SS, without fractional seconds."""
    fields = (
        f"lpad({field}({moment}), 2, '0')" for field in ("hour", "minute", "second")
    )
    return f"concat_ws(':', {', '.join(fields)})"

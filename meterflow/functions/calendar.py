"""Calendar expressions: local wall time, local days, quarter hours, tariffs.

Every instant is a ``timestamp`` (an absolute instant).  Local time is only
derived for calendar decisions, in an explicit IANA zone, so daylight saving
follows the zone rules and no wall time is ever stored.  The session time
zone is expected to be UTC (see ``meterflow.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schemas import T1, T2

QUARTER_SECONDS = 900


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(tz) -> Column:
    return F.lit(tz) if isinstance(tz, str) else _col(tz)


def reading_time(polled_at, fallback=None) -> Column:
    """Poll instant cut to whole seconds, or the fallback instant when null."""
    ts = _col(polled_at)
    if fallback is not None:
        ts = F.coalesce(ts, _col(fallback))
    return F.date_trunc("second", ts)


def local_time(ts, tz) -> Column:
    """Wall-clock time of instant ``ts`` in zone ``tz`` (timestamp_ntz).

    The instant is first rendered in the session zone and converted from it,
    so the result does not depend on the session zone.
    """
    return F.convert_timezone(F.current_timezone(), _zone(tz), _col(ts).cast("timestamp_ntz"))


def local_day(ts, tz="UTC") -> Column:
    """Calendar date of instant ``ts`` in zone ``tz`` (whatever the session zone)."""
    return F.to_date(local_time(ts, tz))


def day_start(day, tz="UTC") -> Column:
    """Instant of the local midnight that starts ``day`` in ``tz``."""
    ntz = _col(day).cast("timestamp_ntz")
    return F.convert_timezone(_zone(tz), F.current_timezone(), ntz).cast("timestamp")


def day_end(day, tz="UTC") -> Column:
    """Instant of the next local midnight after ``day`` starts in ``tz``."""
    return day_start(F.date_add(_col(day), 1), tz)


def day_key(day) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.date_format(_col(day), "yyyyMMdd")


def quarter_start(ts) -> Column:
    """Start of the UTC quarter hour [start, start + 15 min) holding ``ts``."""
    secs = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(secs / (QUARTER_SECONDS * 1_000_000)) * (QUARTER_SECONDS * 1_000_000))


def quarter_end_boundary(ts) -> Column:
    """The quarter-hour boundary b with ``ts`` in (b - 15 min, b]."""
    micros = F.unix_micros(_col(ts))
    step = QUARTER_SECONDS * 1_000_000
    return F.timestamp_micros(F.ceil(micros / step) * step)


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    step = 3600 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def month_start(ts) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def is_peak(ts, tz="UTC") -> Column:
    """True Monday to Friday from 07:00:00 to 22:59:59 local time.

    The peak tariff window of the import registers: weekdays from 07:00 up to
    23:00; nights, weekends (and, if the caller wishes, holidays) are off-peak.
    """
    lt = local_time(ts, tz)
    return (F.weekday(lt) < 5) & F.hour(lt).between(7, 22)


def calendar_tariff(ts, tz="UTC") -> Column:
    """Register in force by the calendar: the peak (t2) or off-peak (t1) register."""
    return F.when(is_peak(ts, tz), F.lit(T2)).otherwise(F.lit(T1))


def calendar_tariff_code(ts, tz="UTC") -> Column:
    """``t2`` on peak time, else ``t1``."""
    return F.when(is_peak(ts, tz), F.lit("t2")).otherwise(F.lit("t1"))

"""Time arithmetic on epoch microseconds, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repopulse.config import BATCH_ORIGIN, BATCH_SECONDS

_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def origin_micros(origin: str = BATCH_ORIGIN) -> int:
    """Epoch microseconds of a UTC time written ``yyyy-MM-dd HH:mm:ss``."""
    from datetime import datetime, timezone

    moment = datetime.strptime(origin, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * _MICROS


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp down to a whole multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * _MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def batch_of(ts: Column | str, origin: str = BATCH_ORIGIN,
             seconds: int = BATCH_SECONDS) -> Column:
    """Index of the arrival batch holding ``ts``: floor((ts - origin) / seconds)."""
    delta = F.unix_micros(_col(ts)) - F.lit(origin_micros(origin))
    step = F.lit(seconds * _MICROS)
    return ((delta - F.pmod(delta, step)) / step).cast("long")


def batch_start(batch_id: Column | str, origin: str = BATCH_ORIGIN,
                seconds: int = BATCH_SECONDS) -> Column:
    """First instant of a batch."""
    return F.timestamp_micros(F.lit(origin_micros(origin))
                              + _col(batch_id).cast("long") * F.lit(seconds * _MICROS))


def batch_end(batch_id: Column | str, origin: str = BATCH_ORIGIN,
              seconds: int = BATCH_SECONDS) -> Column:
    """Instant a batch closes: its start plus the batch length."""
    return batch_start(_col(batch_id) + 1, origin, seconds)


def format_utc(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall time whatever the session time zone."""
    shifted = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(shifted, pattern)


def parse_utc(text: Column | str, pattern: str = "yyyy-MM-dd'T'HH:mm:ssX") -> Column:
    """Read a timestamp whose text carries its zone (``Z``), null when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))

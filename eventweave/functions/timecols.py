"""Time columns: epoch conversion, local calendar days and text formats.

Local days are computed arithmetically from a fixed UTC offset, so they do not
depend on the session time zone. Text formats are produced from a shifted
instant under the UTC session set by :func:`eventweave.session.prepare`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset(tz: str) -> int:
    """Seconds east of UTC for a fixed offset such as ``+08:00`` or ``-03:30``."""
    sign = -1 if tz.startswith("-") else 1
    hours, _, minutes = tz.lstrip("+-").partition(":")
    return sign * (int(hours) * 3600 + int(minutes or 0) * 60)


def seconds_to_ts(c) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_col(c))


def millis_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c))


def local_day(seconds, tz: str = "+00:00") -> Column:
    """Calendar date of epoch seconds at a fixed UTC offset."""
    shifted = _col(seconds) + F.lit(parse_offset(tz))
    return F.date_from_unix_date(F.floor(shifted / SECONDS_PER_DAY).cast("int"))


def local_day_millis(millis, tz: str = "+00:00") -> Column:
    """Calendar date of epoch milliseconds at a fixed UTC offset."""
    return local_day(F.floor(_col(millis) / 1000), tz)


def local_text(seconds, fmt: str, tz: str = "+00:00") -> Column:
    """Epoch seconds rendered with ``fmt`` at a fixed UTC offset (UTC session)."""
    shifted = _col(seconds) + F.lit(parse_offset(tz))
    return F.date_format(F.timestamp_seconds(shifted), fmt)


def derive_time_columns(df, col: str = "ts", tz: str = "+08:00", unit: str = "s"):
    """Add ``event_time``, ``day`` (yyyy-MM-dd), ``minute`` (HH:mm) and ``datetime`` text.

    ``unit`` is ``s`` or ``ms``; milliseconds are truncated to seconds for the
    text columns.
    """
    seconds = F.col(col) if unit == "s" else F.floor(F.col(col) / 1000)
    event_time = seconds_to_ts(F.col(col)) if unit == "s" else millis_to_ts(F.col(col))
    return df.withColumns({
        "event_time": event_time,
        "day": local_text(seconds, "yyyy-MM-dd", tz),
        "minute": local_text(seconds, "HH:mm", tz),
        "datetime": local_text(seconds, "yyyy-MM-dd HH:mm:ss", tz),
    })


def text_to_epoch_millis(c, tz: str = "+08:00") -> Column:
    """Date-time (``yyyy-MM-dd HH:mm:ss``) or date (``yyyy-MM-dd``) text to epoch millis.

    The text is read at the fixed offset ``tz``; a bare date means local
    midnight. Text that fits neither form gives null.
    """
    text = _col(c)
    full = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    as_utc = F.coalesce(full, day)
    return F.unix_millis(as_utc) - F.lit(parse_offset(tz) * 1000)

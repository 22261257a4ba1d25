"""Event-time parsing. The session time zone must be UTC (see ``postlake.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional '.' and 1-6
# fraction digits, optional 'Z' or a ±hh:mm offset.
ISO_EVENT_TIME = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """The UTC instant of an ISO event-time text, NULL for any other text.

    Text without a zone is UTC; an offset is converted. Epoch digits, day-first dates,
    out-of-range fields, empty text and words give NULL (never an error under ANSI mode).
    """
    t = _col(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def event_date(ts: Column | str) -> Column:
    """UTC calendar date of an event time."""
    return F.to_date(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.hour(_col(ts))

"""Lenient parsing of the date texts found in station files."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time layouts, tried in this order; the first valid calendar reading wins, so a
# month-first reading is preferred when both are valid.
TIME_FORMATS: list[str] = [
    "yyyy/MM/dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/MM/dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "MM-dd-yyyy HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
]


def parse_time(text: Column | str) -> Column:
    """Naive local timestamp of a date text, trying ``TIME_FORMATS`` in order; null if none fits."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    tries = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in TIME_FORMATS]
    return F.coalesce(*tries).cast("timestamp_ntz")


def format_time(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd HH:mm:ss")


def day_start(ymd: int) -> str:
    """``YYYYMMDD`` as the text of that day's midnight."""
    s = f"{ymd:08d}"
    return f"{s[:4]}-{s[4:6]}-{s[6:]} 00:00:00"


def next_day_start(ymd: int) -> str:
    """Midnight after the day ``YYYYMMDD``: the exclusive end of an inclusive day range."""
    d = datetime.date(ymd // 10000, ymd // 100 % 100, ymd % 100) + datetime.timedelta(days=1)
    return f"{d.isoformat()} 00:00:00"

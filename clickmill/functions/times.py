"""Time-zone-independent column expressions for ``timestamp_ntz`` values.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving time transition. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    format_string,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    second,
    year,
)


def _timestamp_parts(timestamp: Column) -> list[Column]:
    date = timestamp.cast("date")
    return [
        year(date),
        month(date),
        day(date),
        hour(timestamp),
        minute(timestamp),
        second(timestamp),
    ]


def hour_start(timestamp: Column) -> Column:
    return make_timestamp_ntz(*_timestamp_parts(timestamp)[:4], lit(0), lit(0))


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd-HHmmss``."""
    return format_string("%04d%02d%02d-%02d%02d%02d", *_timestamp_parts(timestamp))

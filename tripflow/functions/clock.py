"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps that fall in
a daylight-saving gap. These expressions use wall-clock microseconds, so they are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.exact import floor_div, trunc_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
RUN_INTERVAL = timedelta(minutes=10)

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return trunc_div(
        as_column(end) - as_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(micros_between(start, end), SECOND // MICROSECOND)


def add_minutes(timestamp: ColumnOrName, minutes: ColumnOrName) -> Column:
    return F.timestamp_add("MINUTE", minutes, timestamp)


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``. Bucket starts are inclusive."""
    return floor_div(epoch_micros(timestamp), width // MICROSECOND)


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    return F.timestamp_add(
        "MICROSECOND", bucket_index * (width // MICROSECOND), timestamp_literal(_EPOCH)
    )


def scheduled_run_index(timestamp: ColumnOrName) -> Column:
    """Return the bucket index of the first scheduled run at or after ``timestamp``."""
    return -floor_div(-epoch_micros(timestamp), RUN_INTERVAL // MICROSECOND)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the date of ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "week")

"""Time parsing and calendar helpers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue dates are written year-month-day hour:minute:second with '-', ' '
# and ':' separators; fields may be unpadded ('2024-1-5 1:2:3').
FEED_TIME_FORMAT = "yyyy-M-d H:m:s"


def parse_feed_time(text: Column) -> Column:
    """Parse catalogue date text to ``timestamp_ntz``; NULL when it is not a real time.

    ``try_to_timestamp`` decides validity (it rejects '2024-02-30 10:00:00',
    ISO 'T' separators, trailing text and junk); ``to_timestamp_ntz`` then
    produces the zone-free value, and only runs on text already known valid.
    """
    fmt = F.lit(FEED_TIME_FORMAT)
    valid = F.try_to_timestamp(text, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, fmt))


def instant(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal; written as text, so the machine's time zone does not shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")

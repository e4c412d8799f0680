"""Date and timestamp helpers.

Timestamps are ``timestamp_ntz`` values in UTC. They are never converted through the session time
zone here, so results are the same in every zone and across daylight saving changes.
"""

import re
from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.text import matches

# A launch date identifies a mart partition: zero-padded day, month and year, as in 04-03-2026.
LAUNCH_DATE_SPARK_FORMAT = "dd-MM-yyyy"
LAUNCH_DATE_PYTHON_FORMAT = "%d-%m-%Y"
LAUNCH_DATE_PATTERN = "[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}"

EPOCH = datetime(1970, 1, 1)
GREGORIAN_START = date(1582, 10, 15)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
# Date filters are pushed down as at most this many ranges, merged across small gaps.
MAX_DAY_RANGES, SMALL_GAP = 8, timedelta(days=2)


def launch_date_text(day: date) -> str:
    return f"{day.day:02d}-{day.month:02d}-{day.year:04d}"


def parse_launch_date_arg(text: str | None) -> date:
    """Parse a launch date argument. Raises ``ValueError`` unless it is a valid dd-mm-yyyy date."""
    if text is None or not re.fullmatch(LAUNCH_DATE_PATTERN, text):
        raise ValueError(f"launch date {text!r} is not written as dd-mm-yyyy")
    try:
        return datetime.strptime(text, LAUNCH_DATE_PYTHON_FORMAT).date()
    except ValueError as error:
        raise ValueError(f"launch date {text!r} is not in the calendar") from error


def inclusive_date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def calendar(start: date, end: date) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def is_in_days(date_col: Column, dates: Collection[date]) -> Column:
    """Check whether a date is in ``dates``, adding range predicates for filter pushdown."""
    is_in_dates = F.unix_date(date_col).isin(
        [(day - EPOCH.date()).days for day in dates]
    )
    # Calendar rebasing would shift pre-Gregorian bounds during pushdown.
    if not dates or min(dates) < GREGORIAN_START:
        return is_in_dates
    gaps = [gap for gap in pairwise(sorted(dates)) if gap[1] - gap[0] > SMALL_GAP]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    bounds = [
        min(dates),
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        max(dates),
    ]
    return reduce(or_, map(date_col.between, bounds[::2], bounds[1::2])) & is_in_dates


def start_of_week(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def format_launch_date(moment: Column) -> Column:
    return F.date_format(moment.cast("date"), LAUNCH_DATE_SPARK_FORMAT)


def parse_launch_date(text: Column) -> Column:
    """Parse a launch date, returning null unless it is a valid date in exact dd-mm-yyyy format."""
    return F.when(
        matches(text, LAUNCH_DATE_PATTERN),
        F.try_to_date(text, LAUNCH_DATE_SPARK_FORMAT),
    )


def format_compact_timestamp(moment: Column) -> Column:
    """Format a timestamp as ``20260304t235500``, for use in lowercase identifiers."""
    hhmmss = F.hour(moment) * 10_000 + F.minute(moment) * 100 + F.second(moment)
    date_part = F.date_format(moment.cast("date"), "yyyyMMdd")
    return F.concat(date_part, F.lit("t"), F.lpad(hhmmss.cast("string"), 6, "0"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(moment: Column) -> Column:
    return micros_between(timestamp(EPOCH), moment)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp(EPOCH))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )

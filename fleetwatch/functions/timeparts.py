"""UTC calendar parts of timestamps, computed from epoch microseconds.

These do not depend on the session time zone, so reports give the same days
and hours wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_div(micros: Column, unit: int) -> Column:
    """Exact floor division of a bigint of microseconds by a whole unit.

    ``aligned`` is a multiple of the unit, whose low bits are zero, so its
    double value and the quotient are exact for every timestamp Spark holds.
    """
    aligned = micros - F.pmod(micros, F.lit(unit))
    return (aligned / F.lit(unit)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def local_date(ts: Column, zone: Column) -> Column:
    """The calendar date of an instant in the IANA ``zone`` of each row."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_monday(ts: Column) -> Column:
    """The Monday (UTC) of the week holding the instant."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), MICROS_PER_SECOND)

"""Parsing of the tracker vendor's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
_SPACED = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
_EPOCH = r"^\d+$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def strip_blanks(c: Column) -> Column:
    """Remove white space (not only spaces) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _wide(c: Column) -> Column:
    # ANSI casts raise on overflow; digits go through a wide decimal first.
    return F.when(F.length(c) <= 38, c).cast("decimal(38,0)")


def _bigint_or_null(digits: Column) -> Column:
    w = _wide(digits)
    return F.when(w.between(-(1 << 63), (1 << 63) - 1), w.cast("bigint"))


def _int_or_null(digits: Column) -> Column:
    w = _wide(digits)
    return F.when(w.between(-(1 << 31), (1 << 31) - 1), w.cast("int"))


def parse_device_id(c: Column) -> Column:
    """``device_<digits>`` (prefix in any case, blanks around) as bigint, else null."""
    digits = F.regexp_extract(strip_blanks(c), r"(?i)^device_(\d+)$", 1)
    return F.when(digits != "", _bigint_or_null(digits))


def parse_measured_at(c: Column) -> Column:
    """Measurement instant from the vendor's time text.

    ISO 8601 with ``T``, optional fraction and ``Z`` or a numeric offset;
    ``date time`` with a space and no zone, taken as UTC; or digits only,
    taken as epoch seconds.  Anything else, including impossible dates, is
    null.  The result does not depend on the session time zone.
    """
    t = strip_blanks(c)
    epoch = F.when(t.rlike(_EPOCH), _bigint_or_null(t))
    return (
        F.when(t.rlike(_ISO), t.try_cast("timestamp"))
        .when(t.rlike(_SPACED), F.concat(t, F.lit("Z")).try_cast("timestamp"))
        .when(epoch.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(epoch))
    )


def parse_blood_pressure(c: Column) -> tuple[Column, Column]:
    """(systolic, diastolic) from ``120/80``, ``120 / 80 mmHg`` or ``120``."""
    t = strip_blanks(F.regexp_replace(strip_blanks(c), r"(?i)mmhg$", ""))
    pair = r"^(\d+)\s*/\s*(\d+)$"
    sys_pair = F.regexp_extract(t, pair, 1)
    dia_pair = F.regexp_extract(t, pair, 2)
    single = F.regexp_extract(t, r"^(\d+)$", 1)
    systolic = F.when(sys_pair != "", _int_or_null(sys_pair)).when(
        single != "", _int_or_null(single)
    )
    diastolic = F.when(dia_pair != "", _int_or_null(dia_pair))
    return systolic, diastolic


def normalize_firmware(c: Column) -> Column:
    """Firmware text trimmed, with one leading ``v``/``V`` removed; null stays null."""
    return F.regexp_replace(strip_blanks(c), r"^[vV]", "")

"""Zone-free column expressions for post times.

All times are ``TIMESTAMP_NTZ`` values that mean UTC. The field extractors
used here (``year``, ``hour``, ...) and ``make_timestamp_ntz`` never consult
the session time zone, so results are the same in any session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load text of a time: year-month-day hour:minute:second, no padding or fraction.
LOAD_PATTERN = r"^\d{1,4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
UNPADDED_FORMAT = "%d-%d-%d %d:%d:%d"

# ISO-8601 date and time, joined by T or a space, with an optional fraction
# and an optional zone (Z or an offset such as +02:00 / -0530).
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)?\z"
)


def format_unpadded(c: Column) -> Column:
    """Print a time as load text, e.g. ``2026-9-3 4:5:6``; the fraction is dropped."""
    return F.when(
        c.isNotNull(),
        F.format_string(
            UNPADDED_FORMAT,
            F.year(c),
            F.month(c),
            F.dayofmonth(c),
            F.hour(c),
            F.minute(c),
            F.second(c),
        ),
    )


def parse_load_text(c: Column, what: str = "DATETIME") -> Column:
    """Read load text back as a zone-less time, raising on text that is no time.

    Null stays null. Text such as ``'n/a'``, ``'2021'`` or ``'2021-2-30 0:0:0'``,
    and times with a fraction or an offset, fail the query whatever the
    session's ANSI setting.
    """
    # The cast wants at least four digits in a year.
    padded = F.regexp_replace(c, r"^(\d{1,3})-", "000$1-")
    padded = F.regexp_replace(padded, r"^0+(\d{4})-", "$1-")
    parsed = F.when(c.rlike(LOAD_PATTERN), padded).try_cast("timestamp_ntz")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"value does not fit {what}: "), c)),
    ).otherwise(parsed)


def truncate_to_seconds(c: Column) -> Column:
    """Drop the fraction of a second; equal to printing then parsing load text."""
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def iso_to_utc(c: Column) -> Column:
    """Parse ISO-8601 text to a UTC ``TIMESTAMP_NTZ``; null when it is not such text.

    Text with ``Z`` or an offset is converted to UTC; text without a zone is
    taken as UTC. Fractions are kept to the microsecond.
    """
    date = F.regexp_extract(c, ISO_PATTERN, 1)
    clock = F.regexp_extract(c, ISO_PATTERN, 2)
    zone = F.regexp_extract(c, ISO_PATTERN, 3)
    local = F.when(c.rlike(ISO_PATTERN), F.concat(date, F.lit(" "), clock)).try_cast(
        "timestamp_ntz"
    )
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hours = F.substring(digits, 1, 2).cast("int")
    minutes = F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).cast("int"), F.lit(0))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (hours * 3600 + minutes * 60)
    )
    return F.timestamp_add("SECOND", -offset_seconds, local)


def as_of_literal(as_of: str | _dt.datetime) -> Column:
    """A zone-less literal for a run clock given as text or a naive datetime."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def window_start(as_of: str | _dt.datetime, days: int = 7) -> str:
    """Text of ``as_of`` minus ``days`` days, for filters that reach the file scan."""
    t = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    return (t - _dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S.%f")


def as_of_text(as_of: str | _dt.datetime) -> str:
    t = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def utc_now() -> str:
    """The current UTC time, fixed once on the driver for a run's clock."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).strftime(
        "%Y-%m-%d %H:%M:%S.%f"
    )

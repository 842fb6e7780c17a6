"""Scalar column functions for incident records.

Everything here is a composition of built-in expressions, so it stays inside
whole-stage code generation and never leaves the JVM.  None of them raises
on dirty input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occurrence time format of the export: 12-hour clock with AM/PM.
OCCURRENCE_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Exactly two-digit month, day, hour 01-12, minute and second, a four-digit
# year and an upper-case AM or PM, with nothing before or after.
_OCCURRENCE_SHAPE = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} "
    r"(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occurrence_time(text) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss a`` text into a zone-free timestamp.

    The text must have exactly the fixed-width shape; anything else, an
    impossible calendar date (Feb 30) or NULL gives NULL.  The parts are read
    by position after the shape check and assembled with
    ``try_make_timestamp_ntz``, so no session time zone or daylight-saving
    gap can move the wall-clock hour.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return t.substr(start, length).cast("int")

    hour12 = part(12, 2)
    hour24 = (hour12 % 12) + F.when(t.substr(21, 2) == "PM", 12).otherwise(0)
    built = F.try_make_timestamp_ntz(
        part(7, 4), part(1, 2), part(4, 2), hour24, part(15, 2), part(18, 2)
    )
    return F.when(t.rlike(_OCCURRENCE_SHAPE), built)


def hour_of_day(text) -> Column:
    """Hour 0-23 of the occurrence text; 12 AM is 0 and 12 PM is 12."""
    return F.hour(occurrence_time(text))


def flag_to_label(flag) -> Column:
    """Boolean outcome to integer label 1/0; NULL stays NULL."""
    return _col(flag).cast("int")


def flag_to_string(flag) -> Column:
    """Boolean to the text 'true'/'false', as string indexers need; NULL stays NULL."""
    return F.when(_col(flag), F.lit("true")).when(~_col(flag), F.lit("false"))


def safe_ratio(part, total) -> Column:
    """``part / total`` as a double, NULL when the total is zero or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double"))


def percent(part, total, digits: int = 2) -> Column:
    """Percentage rounded half-up to ``digits`` places, NULL for a zero total."""
    return F.round(safe_ratio(_col(part) * 100.0, total), digits)


def delay_days(start, end) -> Column:
    """Days from ``start`` to ``end`` (zone-free wall-clock timestamps), fractional.

    Subtracting two ``timestamp_ntz`` values gives an exact day-time
    interval with no daylight-saving adjustment; its fields are summed into
    seconds.
    """
    interval = _col(end) - _col(start)
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), interval).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), interval).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), interval).cast("double")
    )
    return seconds / 86400.0


def keyed_fraction_below(key, purpose: str, seed: int, fraction: float) -> Column:
    """Deterministic Bernoulli draw keyed by a column.

    True when the first eight hex digits of ``md5('<purpose>:<seed>:<key>')``
    are below ``fraction`` of 2^32.  Membership depends only on the key, so it
    is the same under any partitioning, executor loss or rerun.  Different
    purposes give independent draws.
    """
    threshold = min(int(fraction * 2**32), 2**32)
    if threshold >= 2**32:
        return F.lit(True)
    bound = f"{threshold:08x}"
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), _col(key).cast("string")))
    return F.substring(digest, 1, 8) < F.lit(bound)


def normalize_text(text) -> Column:
    """Collapse every run of Unicode white space to one space, trim, upper-case.

    Upper-casing follows full Unicode rules ('café' becomes 'CAFÉ', 'ß'
    becomes 'SS'); accents are kept.
    """
    collapsed = F.regexp_replace(_col(text), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.upper(trimmed)

"""Column normalisers and measure expressions.

Every function returns a native Spark ``Column`` so that the whole conform
step stays inside whole-stage code generation; no Python runs per row.
Parsing uses ``try_cast`` so malformed text becomes NULL under ANSI mode as
well as without it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What flag columns spell, and the value meant.
FLAGS = {"true": True, "yes": True, "y": True, "1": True, "false": False, "no": False, "n": False, "0": False}

MONEY_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip surrounding spaces (only the space character, as landed text uses)."""
    return F.trim(_col(c))


def upper(c: Column | str) -> Column:
    return F.upper(trimmed(c))


def lower(c: Column | str) -> Column:
    return F.lower(trimmed(c))


def title(c: Column | str) -> Column:
    """Trim, then capitalise the first letter of each space-separated word and lower the rest."""
    return F.initcap(trimmed(c))


def spelled(values: Mapping[str, object]) -> Callable[[Column | str], Column]:
    """A normaliser that looks text up, without regard to case and outer spaces; unlisted text is NULL."""

    def look_up(c: Column | str) -> Column:
        table = F.create_map(*[F.lit(part) for pair in values.items() for part in pair])
        return F.try_element_at(table, lower(c))

    return look_up


def money(c: Column | str) -> Column:
    """Decimal text (exponent allowed) to decimal(12,2), rounded half-up; bad or too large text is NULL."""
    return trimmed(c).try_cast(MONEY_TYPE)


def integer(c: Column | str) -> Column:
    """Integer text; a trailing fraction is dropped first (3.7 and 3.0 give 3, +2 gives 2)."""
    return F.regexp_replace(trimmed(c), r"\.[0-9]*$", "").try_cast("int")


def date(c: Column | str) -> Column:
    """y-M-d text to a date (one-digit parts allowed, a bare year is 1 January); impossible dates NULL.

    A time may follow the date and is dropped; any other text after it gives NULL.
    """
    return F.when(~trimmed(c).rlike("[ T](?![0-9])"), trimmed(c).try_cast("date"))


def timestamp(c: Column | str) -> Column:
    """ISO timestamp text (space or T, optional fraction and zone offset) to a UTC timestamp, else NULL.

    A time of day without a date is NULL; a cast would set it on the current day.
    """
    return F.when(~trimmed(c).rlike("^T?[0-9]{1,2}:"), trimmed(c).try_cast("timestamp"))


def matches(c: Column | str, pattern: str) -> Column:
    """Whole-value regular expression match; a trailing newline does not match."""
    return _col(c).rlike(f"^(?:{pattern})\\z")


def id_pattern(prefix: str, digits: int) -> str:
    return f"{prefix}[0-9]{{{digits}}}"


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(_col(c), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end over 3600; NULL when either is NULL."""
    return seconds_between(start, end) / F.lit(3600.0)


def rate(part: Column | str, whole: Column | str, places: int = 4) -> Column:
    """Ratio rounded half-up to ``places``; a zero denominator gives 1.0."""
    p, w = _col(part), _col(whole)
    return F.when(w == 0, F.lit(1.0)).otherwise(F.round(p.cast("double") / w.cast("double"), places))


def mean_money(c: Column | str) -> Column:
    """Mean of a money column, rounded half-up to 6 places and then to 2, as decimal(14,2)."""
    return F.round(F.avg(_col(c)), 2).cast("decimal(14,2)")


def money_sum(c: Column | str, precision: int = 24) -> Column:
    return F.sum(_col(c)).cast(f"decimal({precision},2)")


def status_count(c: Column | str, value: str) -> Column:
    """Rows whose column equals ``value``; 0 when none do."""
    return F.count_if(_col(c) == F.lit(value))


def truth(predicate: Column) -> Column:
    """A predicate where NULL counts as false, as row tests require."""
    return F.coalesce(predicate, F.lit(False))

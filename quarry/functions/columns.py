"""Column expressions used across jobs.  All are native Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (or an impossible date)
    gives null instead of raising under ANSI mode."""
    return F.when(c.rlike(ISO_DATE_PATTERN),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def day_name(weekday: Column) -> Column:
    """English day name of a 1 = Sunday weekday number."""
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(DAY_NAMES, start=1))):
        expr = F.when(weekday == i, F.lit(name)).otherwise(expr)
    return expr


def before_last_comma(c: Column) -> Column:
    """Text before the last comma; empty when there is none; null stays null."""
    return F.regexp_extract(c, r"(?s)^(.*),", 1)


def trimmed_int(c: Column) -> Column:
    """Trimmed text as an int, null when it is not an integer."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def trimmed_decimal(c: Column, precision: int = 15, scale: int = 2) -> Column:
    """Trimmed text as a decimal, null for 'n/a', empty or other non-numbers."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"),
                  t.try_cast(f"decimal({precision},{scale})"))


def split_segment(c: Column, sep: str, index: int) -> Column:
    """1-based segment of ``c`` split on a literal separator; null when the
    text has fewer segments."""
    parts = F.split(c, sep.replace("\\", "\\\\").replace(".", "\\."))
    return F.when(F.size(parts) >= index, F.element_at(parts, index))


def slug(c: Column, suffix: str = "") -> Column:
    """Lower-case text with spaces turned into underscores, plus a suffix."""
    return F.concat(F.lower(F.translate(c, " ", "_")), F.lit(suffix))

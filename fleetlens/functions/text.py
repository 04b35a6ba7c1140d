"""Text helpers for line-oriented inputs such as the daily expense files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the expense files: optional sign, digits with an
# optional fraction (or a bare fraction).  Spaces around it are trimmed first.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# File names of daily expense files: the cost date is in the last path part.
EXPENSE_FILE_NAME = r"(^|/)expenses_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def strip_trailing_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a line, keeping empty ones."""
    return F.split(line, ",", -1)


def field_at(fields: Column, pos: Column) -> Column:
    """1-based field, null when pos is null/0 or past the end of the line."""
    return F.when((pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, pos))


def decimal_text(c: Column, precision: int, scale: int) -> Column:
    """Parse trimmed decimal text; null when empty, not a number, not finite or too big."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def is_true_word(c: Column) -> Column:
    """True only for the word `true` in any letter case (after trimming); else false."""
    return F.coalesce(F.lower(F.trim(c)) == F.lit("true"), F.lit(False))


def expense_file_date(file_name: Column) -> Column:
    """Cost date named by an expense file, null for any other name."""
    return F.nullif(F.regexp_extract(file_name, EXPENSE_FILE_NAME, 2), F.lit("")).try_cast("date")

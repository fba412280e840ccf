"""Strict parsers for the raw text of sales files and registers.

All of them are built-in Column expressions, so they run inside whole-stage
codegen. Anything that does not have the exact expected shape becomes NULL
instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for numbers and days; "\z" anchors at the true end of text.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Optional sign and digits, surrounding spaces allowed, within int range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def strict_decimal(c: Column | str, type_: str = "decimal(18,4)") -> Column:
    """Optional sign, digits and an optional fraction; NaN, Infinity, 1e3 and 12,50 are NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(type_))


def strict_date(c: Column | str) -> Column:
    """A real calendar day written exactly as yyyy-MM-dd.

    Once the shape is checked, the plain date cast parses it (faster than a
    pattern-based parse) and gives NULL for impossible days such as Feb 30.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_TEXT), c.try_cast("date"))


def normalize_status(c: Column | str) -> Column:
    """Spaces removed at both ends, then lower-cased; other white space stays."""
    return F.lower(F.trim(_col(c)))


def title_words(c: Column | str) -> Column:
    """Trimmed, each space-separated word capitalised and the rest lower-cased."""
    return F.initcap(F.trim(_col(c)))


def tidy_code(c: Column | str) -> Column:
    """Trimmed and upper-cased, for codes such as states."""
    return F.upper(F.trim(_col(c)))

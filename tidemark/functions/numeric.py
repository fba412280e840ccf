"""Exact money and ratio arithmetic for reports.

Money is summed as DECIMAL so totals do not depend on summation order; reports
round half-up (away from zero) to two places and hand out doubles. Ratios are
rounded with integer arithmetic, so no intermediate rounding can flip a
half-way case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half-up and return it as a double."""
    return F.round(_col(c), places).cast("double")


def half_up_ratio(num: Column | str, den: Column | str, factor: int = 1, places: int = 2) -> Column:
    """round_half_up(num * factor / den, places) as a double, NULL when den is 0 or NULL.

    num and den are longs or decimals with at most four decimal places; both
    are scaled to exact integers, so the quotient is computed exactly.
    """
    n = (_col(num) * F.lit(10_000)).cast(_EXACT)
    d = (_col(den) * F.lit(10_000)).cast(_EXACT)
    scale = 10**places
    top = F.abs(n) * F.lit(2 * factor * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast(_EXACT)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """part * 100 / whole rounded half-up; NULL when whole is 0 or NULL."""
    return half_up_ratio(part, whole, factor=100, places=places)


def period_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)


def period_label(year: Column | str, month: Column | str) -> Column:
    """A file period as 'yyyy-MM'."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def index_label(index: Column | str) -> Column:
    """The 'yyyy-MM' label of a period_index value."""
    i = _col(index)
    return period_label(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))

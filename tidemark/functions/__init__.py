"""Column-level building blocks: strict parsers, exact rounding, period keys."""

from tidemark.functions.numeric import (
    half_up_ratio,
    index_label,
    money,
    percent,
    period_index,
    period_label,
)
from tidemark.functions.text import (
    normalize_status,
    strict_date,
    strict_decimal,
    strict_int,
    tidy_code,
    title_words,
)

__all__ = [
    "half_up_ratio",
    "index_label",
    "money",
    "normalize_status",
    "percent",
    "period_index",
    "period_label",
    "strict_date",
    "strict_decimal",
    "strict_int",
    "tidy_code",
    "title_words",
]

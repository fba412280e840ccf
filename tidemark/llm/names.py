"""Column names of documents that could clash with those an operator uses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def with_free_names(docs: DataFrame, text: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What work makes of the documents, which go by other column names meanwhile, but for the text. work keeps the columns."""
    return work(docs.toDF(*(c if c == text else f"column {k}" for k, c in enumerate(docs.columns)))).toDF(*docs.columns)

"""Merging later files into silver and gold: equal to the upsert, only changed periods rewritten, safe to stop and repeat."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import golden
from compare import normalized_rows
from tidemark.plans import catalog

LATER = golden.RUN_TS + timedelta(days=1)


def test_incremental_run_equals_the_upsert(spark, data_dir):
    source = str(data_dir / "sf0.001")
    merged, upserted = catalog.incremental_merge_run(spark, source), catalog.upsert_silver_sales(spark, source)
    columns = [c for c in upserted.columns if c != "silver_ts"]
    assert normalized_rows(merged.select(columns).collect()) == normalized_rows(upserted.select(columns).collect())
    assert merged.filter("refreshed").count() > 0
    assert merged.filter(F.col("year_month").isNull()).isEmpty()

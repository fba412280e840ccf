"""Changed files under known names: found by their lines, replaced alone, and silver as if built anew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import golden
from compare import normalized_rows
from tidemark.operators.cleanse import build_silver, clean_product_register, clean_seller_register
from tidemark.operators.ingest import bronze_rows
from tidemark.plans import  stages
from tidemark.plans import store as st
from tidemark.plans.store import Store
from tidemark.schemas import SALE_VALUE_COLUMNS
from tidemark.sources.landing import valid_files


def silver_rows(df):
    return normalized_rows(df.drop("silver_ts").select(sorted(set(df.columns) - {"silver_ts"})).collect())


def with_lines(spark, rows, name, *lines):
    """The lines of a folder in which one file has other ones, made up for the test."""
    names = golden.FULL.split(",")
    values = [(name, *(dict(zip(names, line)).get(c) for c in SALE_VALUE_COLUMNS)) for line in lines]
    return rows.filter(F.col("file_name") != name).union(spark.createDataFrame(values, rows.schema))


@pytest.fixture()
def loaded(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    stages.run_bronze(store, golden.manifest(spark), golden.sale_rows(spark), golden.RUN_TS)
    stages.run_silver(store, golden.seller_register(spark), golden.product_register(spark), golden.RUN_TS)
    return store


def rebuilt(spark, rows):
    """Silver built from these lines alone."""
    bronze = bronze_rows(rows, valid_files(golden.manifest(spark)), golden.RUN_TS)
    registers = clean_seller_register(golden.seller_register(spark)), clean_product_register(golden.product_register(spark))
    return silver_rows(build_silver(bronze, *registers, golden.RUN_TS))


def period_files(store):
    root = store.path(st.SILVER_FACT)
    return {folder[len(root):]: {n for n in names if n.endswith(".parquet")} for folder, _, names in os.walk(root)}


def test_a_folder_without_bad_lines(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    rows = golden.sale_rows(spark).filter(F.col("file_name") == "2_2025_02_sales.csv")
    stages.run_bronze(store, golden.manifest(spark), rows, golden.RUN_TS)
    funnel = stages.run_silver(store, golden.seller_register(spark), golden.product_register(spark), golden.RUN_TS)
    assert (funnel["rows_in"], funnel["rejected"], funnel["kept"]) == (2, 0, 2)

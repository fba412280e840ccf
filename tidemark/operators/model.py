"""Gold star schema: seller, product and date dimensions and the enriched sales fact."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import ts_literal
from tidemark.schemas import GOLD_EXTRA_COLUMNS, MONEY, SILVER_COLUMNS


def orphan_seller_ids(silver: DataFrame) -> DataFrame:
    """Distinct seller ids of the silver fact missing from the cleaned register."""
    return silver.filter(~F.col("seller_registered")).select("seller_id").distinct()


def orphan_product_ids(silver: DataFrame) -> DataFrame:
    """Distinct product ids of the silver fact missing from the cleaned register."""
    return silver.filter(~F.col("product_registered")).select("product_id").distinct()


def registered_sellers(sellers: DataFrame) -> DataFrame:
    """The registered rows of the seller dimension (no inferred members)."""
    return sellers.select("seller_id", "seller_name", "state", "created_on", F.lit(False).alias("is_unregistered"))


def seller_dimension(sellers: DataFrame, silver: DataFrame) -> DataFrame:
    """Registered sellers plus one 'Unknown' member per unregistered seller in the fact."""
    known = registered_sellers(sellers)
    inferred = orphan_seller_ids(silver).select(
        "seller_id",
        F.lit("Unknown").alias("seller_name"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("created_on"),
        F.lit(True).alias("is_unregistered"),
    )
    return known.unionByName(inferred)


def product_dimension(products: DataFrame, silver: DataFrame) -> DataFrame:
    """Registered products plus one 'Unknown' member per unregistered product in the fact."""
    known = products.select(
        "product_id", "product_name", "category", "unit", F.lit(False).alias("is_unregistered")
    )
    inferred = orphan_product_ids(silver).select(
        "product_id",
        F.lit("Unknown").alias("product_name"),
        F.lit("Unknown").alias("category"),
        F.lit(None).cast("string").alias("unit"),
        F.lit(True).alias("is_unregistered"),
    )
    return known.unionByName(inferred)


def gold_measures(run_ts: datetime | Column) -> dict[str, Column]:
    """Derived gold columns: net amount (discount as money), sale month and run time."""
    return {
        "net_amount": (F.col("amount") - F.coalesce(F.col("discount"), F.lit(0))).cast(MONEY),
        "year_month": F.date_format("sale_date", "yyyy-MM"),
        "gold_ts": ts_literal(run_ts),
    }


def gold_fact_from_attributes(silver_attrs: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """The gold fact from silver lines that already carry register attributes."""
    return silver_attrs.withColumns(gold_measures(run_ts)).select(*SILVER_COLUMNS, *GOLD_EXTRA_COLUMNS)


def enrich_sales(
    silver: DataFrame, sellers: DataFrame, products: DataFrame, run_ts: datetime | Column
) -> DataFrame:
    """Gold fact from a stored silver table: state, product name and category added.

    Attributes come from the cleaned registers, so unregistered ids read NULL,
    not 'Unknown'. The registers hold one row per id, so no row is added.
    """
    s = sellers.select("seller_id", "state")
    p = products.select("product_id", "product_name", "category")
    joined = silver.join(s, "seller_id", "left").join(p, "product_id", "left")
    return gold_fact_from_attributes(joined, run_ts)


def calendar_columns(days: DataFrame) -> DataFrame:
    """Date-dimension columns for a one-column DataFrame of distinct days named date.

    date_id is yyyyMMdd; month_name and day_of_week are full English names.
    """
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from start to end inclusive, generated in parallel."""
    days = max((end - start).days + 1, 0)
    base = spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return calendar_columns(base)


def date_dimension_spanning(dates: DataFrame, column: str = "sale_date") -> DataFrame:
    """One row per day from the earliest to the latest value of a date column.

    Lazy: the bounds are a two-value aggregate inside the same plan. The
    calendar has one row per day of the span, whatever the number of sales.
    """
    span = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return calendar_columns(days)

"""Strict parsers and name handling on hand-built odd values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.numeric import half_up_ratio, percent
from tidemark.functions.text import normalize_status, strict_date, strict_decimal, strict_int, title_words
from tidemark.sources.landing import classify_files, discover_files, parse_file_names


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int(spark):
    values = ["42", " 42", "42 ", "+7", "-3", "0042", "2.5", "42.0", "x", "two", "", None, "99999999999", "\t5", "4 "]
    assert one_column(spark, values, strict_int) == [42, 42, 42, 7, -3, 42, None, None, None, None, None, None, None, None, None]


def test_strict_decimal(spark):
    values = ["12.50", " 3 ", "-1.5", "102.535", "NaN", "Infinity", "12,50", "1e3", "n/d", ".5", "5.", None]
    got = one_column(spark, values, strict_decimal)
    assert got == [Decimal("12.5000"), Decimal("3.0000"), Decimal("-1.5000"), Decimal("102.5350")] + [None] * 8


def test_strict_date(spark):
    values = ["2025-01-31", "2025-02-30", "2024-02-29", "2025-1-5", "01/02/2024", " 2025-01-01", "n/a", "2205-12-30"]
    assert one_column(spark, values, strict_date) == [
        date(2025, 1, 31), None, date(2024, 2, 29), None, None, None, None, date(2205, 12, 30)
    ]


def test_status_and_titles(spark):
    assert one_column(spark, [" Completed ", "CANCELLED", "completed "], normalize_status) == [
        "completed", "cancelled", "completed "
    ]
    assert one_column(spark, ["  ana   SILVA ", "comércio ÉRICA", "o'neil-ok"], title_words) == [
        "Ana   Silva", "Comércio Érica", "O'neil-ok"
    ]


def test_half_up_ratio(spark):
    df = spark.createDataFrame(
        [(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (-1, 8), (None, 3)], "n long, d long"
    )
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, None, -12.5, None]
    money = spark.createDataFrame([(Decimal("0.285"), Decimal("1"))], "n decimal(18,4), d decimal(18,4)")
    assert money.select(half_up_ratio("n", "d")).first()[0] == 0.29


def test_file_names(spark):
    names = [
        "7_2024_01_sales.csv", "007_2024_12_sales_part2_v2.csv", "1_2025_13_sales.csv", "1_2025_00_sales.csv",
        "abc_2025_01_sales.csv", "1_25_01_sales.csv", "_tmp_1_2025_01_sales.csv", "1_2025_01_SALES.csv",
        "1_2025_01_vendas.csv", "1_2025_01_sales.CSV", "1_2025_01_sales.csv.bak", "dim_seller.csv",
    ]
    manifest = spark.createDataFrame([(n, 10, "h") for n in names], "file_name string, byte_size long, header string")
    found = discover_files(manifest)
    parsed = {r["file_name"]: (r["seller_id"], r["ref_year"], r["ref_month"]) for r in parse_file_names(found).collect()}
    assert parsed.pop("7_2024_01_sales.csv") == (7, 2024, 1)
    assert parsed.pop("007_2024_12_sales_part2_v2.csv") == (7, 2024, 12)
    assert all(v == (None, None, None) for v in parsed.values())
    assert set(parsed) == set(names[2:9])


def test_classification_order(spark):
    rows = [
        ("1_2025_01_sales.csv", 0, None),
        ("2_2025_01_sales.csv", 50, None),
        ("3_2025_01_sales.csv", 50, "Order_ID,Product_ID,Quantity,Amount,Status,Sale_Date"),
        ("4_2025_01_sales.csv", 50, "sale_date,status,amount,quantity,product_id,order_id,note"),
        ("bad_2025_01_sales.csv", 0, None),
    ]
    manifest = spark.createDataFrame(rows, "file_name string, byte_size long, header string")
    got = {r["file_name"]: r["outcome"] for r in classify_files(manifest).collect()}
    assert got == {
        "1_2025_01_sales.csv": "missing_required_columns",
        "2_2025_01_sales.csv": "read_error",
        "3_2025_01_sales.csv": "missing_required_columns",
        "4_2025_01_sales.csv": "valid",
        "bad_2025_01_sales.csv": "invalid_filename_pattern",
    }


def test_arrival_delays_roll_over_the_year(spark):
    from datetime import datetime

    from tidemark.operators.audit import file_arrival_delays

    rows = [
        ("1_2024_12_sales.csv", datetime(2025, 1, 3, 12, 0), 10, "h"),
        ("1_2025_01_sales.csv", datetime(2025, 1, 31, 23, 59), 10, "h"),
        ("1_2025_02_sales.csv", datetime(2025, 3, 1, 0, 0), 10, "h"),
    ]
    manifest = spark.createDataFrame(rows, "file_name string, landed_at timestamp, byte_size long, header string")
    got = {r["file_name"]: r["days_after_period"] for r in file_arrival_delays(parse_file_names(manifest)).collect()}
    assert got == {"1_2024_12_sales.csv": 2, "1_2025_01_sales.csv": -1, "1_2025_02_sales.csv": 0}

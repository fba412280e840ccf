"""A small landing folder written by hand, covering each fault the engine handles.

The rows are made up for the tests. Each file lists its header; a file's
lines are dicts keyed by the header's column names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import SALE_VALUE_COLUMNS

SELLERS = [
    ("1", " ana SILVA ", " sp", "2020-01-01"),
    ("2", "bruno costa", "rj", "2020-01-01"),
    ("4", "carla dias", "MG", "2020-01-01"),
]
PRODUCTS = [
    ("1", "blue PEN", "office", "un"),
    ("2", "notebook", "office", "un"),
    ("3", "usb cable", "electronics", "un"),
    ("4", "mouse", "electronics", "un"),
    ("5", "desk lamp", "home", "un"),
]

FULL = "order_id,product_id,quantity,amount,discount,status,sale_date"
NO_DISCOUNT = "order_id,product_id,quantity,amount,status,sale_date"

# (file name, header or None, lines as tuples in header order)
FILES = [
    ("1_2025_01_sales.csv", FULL, [
        ("A1", "1", "2", "200.00", "5.00", "completed", "2025-01-10"),
        ("A1", "1", "2", "200.00", "5.00", "completed", "2025-01-10"),
        ("A2", "2", "1", "100.00", "0.00", " Completed ", "2025-01-15"),
        ("A3", "3", "1", "50.00", None, "cancelled", "2025-01-20"),
        (None, "1", "1", "10.00", None, "completed", "2025-01-21"),
        ("A4", "x", "1", "10.00", None, "completed", "2025-01-21"),
        ("A5", "1", "0", "10.00", None, "completed", "2025-01-21"),
        ("A6", "1", "1", "-10.00", None, "completed", "2025-01-21"),
        ("A7", "1", "1", "10.00", None, "shipped", "2025-01-21"),
        ("A8", "1", "1", "10.00", None, "completed", "2025-02-30"),
    ]),
    ("1_2025_01_sales_v2.csv", FULL, [("A1", "1", "2", "200.00", "20.00", "completed", "2025-01-10")]),
    ("1_2025_02_sales.csv", NO_DISCOUNT, [("B1", "3", "4", "200.00", "completed", "2025-02-05")]),
    ("1_2025_04_sales.csv", "status,sale_date,order_id,product_id,quantity,amount,discount",
     [("completed", "2025-03-31", "C1", "4", "1", "100.00", "10.00")]),
    ("2_2025_01_sales.csv", FULL, [
        ("D1", "5", "3", "80.00", None, "completed", "2025-01-05"),
        ("D2", "2", "1", "40.00", None, "pending", "2025-01-06"),
    ]),
    ("2_2025_02_sales.csv", FULL, [
        ("E1", "10", "6", "120.00", None, "completed", "2025-02-07"),
        ("E2", "5", "1", "30.00", None, "refunded", "2025-02-08"),
    ]),
    ("3_2025_04_sales.csv", FULL, [("F1", "25", "5", "60.00", None, "completed", "2025-04-20")]),
    ("abc_2025_99_sales.csv", NO_DISCOUNT, []),
    ("1_2025_13_sales.csv", NO_DISCOUNT, []),
    ("2_2025_03_sales.csv", "order_id,product_id,amount", [("G1", "1", "10.00")]),
    ("notes.txt", None, []),
    ("dim_seller.csv", "seller_id,seller_name,state", []),
    ("dim_product.csv", "product_id,product_name,category", []),
]

AS_OF = "2025-04-30"
RUN_TS = datetime(2025, 5, 1, 6, 0, 0)


def manifest(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (name, header, lines) in enumerate(FILES):
        size = 0 if header is None and name.endswith(".csv") else 100 + 10 * len(lines)
        rows.append((name, datetime(2025, 5, 1, 0, i), size, header))
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, byte_size long, header string")


def sale_rows(spark: SparkSession) -> DataFrame:
    rows = []
    for name, header, lines in FILES:
        if header is None or name.startswith("dim_"):
            continue
        cols = header.split(",")
        for line in lines:
            values = dict(zip(cols, line))
            rows.append((name, *[values.get(c) for c in SALE_VALUE_COLUMNS]))
    schema = "file_name string, " + ", ".join(f"{c} string" for c in SALE_VALUE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def seller_register(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SELLERS, "seller_id string, seller_name string, state string, created_on string")


def product_register(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRODUCTS, "product_id string, product_name string, category string, unit string")


def write_tables(spark: SparkSession, root, extra: dict[str, DataFrame] | None = None) -> str:
    """Write the landing tables of this folder as Parquet under root; returns root as text."""
    tables = {
        "landing_files": manifest(spark),
        "sale_rows": sale_rows(spark),
        "seller_register": seller_register(spark),
        "product_register": product_register(spark),
        **(extra or {}),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)

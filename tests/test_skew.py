"""Hot keys: one file, one group of copies and one seller each hold a third of all lines.

The lines are made up for the test; results are checked against plain Python.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import audit, reports
from tidemark.operators.cleanse import (
    dedup_sales,
    duplicate_groups,
    filter_valid_sales,
    silver_with_attributes,
    type_sales_rows,
)
from tidemark.operators.model import gold_fact_from_attributes

N = 3000


def lines():
    rng = random.Random(11)
    out = []
    for i in range(N):
        if i < N // 3:
            # the hot group of copies: the same line repeated across many files of seller 1
            out.append(("HOT-1", "7", "1", "10.00", "0.50", "completed", "2025-01-05", f"1_2025_01_sales_part{i % 40}.csv"))
        elif i < 2 * N // 3:
            # the hot file: seller 2's one file with a third of all lines, a few odd ones among them
            amount = "n/d" if i % 97 == 0 else f"{rng.randint(1, 9999) / 100:.2f}"
            out.append((f"O-{i}", str(rng.randint(1, 50)), "2", amount, None, "completed", "2025-02-10", "2_2025_02_sales.csv"))
        else:
            seller = rng.randint(3, 200)
            out.append((f"O-{i}", str(rng.randint(1, 50)), "1", "5.00", None, rng.choice(["completed", "cancelled"]),
                        "2025-03-01", f"{seller}_2025_03_sales.csv"))
    return out


def bronze(spark):
    schema = ("order_id string, product_id string, quantity string, amount string, discount string, status string, "
              "sale_date string, _source_file string")
    df = spark.createDataFrame(lines(), schema).repartition(4)
    return df.withColumns(
        {
            "_seller_id": F.regexp_extract("_source_file", r"^(\d+)_", 1).cast("int"),
            "_ref_year": F.lit(2025),
            "_ref_month": F.regexp_extract("_source_file", r"_2025_(\d{2})_", 1).cast("int"),
        }
    )


def expected_revenue():
    valid = defaultdict(list)
    for order, product, qty, amount, _disc, status, day, file in lines():
        try:
            value = Decimal(amount)
        except Exception:
            continue
        seller = int(file.split("_")[0])
        valid[(order, int(product), int(qty), value, status, day, seller)].append(file)
    revenue = defaultdict(Decimal)
    for (order, _p, _q, value, status, _d, _s), files in valid.items():
        if status == "completed":
            month = int(min(files).split("_")[2])
            revenue[month] += value
    return len(valid), {m: float(round(v, 2)) for m, v in revenue.items()}


def test_hot_keys_give_exact_results(spark):
    raw = bronze(spark)
    typed = type_sales_rows(raw)
    valid = filter_valid_sales(typed)
    kept, revenue = expected_revenue()
    deduped = dedup_sales(valid)
    assert deduped.count() == kept
    hot = duplicate_groups(valid).filter(F.col("order_id") == "HOT-1").first()
    assert (hot["copies"], hot["files"], hot["kept_file"]) == (N // 3, 40, "1_2025_01_sales_part0.csv")
    empty = spark.createDataFrame([], "seller_id int, seller_name string, state string, created_on string")
    products = spark.createDataFrame([], "product_id int, product_name string, category string, unit string")
    attrs = silver_with_attributes(raw, empty, products, F.current_timestamp())
    fact = gold_fact_from_attributes(attrs, F.current_timestamp())
    got = {r["ref_month"]: r["total_revenue"] for r in reports.monthly_revenue(fact).collect()}
    assert got == revenue
    funnel = audit.row_funnel(typed, attrs).first()
    assert funnel["rows_in"] == N and funnel["kept"] == kept
    assert funnel["rows_in"] == funnel["rejected"] + funnel["duplicates"] + funnel["kept"]

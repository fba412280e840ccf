"""Laws that hold for any input: funnel arithmetic, idempotent dedup and merge, partition independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import normalized_rows
from tidemark.operators import audit
from tidemark.operators.cleanse import dedup_sales, duplicate_groups, filter_valid_sales, type_sales_rows

# Raw text values, valid and odd, drawn for each field (made up for the tests).
ORDER = st.sampled_from(["A1", "A1 ", "A2", "B7", None, ""])
PRODUCT = st.sampled_from(["1", " 2", "3", "x", "4.0", None])
QUANTITY = st.sampled_from(["1", "2", "0", "-1", "two", None])
AMOUNT = st.sampled_from(["10.00", "10.0", "5.50", "-3", "NaN", "12,50", None])
DISCOUNT = st.sampled_from(["0.00", "1.50", "99", None, "n/d"])
STATUS = st.sampled_from(["completed", " Completed ", "cancelled", "shipped", "refunded", None])
DATE = st.sampled_from(["2025-01-10", "2025-02-30", "2025-1-5", "2024-12-31", None])
FILE = st.sampled_from(["1_2025_01_sales.csv", "1_2025_01_sales_v2.csv", "2_2025_02_sales.csv"])

LINE = st.tuples(ORDER, PRODUCT, QUANTITY, AMOUNT, DISCOUNT, STATUS, DATE, FILE)
SCHEMA = (
    "order_id string, product_id string, quantity string, amount string, discount string, status string, "
    "sale_date string, _source_file string"
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def bronze(spark, lines):
    df = spark.createDataFrame(lines, SCHEMA)
    seller = F.regexp_extract("_source_file", r"^(\d+)_", 1).cast("int")
    return df.withColumns(
        {
            "_seller_id": seller,
            "_ref_year": F.lit(2025),
            "_ref_month": F.regexp_extract("_source_file", r"_(\d{2})_sales", 1).cast("int"),
        }
    )


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_funnel_law_and_idempotent_dedup(spark, lines):
    typed = type_sales_rows(bronze(spark, lines))
    valid = filter_valid_sales(typed)
    kept = dedup_sales(valid)
    silver = kept.withColumns({"late_arriving": F.lit(False)})
    funnel = audit.row_funnel(typed, silver).first()
    assert funnel["rows_in"] == len(lines)
    assert funnel["rows_in"] == funnel["rejected"] + funnel["duplicates"] + funnel["kept"]
    assert normalized_rows(dedup_sales(kept).collect()) == normalized_rows(kept.collect())
    groups = duplicate_groups(valid).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert groups == funnel["duplicates"]


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_dedup_independent_of_partitioning(spark, lines, parts):
    valid = filter_valid_sales(type_sales_rows(bronze(spark, lines)))
    once = normalized_rows(dedup_sales(valid).collect())
    again = normalized_rows(dedup_sales(valid.repartition(parts)).collect())
    assert once == again

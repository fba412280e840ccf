"""How often lines move between tasks on their way into the facts, and that this doesn't change the result.

The lines, files and registers are made up for the test.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.cleanse import dedup_sales, silver_of_files, silver_with_attributes, valid_lines_of
from tidemark.operators.ingest import bronze_rows, digests_of_files, lines_digest, lines_near
from tidemark.plans import catalog

LINES = "file_name string, order_id string, product_id string, quantity string, amount string, discount string, status string, sale_date string"


@pytest.fixture
def landed(spark):
    """(lines, files, sellers, products): repeats in and across files and periods, a file listed twice and unregistered ids."""
    files = [(f"{seller}_2025_{month:02d}_sales.csv", seller, 2025, month) for seller in (1, 2, 3) for month in (1, 2)]
    lines = [
        (name, f"O-{n % 7}", str(n % 4), "1", f"{n % 3}.50", None if n % 5 == 0 else f"0.{n % 5}", "completed", f"2025-0{n % 2 + 1}-05")
        for name, *_ in files
        for n in range(60)
    ]
    return (
        spark.createDataFrame([*lines, ("9_2025_01_sales.csv", "O-1", "1", "1", "1.00", None, "completed", "2025-01-05")], LINES),
        spark.createDataFrame([*files, files[0]], "file_name string, seller_id int, ref_year int, ref_month int"),
        spark.createDataFrame([(1, "SP"), (2, None)], "seller_id int, state string"),
        spark.createDataFrame([(1, "Pen", "Office"), (2, None, "Toys")], "product_id int, product_name string, category string"),
    )


@pytest.fixture
def no_broadcast(spark):
    """Joins as they run on tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def steps_of_lines(df) -> list[str]:
    """The names of the plan's steps above its first input, which is the table of lines."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    found = [re.match(r"([ :+*()0-9-]*)(\w+)", line).groups() for line in out.getvalue().splitlines() if line and not line.startswith("=")]
    at = next(i for i, (_, name) in enumerate(found) if name in ("Scan", "FileScan"))
    depth, steps = len(found[at][0]), []
    for indent, name in reversed(found[:at]):
        if len(indent) < depth:
            depth = len(indent)
            steps.append(name)
    return steps


def test_lines_move_twice_into_silver(spark, landed, no_broadcast):
    lines, files, sellers, products = landed
    now = F.lit("2025-03-01")
    silver = silver_of_files(lines, files, sellers, products, now)
    assert steps_of_lines(silver).count("Exchange") == 2
    expected = silver_with_attributes(bronze_rows(lines, files, now), sellers, products, now)
    rows = [sorted(map(str, df.select(*expected.columns).collect())) for df in (silver, expected)]
    assert rows[0] == rows[1] and len(rows[0]) > 100


def test_lines_are_not_sorted_to_meet_their_file(spark, landed, no_broadcast):
    lines, files, *_ = landed
    valid = valid_lines_of(lines, files, F.lit("2025-03-01"))
    assert "Sort" not in steps_of_lines(valid)
    for survivor in ("first_file", "max_discount"):
        whole, stepwise = dedup_sales(valid, survivor), dedup_sales(dedup_sales(valid, along=("source_file",)), survivor)
        assert sorted(map(str, whole.collect())) == sorted(map(str, stepwise.collect()))


@pytest.mark.parametrize("query", [catalog.dedup_max_discount, catalog.duplicate_groups_report])
def test_queries_over_valid_lines_hold_only_the_file_list(spark, data_dir, no_broadcast, query):
    steps = steps_of_lines(query(spark, str(data_dir / "sf0.001")))
    assert "ShuffledHashJoin" in steps and "SortMergeJoin" not in steps


def test_lines_of_other_periods_are_dropped_before_the_join(spark, landed):
    lines, files, *_ = landed
    names = ("1_2025_01_sales.csv", "2_2025_02_sales_v2_sales.csv")
    resent = spark.createDataFrame([(names[1], *["1"] * 7), ("notes_2025_01.csv", *["1"] * 7), (None, *["1"] * 7)], LINES)
    batch = spark.createDataFrame([(names[0], 1, 2025, 1)], files.schema)
    near = lines_near(lines.union(resent), batch)
    assert {r[0] for r in near.select("file_name").distinct().collect()} == {f"{seller}_2025_01_sales.csv" for seller in (1, 2, 3, 9)}
    later = spark.createDataFrame([(names[1], 2, 2025, 2)], files.schema)
    assert lines_near(resent, later).count() == 1
    assert lines_near(lines, batch.limit(0)).count() == 0


def test_lines_are_summed_up_before_their_files_are_compared(spark, landed, no_broadcast):
    lines, files, *_ = landed
    digests = digests_of_files(lines, files)
    steps = steps_of_lines(digests)
    assert steps.index("HashAggregate") < steps.index("Exchange")
    whole = bronze_rows(lines, files, F.lit(None)).groupBy(F.col("_source_file").alias("file_name")).agg(lines_digest().alias("digest"))
    assert sorted(map(tuple, digests.collect())) == sorted(map(tuple, whole.collect()))

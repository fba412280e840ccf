"""Physical plans: pushed filters, pruned partitions, map-side combining, broadcasts, no Python on rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tidemark.operators import audit, ingest
from tidemark.plans import catalog


def plan_of(df) -> str:
    """The formatted physical plan, as explain() prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def no_broadcast(spark):
    """Joins as they run on tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_silver_plan_stays_in_the_jvm(spark, folder):
    plan = plan_of(catalog.silver_transform(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    assert "partial_min" in plan
    assert "BroadcastHashJoin" in plan


def test_row_rules_reach_the_scan(spark, folder):
    """Nothing stands between the line table and the row rules, so filters and columns are pruned by the Parquet reader."""
    plan = plan_of(catalog.monthly_revenue(spark, folder))
    assert "PushedFilters: [IsNotNull(file_name), IsNotNull(order_id)" in plan or "IsNotNull(order_id)" in plan.split("ReadSchema")[0]
    assert "CollectMetrics" not in plan and "REPARTITION" not in plan
    assert all("note" not in part.split("\n")[0] for part in plan.split("ReadSchema:")[1:])


def steps_after_range(df) -> list[str]:
    """The names of the plan's steps from its one Range upwards."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = [re.match(r"([ :+*()0-9-]*)(\w+)", line).groups() for line in out.getvalue().splitlines() if line and not line.startswith("=")]
    at = next(i for i, (_, name) in enumerate(lines) if name == "Range")
    depth, steps = len(lines[at][0]), []
    for indent, name in reversed(lines[:at]):
        if len(indent) < depth:
            depth = len(indent)
            steps.append(name)
    return steps


def test_lines_are_counted_before_they_move(spark, no_broadcast):
    """Files are joined with their line counts, not with each of their lines."""
    lines = spark.range(100).selectExpr("concat(id % 7, '.csv') file_name")
    files = spark.createDataFrame([("1.csv", 15, 1), ("1.csv", 14, 2), ("9.csv", 3, 1), ("3.csv", 14, 1)], "file_name string, row_count long, processed_at long")
    found = audit.ledger_reconciliation(files, files.filter("file_name != '3.csv'").dropDuplicates(["file_name"]), lines)
    for joined in (found, ingest.line_counts(lines, files)):
        steps = steps_after_range(joined)
        assert steps.index("HashAggregate") < steps.index("Exchange")
    assert sorted(map(tuple, found.collect())) == [("1.csv", 2, True, 14, 15), ("3.csv", 1, False, 14, None), ("9.csv", 1, True, 3, 0)]

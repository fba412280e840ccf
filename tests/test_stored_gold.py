"""What is read of a stored gold fact: orders by Bloom filters, trailing figures by changed periods; full runs over CSV files."""

from __future__ import annotations

from decimal import Decimal

import pytest

from compare import normalized_rows
from tidemark.operators import reports
from tidemark.plans import catalog


def scanned_rows(df):
    """Rows that the scan handed on after it skipped row groups."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture()
def plain_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def exact_figures(fact):
    """The trailing figures from all lines, in plain Python."""
    rows = fact.select("ref_year", "ref_month", "seller_id", "product_id", "order_id", "amount", "status").collect()
    out = {}
    for end in {(r[0], r[1]) for r in rows}:
        near = [r for r in rows if 0 <= (end[0] * 12 + end[1]) - (r[0] * 12 + r[1]) < 12]
        revenue = sum((r["amount"] for r in near if r["status"] == "completed"), Decimal(0))
        distinct = [len({r[2] for r in near}), len({r[3] for r in near}), len({(r[2], r[4]) for r in near})]
        out[end] = (len(near), round(revenue + Decimal("1e-9"), 2), *distinct)
    return out


def check_figures(figures, fact):
    exact, rows = exact_figures(fact), figures.collect()
    assert {(r[0], r[1]) for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        expected = exact[r[0], r[1]]
        assert (r["total_records"], r["total_revenue"]) == expected[:2]
        for estimate, count in zip(r[4:], expected[2:]):
            assert abs(estimate - count) <= 0.05 * count


def test_trailing_figures_are_exact_or_close(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    check_figures(catalog.trailing_year_metrics(spark, folder), catalog.gold_star_build(spark, folder))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_csv_run_and_commissions(spark, data_dir, folder):
    """The fact holds each sale of the loaded lines once, and commissions follow exact decimals."""
    path = str(data_dir / folder)
    fact = catalog.csv_full_run(spark, path)
    lines = catalog.dedup_sales(catalog.filter_valid_sales(catalog.type_sales_rows(catalog.csv_landing_ingest(spark, path))))
    assert normalized_rows(fact.select(lines.columns).collect()) == normalized_rows(lines.collect())

    sellers = catalog.csv_register_load(spark, path)
    statement = reports.seller_commissions(fact, sellers).collect()
    names = {r["seller_id"]: r["seller_name"] for r in sellers.collect()}
    sums = {}
    for r in fact.filter("status = 'completed'").collect():
        key = r["seller_id"], r["ref_year"], r["ref_month"]
        sums[key] = sums.get(key, Decimal(0)) + r["amount"]
    assert {(r["seller_id"], r["ref_year"], r["ref_month"]) for r in statement} == set(sums) and len(statement) == len(sums)
    for r in statement:
        assert r["seller_name"] == names.get(r["seller_id"], "Unknown")
        if r["commission_pct"] is None:
            assert r["commission"] is None
        else:
            exact = sums[r["seller_id"], r["ref_year"], r["ref_month"]] * r["commission_pct"] / 100
            assert r["commission"] == float(exact.quantize(Decimal("0.01"), "ROUND_HALF_UP"))

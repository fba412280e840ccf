"""End-to-end results on the hand-written landing folder, checked value by value."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

import golden
from tidemark.operators import reports
from tidemark.plans import catalog


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden-landing")
    extra = {
        "load_ledger": spark.createDataFrame(
            [("1_2025_01_sales.csv", 1, 2025, 1, 10, golden.RUN_TS)],
            "file_name string, seller_id long, ref_year int, ref_month int, row_count long, processed_at timestamp",
        ),
        "stage_runs": spark.createDataFrame(
            [], "task_run_id long, run_id long, job_id long, stage string, attempt int, "
            "started_at timestamp, ended_at timestamp, status string, error_message string"
        ),
    }
    return golden.write_tables(spark, root, extra)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_file_outcomes(spark, folder):
    outcomes = dict(rows(catalog.classify_landing_files(spark, folder), "file_name", "outcome"))
    assert outcomes["abc_2025_99_sales.csv"] == "invalid_filename_pattern"
    assert outcomes["1_2025_13_sales.csv"] == "invalid_filename_pattern"
    assert outcomes["2_2025_03_sales.csv"] == "missing_required_columns"
    assert "notes.txt" not in outcomes and "dim_seller.csv" not in outcomes
    assert sum(1 for v in outcomes.values() if v == "valid") == 7


def test_row_funnel(spark, folder):
    funnel = catalog.row_funnel(spark, folder).first().asDict()
    assert funnel == {"rows_in": 18, "rejected": 6, "duplicates": 2, "kept": 10, "late": 1, "completed": 7}


def test_dedup_survivors(spark, folder):
    first = catalog.dedup_sales_query(spark, folder).filter("order_id = 'A1'").first()
    best = catalog.dedup_max_discount(spark, folder).filter("order_id = 'A1'").first()
    assert float(first["discount"]) == 5.0 and first["source_file"] == "1_2025_01_sales.csv"
    assert float(best["discount"]) == 20.0 and best["source_file"] == "1_2025_01_sales_v2.csv"


def test_dimensions(spark, folder):
    sellers = rows(catalog.seller_dimension(spark, folder), "seller_id", "seller_name", "is_unregistered")
    assert sellers == [(1, "Ana Silva", False), (2, "Bruno Costa", False), (3, "Unknown", True), (4, "Carla Dias", False)]
    products = catalog.product_dimension(spark, folder)
    assert products.count() == 7
    assert rows(products.filter("is_unregistered"), "product_id") == [(10,), (25,)]


def test_monthly_revenue_and_ticket(spark, folder):
    assert rows(catalog.monthly_revenue(spark, folder), "ref_year", "ref_month", "total_revenue", "total_orders") == [
        (2025, 1, 380.0, 3),
        (2025, 2, 320.0, 2),
        (2025, 4, 160.0, 2),
    ]
    assert catalog.average_ticket(spark, folder).first()["avg_ticket"] == 122.86


def test_top_products(spark, folder):
    by_revenue = [tuple(r) for r in catalog.top_products_by_revenue(spark, folder).collect()]
    assert by_revenue == [
        (1, "Blue Pen", 200.0),
        (3, "Usb Cable", 200.0),
        (10, None, 120.0),
        (2, "Notebook", 100.0),
        (4, "Mouse", 100.0),
    ]
    by_quantity = [tuple(r) for r in catalog.top_products_by_quantity(spark, folder).collect()]
    assert by_quantity == [(10, None, 6), (25, None, 5), (3, "Usb Cable", 4), (5, "Desk Lamp", 3), (1, "Blue Pen", 2)]


def test_seller_reports(spark, folder):
    top = [tuple(r) for r in catalog.top_sellers_by_revenue(spark, folder).collect()]
    assert top == [(1, "Ana Silva", 600.0), (2, "Bruno Costa", 200.0), (3, "Unknown", 60.0)]
    assert rows(catalog.seller_recurrence(spark, folder), "tipo", "quantidade") == [("Novo", 1), ("Recorrente", 2)]
    assert tuple(catalog.cancellation_rate(spark, folder).first()) == (10, 1, 10.0)
    by_state = [tuple(r) for r in catalog.revenue_by_state(spark, folder).collect()]
    assert by_state == [("SP", 600.0), ("RJ", 200.0), (None, 60.0)]


def test_inactive_sellers(spark, folder):
    fact = catalog.gold_star_build(spark, folder)
    dim = catalog.seller_dimension(spark, folder)
    got = [tuple(r) for r in reports.inactive_sellers(fact, dim, date.fromisoformat(golden.AS_OF)).collect()]
    assert got == [(2, "Bruno Costa", date(2025, 2, 7), 82)]


def test_month_over_month_and_drops(spark, folder):
    mom = [tuple(r) for r in catalog.seller_mom_change(spark, folder).collect()]
    assert mom == [
        (1, 2025, 2, 200.0, 300.0, -33.33),
        (1, 2025, 4, 100.0, 200.0, -50.0),
        (2, 2025, 2, 120.0, 80.0, 50.0),
    ]
    drops = [tuple(r) for r in catalog.consecutive_revenue_drops(spark, folder).collect()]
    assert drops == [(1, 2025, 4, 100.0, 200.0, 300.0)]
    assert catalog.consecutive_drops_contiguous(spark, folder).count() == 0
    contiguous = [tuple(r) for r in catalog.seller_mom_contiguous(spark, folder).collect()]
    assert contiguous == [(1, 2025, 2, 200.0, 300.0, -33.33), (2, 2025, 2, 120.0, 80.0, 50.0)]


def test_run_metrics(spark, folder):
    m = catalog.run_metrics(spark, folder).first()
    assert (m["total_records"], m["distinct_sellers"], m["distinct_products"]) == (10, 3, 7)
    assert (m["earliest_sale"], m["latest_sale"]) == (date(2025, 1, 5), date(2025, 4, 20))
    assert (m["total_revenue"], m["avg_ticket"], m["cancel_pct"]) == (860.0, 122.86, 10.0)


def test_quality_checks_and_gate(spark, folder):
    checks = {r["check"]: (r["result"], r["status"]) for r in catalog.quality_monitor(spark, folder).collect()}
    assert checks["min_rows_gold_fact_sales"] == (10.0, "FAIL_CRITICAL")
    assert checks["registered_sellers_coverage_pct"] == (90.0, "PASS")
    assert checks["sale_dates_in_valid_range"][1] == "PASS"
    assert sum(1 for _, s in checks.values() if s == "PASS") == 6
    gate = catalog.quality_gate(spark, folder).first()
    assert gate["passed"] is False and list(gate["blocked"]) == ["min_rows_gold_fact_sales"]


def test_quarantine_matches_funnel(spark, folder):
    bad = catalog.quarantine_bad_rows(spark, folder)
    assert bad.count() == 6
    rules = {r["order_id"]: list(r["failed_rules"]) for r in bad.filter(F.col("order_id").isNotNull()).collect()}
    assert rules["A4"] == ["product_id_invalid"]
    assert rules["A8"] == ["sale_date_invalid"]
    assert rules["A7"] == ["status_invalid"]


def test_new_files_against_ledger(spark, folder):
    new = {r["file_name"] for r in catalog.select_new_files_query(spark, folder).collect()}
    assert "1_2025_01_sales.csv" not in new and len(new) == 6
    ledger = {r["filename"]: r["row_count"] for r in catalog.ingest_ledger_rows(spark, folder).collect()}
    assert ledger["1_2025_01_sales_v2.csv"] == 1 and ledger["2_2025_01_sales.csv"] == 2

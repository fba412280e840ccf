"""Ingestion into a store: exactly once, recovery after a stop, full refresh, publication gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from tidemark.plans import stages
from tidemark.plans.store import Store, new_batch_id


@pytest.fixture()
def landing(spark):
    return golden.manifest(spark), golden.sale_rows(spark)


@pytest.fixture()
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def lines_per_file(store):
    return {r["_source_file"]: r["n"] for r in store.bronze().groupBy("_source_file").agg(F.count("*").alias("n")).collect()}


def test_second_run_loads_nothing(store, landing):
    files, rows = landing
    first = stages.run_bronze(store, files, rows, golden.RUN_TS)
    assert (first.files_loaded, first.files_rejected) == (7, 3)
    assert store.bronze().count() == 18
    second = stages.run_bronze(store, files, rows, golden.RUN_TS)
    assert second.files_loaded == 0
    assert store.bronze().count() == 18
    assert store.rejected().count() == 6
    assert store.ledger().count() == 7


def test_restart_after_stop_neither_doubles_nor_loses(store, landing):
    files, rows = landing
    stopped = new_batch_id()
    new = stages.plan_new_files(store, files, stopped)
    stages.stage_bronze_batch(store, new, rows, golden.RUN_TS, stopped)
    assert store.bronze() is None
    stages.run_bronze(store, files, rows, golden.RUN_TS)
    expected = {r["file_name"]: r["n"] for r in rows.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    got = lines_per_file(store)
    assert got == {k: v for k, v in expected.items() if k in got}
    assert set(got) == {f for f in expected if f not in ("2_2025_03_sales.csv",)}
    assert store.ledger().groupBy("filename").count().filter("count > 1").count() == 0


def test_full_refresh_discards_history(store, landing):
    files, rows = landing
    stages.run_bronze(store, files, rows, golden.RUN_TS)
    stages.run_bronze(store, files, rows, golden.RUN_TS)
    stages.full_refresh(store, files, rows, golden.RUN_TS)
    assert store.bronze().count() == 18
    assert store.rejected().count() == 3
    assert store.ledger().count() == 7


def test_quarantine_holds_bad_lines_once(store, landing):
    files, rows = landing
    stages.run_bronze(store, files, rows, golden.RUN_TS)
    stages.run_bronze(store, files, rows, golden.RUN_TS)
    assert store.quarantine().count() == 6


def test_command_line_run_reports_a_blocked_gate(spark, tmp_path):
    from tidemark.__main__ import main

    folder = golden.write_tables(spark, tmp_path / "landing")
    assert main(["run", "--landing", folder, "--store", str(tmp_path / "cli-store")]) == 2
    assert main(["bronze", "--landing", folder, "--store", str(tmp_path / "cli-store")]) == 0

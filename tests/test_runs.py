"""Runs over a whole folder: complete gold, nothing new to load, and what a full refresh leaves."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans import catalog, stages
from tidemark.plans.store import Store
from tidemark.session import scratch_path, shared_folder
from tidemark.sources.landing import valid_files
from tidemark.sources.tables import Landing


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def all_loaded(spark, folder):
    """A folder in which the ledger names every valid file."""
    landing, path = Landing(spark, folder), scratch_path(spark, "all-loaded")
    for name in ("landing_files", "sale_rows", "seller_register", "product_register", "stage_runs"):
        landing.table(name).write.parquet(f"{path}/{name}.parquet")
    ledger = valid_files(landing.files).select(
        "file_name",
        F.col("seller_id").cast("bigint"),
        F.col("ref_year").cast("int"),
        F.col("ref_month").cast("int"),
        F.lit(1).cast("bigint").alias("row_count"),
        F.current_timestamp().alias("processed_at"),
    )
    ledger.write.parquet(f"{path}/load_ledger.parquet")
    return path


def test_published_gold_has_every_line(spark, folder, monkeypatch):
    stores = []
    monkeypatch.setattr(catalog, "Store", lambda *a: stores.append(Store(*a)) or stores[-1])
    assert catalog.end_to_end_run(spark, folder).count() == 7
    published, rebuilt = stores[0].gold("gold_fact_sales"), catalog.gold_star_build(spark, folder)
    columns = [c for c in rebuilt.columns if not c.endswith("_ts")]
    assert published.count() == rebuilt.count() > 0
    assert published.select(columns).exceptAll(rebuilt.select(columns)).isEmpty()


def test_nothing_new_gives_empty_results(spark, folder, all_loaded):
    for query in (catalog.bronze_ingest, catalog.restart_after_stop):
        empty = query(spark, all_loaded)
        assert empty.count() == 0
        assert empty.dtypes == query(spark, folder).dtypes
    assert catalog.end_to_end_run(spark, all_loaded).count() == 7


def test_refresh_keeps_gold_and_last_publication_wins(spark, folder):
    landing, store = Landing(spark, folder), Store(spark, scratch_path(spark, "keeps"))
    now = datetime(2025, 6, 1)
    for run_id in ("b", "a"):
        spark.range(1).write.parquet(store.gold_path(run_id, "gold_dim_date"))
        store.publish_gold(run_id, now)
    assert store.published_run() == "a"
    stages.full_refresh(store, landing.files, landing.rows, now)
    assert store.published_run() == "a" and store.gold("gold_dim_date").count() == 1


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(Session())

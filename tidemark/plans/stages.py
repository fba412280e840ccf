"""The four stages, bronze, silver, gold and quality monitor, as re-runnable jobs on a Store.

Each stage reads stored tables and writes stored tables, so a scheduler can
retry any of them. Gold is staged under its run id and published only when
the quality gate passes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import audit, model, quality, reports
from tidemark.operators.cleanse import (
    build_silver,
    clean_product_register,
    clean_seller_register,
    filter_valid_sales,
    quarantine_rows,
    type_sales_rows,
)
from tidemark.operators.ingest import bronze_rows, ledger_rows, lines_digest, lines_near, reject_log_rows, select_new_files
from tidemark.operators.layout import write_by_period
from tidemark.plans import store as st
from tidemark.plans.store import Store, new_batch_id
from tidemark.sources.landing import classified_landing
from tidemark.schemas import OUTCOME_VALID


# Threads submitting the gold stage's report writes side by side.
REPORT_WRITERS = 4


def utc_now() -> datetime:
    """The current UTC time to whole seconds, as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class BronzeResult:
    batch_id: str
    files_loaded: int
    files_rejected: int


def plan_new_files(store: Store, landing_files: DataFrame, batch_id: str) -> DataFrame:
    """Fix the batch's file list: valid files not in the ledger, stored under the batch id.

    Storing the list makes the lines and the ledger rows name exactly the
    same files, even if the folder changes during the run.
    """
    valid = classified_landing(landing_files).filter(F.col("outcome") == OUTCOME_VALID)
    new = select_new_files(valid, store.ledger()).select(
        "file_name", "landed_at", "header", "seller_id", "ref_year", "ref_month"
    )
    path = f"{store.path(st.BATCH_FILES)}/{batch_id}"
    new.write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)


#: The lines of a landing folder, or a function that reads those of the files given to it.
SaleRows = DataFrame | Callable[[DataFrame], DataFrame]


def stage_bronze_batch(
    store: Store, new_files: DataFrame, sale_rows: SaleRows, run_ts: datetime, batch_id: str
) -> None:
    """Write the lines of the batch's files, and their bad lines to quarantine, not yet committed.

    The quarantine reads the batch back from its own bronze folder, so it
    holds exactly the stored lines. Until the batch is committed, neither is
    visible to readers.
    """
    lines = sale_rows(new_files) if callable(sale_rows) else lines_near(sale_rows, new_files)
    rows = bronze_rows(lines, new_files, run_ts)
    store.append(st.BRONZE, rows.withColumn("_batch_id", F.lit(batch_id)), partition_by=("_batch_id",))
    stored = store.bronze_of([batch_id])
    if stored is None:
        return
    bad = quarantine_rows(stored, run_ts)
    store.append(st.QUARANTINE, bad.withColumn("_batch_id", F.lit(batch_id)), partition_by=("_batch_id",))


def record_bronze_batch(store: Store, new_files: DataFrame, run_ts: datetime, batch_id: str) -> None:
    """Write the batch's ledger rows, with the count and digest of the lines actually stored; visible once committed."""
    stored = store.bronze_of([batch_id])
    if stored is None:
        counts = new_files.select("file_name", F.lit(0).cast("bigint").alias("row_count"), F.lit(st.NO_LINES).alias("lines_digest"))
    else:
        of_file = stored.groupBy(F.col("_source_file").alias("file_name"))
        counts = of_file.agg(F.count(F.lit(1)).alias("row_count"), lines_digest().alias("lines_digest"))
    digests = counts.select(F.col("file_name").alias("filename"), "lines_digest")
    rows = ledger_rows(new_files, counts.drop("lines_digest"), run_ts).withColumn("batch_id", F.lit(batch_id))
    store.append(st.LEDGER, rows.join(digests, "filename", "left").fillna(st.NO_LINES, ["lines_digest"]))


def run_bronze(
    store: Store,
    landing_files: DataFrame,
    sale_rows: SaleRows,
    run_ts: datetime | None = None,
    batch_id: str | None = None,
    stream: str | None = None,
    epoch: int | None = None,
) -> BronzeResult:
    """Log rejected files, load every new valid file once and record it in the ledger.

    Lines, quarantined lines, reject rows and ledger rows are written first
    and the commit row last: a run that stops anywhere before the commit
    leaves nothing visible, and the next run loads those files again. The
    commit also names the stream and epoch that the batch came from, if any.
    """
    run_ts = run_ts or utc_now()
    batch_id = batch_id or new_batch_id()
    classified = classified_landing(landing_files)
    rejected = classified.filter(F.col("outcome") != OUTCOME_VALID)
    store.append(st.REJECTED, reject_log_rows(rejected, run_ts).withColumn("_batch_id", F.lit(batch_id)))
    new = plan_new_files(store, landing_files, batch_id)
    stage_bronze_batch(store, new, sale_rows, run_ts, batch_id)
    record_bronze_batch(store, new, run_ts, batch_id)
    store.commit(batch_id, run_ts, stream, epoch)
    return BronzeResult(batch_id, new.count(), rejected.count())


def full_refresh(
    store: Store, landing_files: DataFrame, sale_rows: SaleRows, run_ts: datetime | None = None
) -> BronzeResult:
    """Opt-in reset: a new generation with empty bronze, ledger, logs and metrics, then a full reload."""
    run_ts = run_ts or utc_now()
    store.new_generation(run_ts)
    return run_bronze(store, landing_files, sale_rows, run_ts)


def write_registers(store: Store, run_id: str, seller_register: DataFrame, product_register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean both registers and store them under a silver run; the stored tables."""
    clean = {st.SILVER_SELLERS: clean_seller_register(seller_register), st.SILVER_PRODUCTS: clean_product_register(product_register)}
    for table, register in clean.items():
        register.write.mode("overwrite").parquet(store.silver_path(run_id, table))
    return tuple(store.spark.read.parquet(store.silver_path(run_id, table)) for table in clean)


def run_silver(
    store: Store,
    seller_register: DataFrame,
    product_register: DataFrame,
    run_ts: datetime | None = None,
    survivor: str = "first_file",
) -> dict[str, int]:
    """Build the silver fact and the cleaned registers from committed bronze, and publish them together.

    Readers keep the silver before until the new one is complete. The row
    funnel is counted on what is stored, appended to the row funnel table and
    returned.
    """
    run_ts = run_ts or utc_now()
    batches = store.committed_batches()
    bronze = store.bronze()
    if bronze is None:
        raise RuntimeError("no committed bronze batch to transform")
    run_id = new_batch_id()
    store.append(st.SILVER_BATCHES, batches.select(F.lit(run_id).alias("silver_run"), F.col("_batch_id").alias("batch_id")))
    sellers, products = write_registers(store, run_id, seller_register, product_register)
    write_by_period(build_silver(bronze, sellers, products, run_ts, survivor), store.silver_path(run_id, st.SILVER_FACT))
    store.publish_silver(run_id, run_ts)
    return record_row_funnel(store, run_ts)


def record_row_funnel(store: Store, run_ts: datetime) -> dict[str, int]:
    """Count the lines from bronze through quarantine to silver, and append the counts to the row funnel table.

    Counting stored tables gives the same figures however often a lost
    executor's tasks ran.
    """
    quarantine = store.quarantine()
    rows_in, rejected = store.bronze().count(), 0 if quarantine is None else quarantine.count()
    silver = store.read(st.SILVER_FACT)
    kept = silver.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("late_arriving")).alias("late"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    ).first()
    funnel = {"rows_in": rows_in, "rejected": rejected, "duplicates": rows_in - rejected - kept["kept"], **kept.asDict()}
    row = store.spark.createDataFrame(
        [(*funnel.values(), run_ts)],
        "rows_in long, rejected long, duplicates long, kept long, late long, completed long, recorded_at timestamp",
    )
    store.append(st.ROW_FUNNEL, row)
    return funnel


# Stored report tables of the gold stage and the operator that computes each.
def gold_reports(fact: DataFrame, seller_dim: DataFrame, as_of: date | Column | None) -> dict[str, DataFrame]:
    return {
        "gold_agg_monthly_revenue": reports.monthly_revenue(fact),
        "gold_top5_products_revenue": reports.top_products_by_revenue(fact),
        "gold_top5_products_qty": reports.top_products_by_quantity(fact),
        "gold_top5_sellers": reports.top_sellers_by_revenue(fact, seller_dim),
        "gold_revenue_by_state": reports.revenue_by_state(fact),
        "gold_inactive_sellers": reports.inactive_sellers(fact, seller_dim, as_of),
        "gold_seller_mom": reports.seller_mom_change(fact),
        "gold_consecutive_drops": reports.consecutive_revenue_drops(fact),
    }


def run_gold(
    store: Store,
    run_id: str,
    run_ts: datetime | None = None,
    as_of: date | None = None,
) -> None:
    """Stage the fact by file period, the seller, product and date dimensions and the eight reports under run_id."""
    run_ts = run_ts or utc_now()
    sellers, products = store.read(st.SILVER_SELLERS), store.read(st.SILVER_PRODUCTS)
    fact = model.enrich_sales(store.read(st.SILVER_FACT), sellers, products, run_ts)
    write_by_period(fact, store.gold_path(run_id, st.GOLD_FACT))
    write_dimensions_and_reports(store, run_id, store.gold(st.GOLD_FACT, run_id), as_of)


def write_dimensions_and_reports(store: Store, run_id: str, fact: DataFrame, as_of: date | None = None) -> None:
    """Store all of a gold run but the fact, from a fact that is stored already."""
    dims = {
        "gold_dim_seller": model.seller_dimension(store.read(st.SILVER_SELLERS), fact),
        "gold_dim_product": model.product_dimension(store.read(st.SILVER_PRODUCTS), fact),
    }
    write_concurrently({store.gold_path(run_id, name): df for name, df in dims.items()})
    seller_dim = store.spark.read.parquet(store.gold_path(run_id, "gold_dim_seller"))
    outputs = {"gold_dim_date": model.date_dimension_spanning(fact), **gold_reports(fact, seller_dim, as_of)}
    write_concurrently({store.gold_path(run_id, name): df for name, df in outputs.items()})


def write_concurrently(tables: dict[str, DataFrame], workers: int = REPORT_WRITERS) -> None:
    """Overwrite several independent tables, submitting their jobs from a few threads.

    Each report is small next to the fact it reads; running their jobs side
    by side keeps executors busy instead of idling between short jobs.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        path, df = item
        df.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        for _ in pool.map(write, tables.items()):
            pass


@dataclass
class MonitorResult:
    passed: bool
    blocked: list[str] = field(default_factory=list)


def run_monitor(
    store: Store,
    run_id: str,
    run_ts: datetime | None = None,
    publish: bool = True,
    checks: list[quality.Check] | None = None,
) -> MonitorResult:
    """Check the staged gold run as check_gold does, and publish it if it passes."""
    run_ts = run_ts or utc_now()
    outcome = check_gold(store, run_id, store.gold(st.GOLD_FACT, run_id), run_ts, checks)
    if publish:
        store.publish_gold(run_id, run_ts)
    return outcome


def check_gold(
    store: Store, run_id: str, fact: DataFrame, run_ts: datetime, checks: list[quality.Check] | None = None
) -> MonitorResult:
    """Evaluate the checks on a fact and the run's dimensions, log them and the run metrics, then gate.

    QualityGateError names the checks that are FAIL_CRITICAL or ERROR, after
    everything is logged.
    """
    tables = {
        "fact": fact,
        "sellers": store.gold("gold_dim_seller", run_id),
        "products": store.gold("gold_dim_product", run_id),
    }
    results = store.spark.createDataFrame(quality.collect_checks(tables, checks), quality.RESULT_SCHEMA)
    log = results.select(
        "position",
        "check",
        F.coalesce(F.col("result").cast("string"), F.col("error")).alias("result"),
        F.col("threshold").cast("string").alias("threshold"),
        "status",
        F.lit(run_ts).cast("timestamp").alias("ts"),
        F.lit(run_id).alias("run_id"),
    )
    store.append(st.QUALITY_LOG, log)
    store.append(st.RUN_METRICS, quality.run_metrics(fact, run_ts).withColumn("run_id", F.lit(run_id)))
    logged = store.read(st.QUALITY_LOG).filter(F.col("run_id") == run_id)
    gate = quality.quality_gate(logged).first()
    outcome = MonitorResult(bool(gate["passed"]), list(gate["blocked"]))
    if not outcome.passed:
        raise quality.QualityGateError(outcome.blocked)
    return outcome


def record_ingestion_metrics(
    store: Store,
    landing_files: DataFrame,
    bronze_batch: str,
    run_ts: datetime,
) -> None:
    """Append one row of ingestion figures for a committed bronze batch."""
    ledger = store.ledger().filter(F.col("batch_id") == bronze_batch)
    names = ledger.select(F.col("filename").alias("source_file"), F.lit(True).alias("is_new"))
    lines = filter_valid_sales(type_sales_rows(store.bronze())).join(names, "source_file", "left").fillna(False, ["is_new"])
    row = audit.ingestion_metrics(ledger, classified_landing(landing_files), lines)
    store.append(st.INGESTION_METRICS, row.withColumn("recorded_at", F.lit(run_ts).cast("timestamp")))


@dataclass
class RunSummary:
    run_id: str
    bronze: BronzeResult
    monitor: MonitorResult


def run_all(
    store: Store,
    landing_files: DataFrame,
    sale_rows: SaleRows,
    seller_register: DataFrame,
    product_register: DataFrame,
    run_ts: datetime | None = None,
    as_of: date | None = None,
    raise_on_block: bool = True,
    checks: list[quality.Check] | None = None,
) -> RunSummary:
    """Bronze, silver, gold and the monitor in order; gold is published only if the gate passes.

    A blocked gate raises QualityGateError (failing the job) unless
    raise_on_block is False, in which case the summary reports it.
    """
    run_ts = run_ts or utc_now()
    run_id = new_batch_id()
    loaded = run_bronze(store, landing_files, sale_rows, run_ts)
    run_silver(store, seller_register, product_register, run_ts)
    record_ingestion_metrics(store, landing_files, loaded.batch_id, run_ts)
    run_gold(store, run_id, run_ts, as_of)
    try:
        outcome = run_monitor(store, run_id, run_ts, checks=checks)
    except quality.QualityGateError as exc:
        if raise_on_block:
            raise
        outcome = MonitorResult(False, exc.blocked)
    return RunSummary(run_id, loaded, outcome)

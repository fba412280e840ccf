"""Named queries over a landing folder described as Parquet tables.

Each function takes a SparkSession and the folder holding the landing tables
(see ``tidemark.sources.tables``) and returns a DataFrame. They replay the
whole folder: every valid file is loaded (an empty ledger), the silver and
gold layers are derived, and the report is computed. Queries that store
tables (ingestion, layouts, the end-to-end run) write into a fresh folder
under the session's shared checkpoint folder and return what they read back.

Run times default to the arrival time of the last landed file, so a replay
of the same folder gives the same result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, layout, model, quality, reports, sketches, upsert
from tidemark.operators.cleanse import (
    clean_product_register,
    clean_seller_register,
    dedup_sales,
    duplicate_groups,
    filter_valid_sales,
    quarantine_rows,
    silver_of_files,
    type_sales_rows,
    valid_lines_of,
)
from tidemark.operators.ingest import bronze_rows, ledger_rows, line_counts, reject_log_rows, select_new_files
from tidemark.operators.file_groups import repeated_file_groups as groups_of_files
from tidemark.plans import merge, stages, trailing
from tidemark.plans import store as st
from tidemark.plans.store import Store, new_batch_id
from tidemark.schemas import GOLD_EXTRA_COLUMNS, GOLD_TYPES, LINEAGE_COLUMNS, OUTCOME_VALID, SALE_VALUE_COLUMNS, SILVER_COLUMNS
from tidemark.session import scratch_path
from tidemark.sources.landing import (
    classified_landing,
    discover_files,
    parse_file_names,
    rejected_files,
    valid_files,
)
from tidemark.sources.csv_folder import CsvFiles
from tidemark.sources.tables import Landing

BRONZE_COLUMNS = (*SALE_VALUE_COLUMNS, *LINEAGE_COLUMNS)
BRONZE_SCHEMA = ", ".join(
    [*(f"{c} string" for c in SALE_VALUE_COLUMNS)]
    + ["_seller_id int", "_ref_year int", "_ref_month int", "_source_file string", "_bronze_ts timestamp"]
)

#: Gold columns but the run times.
LASTING_COLUMNS = tuple(c for c in (*SILVER_COLUMNS, *GOLD_EXTRA_COLUMNS) if not c.endswith("_ts"))


# ------------------------------------------------------------------ shared chain


def replay_time(landing: Landing) -> Column:
    """The arrival time of the last landed file, as a scalar subquery."""
    return landing.files.agg(F.max("landed_at")).scalar()


def replay_time_value(landing: Landing) -> datetime:
    """The arrival time of the last landed file, for jobs that stamp stored rows."""
    return landing.files.agg(F.max("landed_at")).first()[0]


def _bronze(landing: Landing, run_ts: Column | datetime | None = None) -> DataFrame:
    """Every line of every valid file, as a full reload would store it."""
    ts = run_ts if run_ts is not None else replay_time(landing)
    return bronze_rows(landing.rows, valid_files(landing.files), ts)


def _registers(landing: Landing) -> tuple[DataFrame, DataFrame]:
    return clean_seller_register(landing.seller_register), clean_product_register(landing.product_register)


def _valid_lines(landing: Landing) -> DataFrame:
    """The valid lines of every valid file, partitioned by file."""
    return valid_lines_of(landing.rows, valid_files(landing.files), replay_time(landing))


def _silver_attrs(landing: Landing) -> DataFrame:
    return silver_of_files(landing.rows, valid_files(landing.files), *_registers(landing), replay_time(landing))


def _silver(landing: Landing) -> DataFrame:
    return _silver_attrs(landing).select(*SILVER_COLUMNS)


def _gold(landing: Landing) -> DataFrame:
    return model.gold_fact_from_attributes(_silver_attrs(landing), replay_time(landing))


def _seller_dim(landing: Landing, silver: DataFrame | None = None) -> DataFrame:
    sellers, _ = _registers(landing)
    return model.seller_dimension(sellers, silver if silver is not None else _silver(landing))


def _product_dim(landing: Landing, silver: DataFrame | None = None) -> DataFrame:
    _, products = _registers(landing)
    return model.product_dimension(products, silver if silver is not None else _silver(landing))


def _landing(spark: SparkSession, sf_dir: str) -> Landing:
    return Landing(spark, sf_dir)


# ------------------------------------------------------------------ landing files


def discover_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing files ingestion considers: names ending in '.csv', register files excluded."""
    return discover_files(_landing(spark, sf_dir).files).select("file_name")


def parse_file_names_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seller, year and month taken from each candidate file name (NULL when it does not match)."""
    files = discover_files(_landing(spark, sf_dir).files)
    return parse_file_names(files).select("file_name", "seller_id", "ref_year", "ref_month")


def classify_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each candidate file's outcome: valid, or the first reason it is rejected."""
    return classified_landing(_landing(spark, sf_dir).files).select("file_name", "outcome")


def rejected_file_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reject-log rows of a run: file, reason and run time."""
    landing = _landing(spark, sf_dir)
    return reject_log_rows(rejected_files(landing.files), replay_time(landing))


def select_new_files_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid files not yet recorded in the load ledger."""
    landing = _landing(spark, sf_dir)
    new = select_new_files(valid_files(landing.files), landing.ledger)
    return new.select("file_name", "seller_id", "ref_year", "ref_month")


def ingest_ledger_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ledger rows recording each newly loaded file with its line count."""
    landing = _landing(spark, sf_dir)
    new = select_new_files(valid_files(landing.files), landing.ledger)
    return ledger_rows(new, line_counts(landing.rows, new), replay_time(landing))


def file_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days from the end of each valid file's period to its arrival."""
    return audit.file_arrival_delays(valid_files(_landing(spark, sf_dir).files))


def ledger_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ledger entries recorded twice, gone from the folder, or whose line count changed."""
    landing = _landing(spark, sf_dir)
    return audit.ledger_reconciliation(landing.ledger, landing.files, landing.rows)


def resend_file_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines kept, dropped and added by each re-sent file against the file it replaces."""
    landing = _landing(spark, sf_dir)
    return audit.resend_file_changes(valid_files(landing.files), landing.rows)


def repeated_file_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files that report the same sales again, in groups, whatever their names are."""
    return groups_of_files(filter_valid_sales(type_sales_rows(_bronze(_landing(spark, sf_dir)))))


def stage_run_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempts, failures, retries and durations per stage of the scheduled job."""
    return audit.stage_run_health(_landing(spark, sf_dir).stage_runs)


def missing_seller_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Months between a seller's first and last delivery for which no valid file came."""
    return audit.missing_seller_files(classified_landing(_landing(spark, sf_dir).files))


# ------------------------------------------------------------------ real CSV files


def _csv_files(spark: SparkSession, sf_dir: str) -> CsvFiles:
    return CsvFiles(spark.read.parquet(f"{sf_dir.rstrip('/')}/csv_files.parquet"))


def csv_landing_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every valid CSV file of a folder into bronze, log the others and record what was loaded; the rows stored."""
    landing = _csv_files(spark, sf_dir)
    root = scratch_path(spark, "csv-ingest")
    # The files' bytes are read once for their headers, which every later step needs.
    landing.files.write.parquet(f"{root}/manifest")
    store = Store(spark, f"{root}/store")
    result = stages.run_bronze(store, spark.read.parquet(f"{root}/manifest"), landing.rows_of)
    return _batch_rows(store, result.batch_id)


def csv_folder_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each sales file of a CSV folder: loaded with how many lines, or why it is rejected."""
    landing = _csv_files(spark, sf_dir)
    files = classified_landing(landing.files)
    counts = landing.lines(landing.files).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    row_count = F.when(F.col("outcome") == OUTCOME_VALID, F.coalesce("lines", F.lit(0)))
    return files.join(counts, "file_name", "left").select("file_name", "outcome", row_count.cast("bigint").alias("row_count"))


def csv_register_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean both register files of a CSV folder with all their columns and store them; the sellers."""
    landing = _csv_files(spark, sf_dir)
    store = Store(spark, scratch_path(spark, "csv-registers"))
    return stages.write_registers(store, new_batch_id(), landing.seller_register, landing.product_register)[0]


def _csv_run(spark: SparkSession, sf_dir: str) -> tuple[Store, str]:
    """All stages over a folder of CSV files; the store and the gold run, published only if the quality gate let it."""
    landing = _csv_files(spark, sf_dir)
    root = scratch_path(spark, "csv-run")
    landing.files.write.parquet(f"{root}/manifest")
    store = Store(spark, f"{root}/store")
    files = spark.read.parquet(f"{root}/manifest")
    summary = stages.run_all(store, files, landing.rows_of, landing.seller_register, landing.product_register, raise_on_block=False)
    return store, summary.run_id


def csv_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take a folder of CSV files through all four stages; the gold fact, also where the gate kept it from being published."""
    store, run_id = _csv_run(spark, sf_dir)
    return store.gold(st.GOLD_FACT, run_id).select(*LASTING_COLUMNS)


def seller_commission_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each seller's commission per month, from completed revenue and the rate in the register of a CSV folder."""
    store, run_id = _csv_run(spark, sf_dir)
    return reports.seller_commissions(store.gold(st.GOLD_FACT, run_id), store.read(st.SILVER_SELLERS))


# ------------------------------------------------------------------ bronze with a store


def _seeded_store(spark: SparkSession, landing: Landing, label: str) -> Store:
    store = Store(spark, scratch_path(spark, label))
    store.seed_ledger(landing.ledger)
    return store


def _batch_rows(store: Store, batch_id: str) -> DataFrame:
    """The lines a batch stored; none, with the same columns, when it had no new file."""
    bronze = store.bronze_of([batch_id])
    if bronze is None:
        return store.spark.createDataFrame([], BRONZE_SCHEMA)
    return bronze.select(*BRONZE_COLUMNS)


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every new valid file once into bronze against the load ledger; the rows this run stored."""
    landing = _landing(spark, sf_dir)
    store = _seeded_store(spark, landing, "bronze-ingest")
    result = stages.run_bronze(store, landing.files, landing.rows, replay_time_value(landing))
    return _batch_rows(store, result.batch_id)


def full_refresh_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset bronze, ledger and logs, then reload every valid file; the bronze table afterwards."""
    landing = _landing(spark, sf_dir)
    store = _seeded_store(spark, landing, "full-refresh")
    stages.full_refresh(store, landing.files, landing.rows, replay_time_value(landing))
    return store.bronze().select(*BRONZE_COLUMNS)


def restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A run stores every new file's lines and stops before the ledger; a second run completes.

    Returns each file with its visible bronze line count: never doubled,
    never missing.
    """
    landing = _landing(spark, sf_dir)
    store = _seeded_store(spark, landing, "restart")
    run_ts = replay_time_value(landing)
    stopped = new_batch_id()
    new = stages.plan_new_files(store, landing.files, stopped)
    stages.stage_bronze_batch(store, new, landing.rows, run_ts, stopped)
    stages.run_bronze(store, landing.files, landing.rows, run_ts)
    bronze = store.bronze()
    if bronze is None:
        return spark.createDataFrame([], "_source_file string, rows bigint")
    return bronze.groupBy("_source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def ingestion_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files and lines that a run against the ledger loads, files rejected and the duplicate share; stored and read back."""
    landing = _landing(spark, sf_dir)
    valid = valid_files(landing.files)
    new = select_new_files(valid, landing.ledger)
    names = new.select(F.col("file_name").alias("source_file"), F.lit(True).alias("is_new"))
    lines = _valid_lines(landing).join(names.hint("shuffle_hash"), "source_file", "left").fillna(False, ["is_new"])
    store = Store(spark, scratch_path(spark, "ingestion-metrics"))
    store.append(st.INGESTION_METRICS, audit.ingestion_metrics(line_counts(landing.rows, new), classified_landing(landing.files), lines))
    return store.read(st.INGESTION_METRICS)


def bronze_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw line counts per seller and period after a full reload."""
    return audit.bronze_summary(_bronze(_landing(spark, sf_dir)))


# ------------------------------------------------------------------ silver


def type_sales_rows_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of every valid file with its types; nothing dropped."""
    return type_sales_rows(_bronze(_landing(spark, sf_dir)))


def filter_valid_sales_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed lines that pass the seven row rules."""
    return filter_valid_sales(type_sales_rows(_bronze(_landing(spark, sf_dir))))


def dedup_sales_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid lines with repeats collapsed; the copy from the first file survives."""
    return dedup_sales(_valid_lines(_landing(spark, sf_dir)))


def dedup_max_discount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid lines with repeats collapsed; the copy with the largest discount survives."""
    return dedup_sales(_valid_lines(_landing(spark, sf_dir)), "max_discount")


def _completed(landing: Landing, files: DataFrame) -> DataFrame:
    """Completed sales of the given files alone, repeats collapsed."""
    lines = type_sales_rows(bronze_rows(landing.rows, files, replay_time(landing)))
    return reports.completed_sales(dedup_sales(filter_valid_sales(lines)))


def period_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completed revenue of each file period before and after the files that aren't in the ledger yet."""
    landing = _landing(spark, sf_dir)
    valid = valid_files(landing.files)
    loaded = valid.join(landing.ledger, "file_name", "left_semi")
    return audit.period_restatement(_completed(landing, loaded), _completed(landing, valid), select_new_files(valid, landing.ledger))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance they meet."""
    landing = _landing(spark, sf_dir)
    return reports.products_bought_together(_completed(landing, valid_files(landing.files)))


def duplicate_groups_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every repeated valid line with its copies, files and surviving file."""
    return duplicate_groups(_valid_lines(_landing(spark, sf_dir)))


def quarantine_rule_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined lines per file period and broken rule."""
    return audit.quarantine_rule_counts(_bronze(_landing(spark, sf_dir)))


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of valid files that break row rules, with the rules broken."""
    landing = _landing(spark, sf_dir)
    run_ts = replay_time(landing)
    return quarantine_rows(_bronze(landing, run_ts), run_ts)


def clean_seller_register_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seller register with integer ids, tidy names and states, one row per id."""
    return clean_seller_register(_landing(spark, sf_dir).seller_register)


def clean_product_register_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product register with integer ids, tidy names and categories, one row per id."""
    return clean_product_register(_landing(spark, sf_dir).product_register)


def silver_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver fact: typed, valid, deduplicated and flagged lines."""
    return _silver(_landing(spark, sf_dir))


def orphan_seller_ids_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seller ids of the silver fact missing from the cleaned register."""
    return model.orphan_seller_ids(_silver(_landing(spark, sf_dir)))


def orphan_product_ids_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product ids of the silver fact missing from the cleaned register."""
    return model.orphan_product_ids(_silver(_landing(spark, sf_dir)))


def silver_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver lines, revenue over all statuses and cancelled lines per seller and period."""
    return audit.silver_summary(_silver(_landing(spark, sf_dir)))


def row_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines through silver: in, rejected, duplicates, kept, late and completed."""
    landing = _landing(spark, sf_dir)
    return audit.row_funnel(type_sales_rows(_bronze(landing)), _silver(landing))


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per seller, silver lines outside their file's period, before or after it."""
    return audit.late_arrival_profile(_silver(_landing(spark, sf_dir)))


def status_change_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines with more than one version in silver."""
    return audit.status_change_lines(_silver(_landing(spark, sf_dir)))


def upsert_silver_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver of files landed before 2025-09-01 merged with the later files' latest line versions."""
    landing = _landing(spark, sf_dir)
    return upsert.upsert_by_arrival(landing, scratch_path(spark, "upsert"))


def incremental_merge_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold after later files were merged into that of earlier ones, with the periods that this refreshed.

    The first run has the files landed before 2025-09-01. The quality gate is left
    to ``end_to_end_run``.
    """
    landing = _landing(spark, sf_dir)
    store = Store(spark, scratch_path(spark, "incremental"))
    run_ts, first = replay_time_value(landing), new_batch_id()
    registers = landing.seller_register, landing.product_register
    stages.run_bronze(store, landing.files.filter(F.col("landed_at") < F.lit(upsert.DEFAULT_SPLIT)), landing.rows, run_ts)
    stages.run_silver(store, *registers, run_ts)
    stages.run_gold(store, first, run_ts)
    store.publish_gold(first, run_ts)
    result = merge.merge_new_files(store, landing.files, landing.rows, *registers, run_ts, checks=[])
    gold = store.gold(st.GOLD_FACT).drop("silver_ts", "gold_ts")
    return gold.withColumn("refreshed", merge.in_periods(result.refreshed))


# ------------------------------------------------------------------ gold


def gold_star_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enriched gold sales fact."""
    return _gold(_landing(spark, sf_dir))


def date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gold calendar: one row per day from the first to the last sale date of the fact."""
    return model.date_dimension_spanning(_gold(_landing(spark, sf_dir)))


def seller_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registered sellers plus an 'Unknown' member per unregistered seller."""
    return _seller_dim(_landing(spark, sf_dir))


def product_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registered products plus an 'Unknown' member per unregistered product."""
    return _product_dim(_landing(spark, sf_dir))


def _fact_report(fn):
    def query(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(_gold(_landing(spark, sf_dir)))

    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


def _fact_and_sellers_report(fn):
    """A report over the fact and seller names: the registered sellers suffice, since
    every seller of the fact missing from them is an inferred 'Unknown' member."""

    def query(spark: SparkSession, sf_dir: str) -> DataFrame:
        landing = _landing(spark, sf_dir)
        sellers, _ = _registers(landing)
        return fn(_gold(landing), model.registered_sellers(sellers))

    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


monthly_revenue = _fact_report(reports.monthly_revenue)
average_ticket = _fact_report(reports.average_ticket)
average_ticket_per_order = _fact_report(reports.average_ticket_per_order)
top_products_by_revenue = _fact_report(reports.top_products_by_revenue)
top_products_by_quantity = _fact_report(reports.top_products_by_quantity)
seller_recurrence = _fact_report(reports.seller_recurrence)
cancellation_rate = _fact_report(reports.cancellation_rate)
revenue_by_state = _fact_report(reports.revenue_by_state)
revenue_by_state_month = _fact_report(reports.revenue_by_state_month)
revenue_by_category_month = _fact_report(reports.revenue_by_category_month)
net_revenue_by_month = _fact_report(reports.net_revenue_by_month)
sale_month_vs_file_month = _fact_report(reports.sale_month_vs_file_month)
unregistered_revenue_share = _fact_report(reports.unregistered_revenue_share)
distinct_orders_by_month = _fact_report(reports.distinct_orders_by_month)
weekday_revenue = _fact_report(reports.weekday_revenue)
monthly_revenue_lags = _fact_report(reports.monthly_revenue_lags)
seller_mom_change = _fact_report(reports.seller_mom_change)
consecutive_revenue_drops = _fact_report(reports.consecutive_revenue_drops)
seller_activity_streaks = _fact_report(reports.seller_activity_streaks)
seller_cohort_retention = _fact_report(reports.seller_cohort_retention)
top_products_per_state = _fact_report(reports.top_products_per_state)
top_products_per_category = _fact_report(reports.top_products_per_category)
top_sellers_per_month = _fact_report(reports.top_sellers_per_month)
approx_distinct_counts = _fact_report(sketches.approx_distinct_counts)
approx_ticket_percentiles = _fact_report(sketches.approx_ticket_percentiles)
heavy_hitter_products = _fact_report(sketches.heavy_hitter_products)
top_sellers_by_revenue = _fact_and_sellers_report(reports.top_sellers_by_revenue)
inactive_sellers = _fact_and_sellers_report(reports.inactive_sellers)
seller_month_scorecard = _fact_and_sellers_report(reports.seller_month_scorecard)
seller_lifecycle = _fact_and_sellers_report(reports.seller_lifecycle)


def seller_mom_contiguous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month-over-month revenue change against the calendar month directly before."""
    return reports.seller_mom_change(_gold(_landing(spark, sf_dir)), contiguous=True)


def consecutive_drops_contiguous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two strict revenue drops over three consecutive calendar months."""
    return reports.consecutive_revenue_drops(_gold(_landing(spark, sf_dir)), contiguous=True)


# ------------------------------------------------------------------ quality


def _checked(landing: Landing) -> DataFrame:
    attrs = _silver_attrs(landing)
    silver = attrs.select(*SILVER_COLUMNS)
    tables = {
        "fact": model.gold_fact_from_attributes(attrs, replay_time(landing)),
        "sellers": _seller_dim(landing, silver),
        "products": _product_dim(landing, silver),
    }
    return quality.evaluate_checks(tables)


def quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seven quality checks on the gold fact and dimensions."""
    return _checked(_landing(spark, sf_dir)).select("check", "result", "threshold", "status")


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the run may publish, and the checks that block it."""
    return quality.quality_gate(_checked(_landing(spark, sf_dir)))


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One summary row of the gold fact."""
    landing = _landing(spark, sf_dir)
    return quality.run_metrics(_gold(landing), replay_time(landing))


# ------------------------------------------------------------------ storage layouts and full runs


def partitioned_fact_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the gold fact partitioned by period; rows per written partition."""
    path = scratch_path(spark, "fact-by-period")
    return layout.write_partitioned(_gold(_landing(spark, sf_dir)), path)


def clustered_fact_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the gold fact clustered on seller and product; value ranges per written file."""
    path = scratch_path(spark, "fact-clustered")
    return layout.write_clustered(_gold(_landing(spark, sf_dir)), path)


def _stored_gold(landing: Landing, label: str) -> DataFrame:
    """The gold fact, stored by file period."""
    path = scratch_path(landing.spark, label)
    layout.write_by_period(_gold(landing), path)
    return landing.spark.read.schema(GOLD_TYPES).parquet(path)


def order_lookup(spark: SparkSession, sf_dir: str, order_ids: list[str] | None = None) -> DataFrame:
    """Every stored gold line of a few orders; by default those of the ten lines with the greatest amounts."""
    fact = _stored_gold(_landing(spark, sf_dir), "order-lookup")
    if order_ids is None:
        order_ids = [row[0] for row in fact.orderBy(F.desc("amount"), "order_id").select("order_id").limit(10).collect()]
    return layout.find_orders(fact, order_ids).select(*LASTING_COLUMNS)


def trailing_year_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, revenue and distinct sellers, products and orders of the twelve months up to each file period."""
    fact = _stored_gold(_landing(spark, sf_dir), "trailing-year")
    return trailing.trailing_figures(trailing.update_states(fact, scratch_path(spark, "period-states")))


def end_to_end_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze, silver, gold and the monitor; the run's quality log.

    The files that the load ledger names are loaded as a first batch, since
    gold is built from all lines; the run itself then loads the new ones.
    """
    landing = _landing(spark, sf_dir)
    store = Store(spark, scratch_path(spark, "end-to-end"))
    earlier = landing.files.join(landing.ledger.select("file_name"), "file_name", "left_semi")
    stages.run_bronze(store, earlier, landing.rows, replay_time_value(landing))
    summary = stages.run_all(
        store,
        landing.files,
        landing.rows,
        landing.seller_register,
        landing.product_register,
        replay_time_value(landing),
        raise_on_block=False,
    )
    log = store.read(st.QUALITY_LOG).filter(F.col("run_id") == summary.run_id)
    return log.select(
        "run_id",
        "check",
        "result",
        "threshold",
        "status",
        F.lit(summary.monitor.passed).alias("published"),
    ).orderBy("position")

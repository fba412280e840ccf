"""Audit reports: layer summaries, the row funnel, ingestion figures, the ledger and the task log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import money, percent, period_index
from tidemark.operators.cleanse import failed_rules, passes_rules, type_sales_rows
from tidemark.operators.ingest import lines_per_file
from tidemark.schemas import DEDUP_KEY, OUTCOME_VALID


def _count() -> Column:
    return F.count(F.lit(1))


def single_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row, without a cross join.

    Each part fills its own columns and leaves the others NULL; a global
    max then keeps the one value per column.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def bronze_summary(bronze: DataFrame) -> DataFrame:
    """Raw line counts per seller and file period."""
    return (
        bronze.groupBy("_seller_id", "_ref_year", "_ref_month")
        .agg(_count().cast("bigint").alias("total_rows"))
        .orderBy("_seller_id", "_ref_year", "_ref_month")
    )


def silver_summary(silver: DataFrame) -> DataFrame:
    """Per seller and period: silver lines, revenue over all statuses and cancelled lines."""
    return (
        silver.groupBy("seller_id", "ref_year", "ref_month")
        .agg(
            _count().alias("total_rows"),
            F.sum("amount").alias("rev"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
        .select(
            "seller_id",
            "ref_year",
            "ref_month",
            F.col("total_rows").cast("bigint"),
            money("rev").alias("total_revenue"),
            F.col("cancelled").cast("bigint"),
        )
        .orderBy("seller_id", "ref_year", "ref_month")
    )


def row_funnel(typed: DataFrame, silver: DataFrame) -> DataFrame:
    """Lines in, rejected by rules, removed as duplicates, kept, late and completed.

    rows_in = rejected + duplicates + kept. Both inputs are reduced by one
    global aggregate each, merged without a cross join.
    """
    lines = typed.agg(_count().alias("rows_in"), F.count_if(~passes_rules()).alias("rejected"))
    kept = silver.agg(
        _count().alias("kept"),
        F.count_if(F.col("late_arriving")).alias("late"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    )
    row = single_row(lines, kept)
    return row.select(
        F.col("rows_in").cast("bigint"),
        F.col("rejected").cast("bigint"),
        (F.col("rows_in") - F.col("rejected") - F.col("kept")).cast("bigint").alias("duplicates"),
        F.col("kept").cast("bigint"),
        F.col("late").cast("bigint"),
        F.col("completed").cast("bigint"),
    )


def ingestion_metrics(new_file_counts: DataFrame, classified: DataFrame, valid: DataFrame) -> DataFrame:
    """Files and lines that a run loaded, files rejected, and the duplicate share of its valid lines.

    new_file_counts has one row per newly loaded file with its row_count;
    classified has one row per candidate file with its outcome; valid has the
    valid lines of the run's files and of those loaded before, told apart by the
    boolean ``is_new``. A new line is a duplicate when an earlier file has it, and
    so are all new copies of a line but one.
    """
    loaded = new_file_counts.agg(_count().alias("files_loaded"), F.sum("row_count").alias("rows_loaded"))
    rejected = classified.agg(F.count_if(F.col("outcome") != OUTCOME_VALID).alias("files_rejected"))
    keys = valid.groupBy(*DEDUP_KEY).agg(F.count_if("is_new").alias("copies"), F.bool_and("is_new").alias("unseen"))
    lines = keys.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("valid_rows"), F.count_if("unseen").alias("first_seen"))
    dup = lines.select(percent(F.col("valid_rows") - F.col("first_seen"), F.col("valid_rows")).alias("duplicate_pct"))
    row = single_row(loaded, rejected, dup)
    return row.select(
        F.col("files_loaded").cast("bigint"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("files_rejected").cast("bigint"),
        "duplicate_pct",
    )


def stage_run_health(stage_runs: DataFrame) -> DataFrame:
    """Per stage: attempts, failures, retried and failed runs, and run durations of successes.

    Attempts whose upstream failed are left out. A run failed a stage when
    its highest attempt of that stage failed.
    """
    runs = stage_runs.filter(F.col("status") != "UPSTREAM_FAILED")
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    success_seconds = F.when(F.col("status") == "SUCCESS", seconds)
    per_run = runs.groupBy("stage", "run_id").agg(
        _count().alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed_attempts"),
        F.max_by("status", "attempt").alias("last_status"),
        F.sum(success_seconds).alias("sum_seconds"),
        F.count(success_seconds).alias("n_seconds"),
        F.max(success_seconds).alias("max_seconds"),
    )
    per_stage = per_run.groupBy("stage").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
        _count().alias("runs"),
        F.count_if(F.col("attempts") > 1).alias("retried_runs"),
        F.count_if(F.col("last_status") == "FAILED").alias("failed_runs"),
        F.sum("sum_seconds").alias("sum_seconds"),
        F.sum("n_seconds").alias("n_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )
    return per_stage.select(
        "stage",
        *[F.col(c).cast("bigint").alias(c) for c in ("attempts", "failed_attempts", "runs", "retried_runs", "failed_runs")],
        F.when(F.col("n_seconds") > 0, F.col("sum_seconds") / F.col("n_seconds")).alias("avg_seconds"),
        F.col("max_seconds").cast("double"),
    )


def file_arrival_delays(valid: DataFrame) -> DataFrame:
    """Whole days (rounded down) from the end of each valid file's period to its arrival."""
    december = F.col("ref_month") == 12
    next_year = F.col("ref_year") + F.when(december, F.lit(1)).otherwise(F.lit(0))
    next_month = F.col("ref_month") % 12 + 1
    boundary = F.try_make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    boundary_us = F.unix_micros(boundary)
    delay_us = F.unix_micros("landed_at") - boundary_us
    return valid.select(
        "file_name",
        F.col("ref_year").cast("int"),
        F.col("ref_month").cast("int"),
        "landed_at",
        F.floor(delay_us / F.lit(86_400_000_000)).cast("int").alias("days_after_period"),
    )


def ledger_reconciliation(ledger: DataFrame, manifest: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Ledger files recorded twice, gone from the folder, or whose line count changed."""
    name = "file_name" if "file_name" in ledger.columns else "filename"
    records = ledger.select(F.col(name).alias("file_name"), "row_count", "processed_at")
    per_file = records.groupBy("file_name").agg(
        F.count_distinct("processed_at").alias("times_recorded"),
        F.max_by("row_count", "processed_at").alias("ledger_rows"),
    )
    in_folder = manifest.select("file_name", F.lit(True).alias("present"))
    current = lines_per_file(sale_rows).withColumnRenamed("row_count", "lines")
    joined = per_file.join(in_folder, "file_name", "left").join(current, "file_name", "left")
    present = F.coalesce("present", F.lit(False))
    current_rows = F.when(present, F.coalesce("lines", F.lit(0)))
    out = joined.select(
        "file_name",
        F.col("times_recorded").cast("bigint"),
        present.alias("in_folder"),
        F.col("ledger_rows").cast("bigint"),
        current_rows.cast("bigint").alias("current_rows"),
    )
    return out.filter(
        (F.col("times_recorded") > 1)
        | ~F.col("in_folder")
        | (F.col("ledger_rows") != F.col("current_rows"))
    )


RESEND_MARK = "_v2"


def resend_pairs(valid: DataFrame) -> DataFrame:
    """Each valid re-sent file ('<name>_v2.csv') as ``resend_file``, with the valid ``original_file`` that it replaces."""
    names = valid.select("file_name")
    originals = names.select(
        F.col("file_name").alias("original_file"),
        F.concat(F.regexp_replace("file_name", r"\.csv$", ""), F.lit(RESEND_MARK + ".csv")).alias("resend_file"),
    )
    return originals.join(names.select(F.col("file_name").alias("resend_file")), "resend_file")


def resend_file_changes(valid: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Compare each re-sent file ('<name>_v2.csv') with the valid file it replaces.

    Lines are compared as distinct raw text tuples, NULL equal to NULL.
    """
    pairs = resend_pairs(valid)
    roles = pairs.select(
        F.col("original_file").alias("file_name"), "resend_file", F.lit(1).alias("is_original")
    ).unionByName(
        pairs.select(F.col("resend_file").alias("file_name"), "resend_file", F.lit(0).alias("is_original"))
    )
    line = ["order_id", "product_id", "quantity", "amount", "discount", "status", "sale_date"]
    tagged = sale_rows.join(roles, "file_name")
    per_line = tagged.groupBy("resend_file", *line).agg(
        F.max("is_original").alias("in_original"),
        F.max(1 - F.col("is_original")).alias("in_resend"),
    )
    counts = per_line.groupBy("resend_file").agg(
        F.count_if(F.col("in_original") == 1).alias("original_lines"),
        F.count_if(F.col("in_resend") == 1).alias("resend_lines"),
        F.count_if((F.col("in_original") == 1) & (F.col("in_resend") == 0)).alias("removed_lines"),
        F.count_if((F.col("in_original") == 0) & (F.col("in_resend") == 1)).alias("added_lines"),
    )
    out = pairs.join(counts, "resend_file", "left")
    return out.select(
        F.col("resend_file").alias("file_name"),
        "original_file",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("original_lines", "resend_lines", "removed_lines", "added_lines")
        ],
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """Per seller with late lines: lines, late lines, before or after the period, and the widest gap."""
    offset = period_index(F.year("sale_date"), F.month("sale_date")) - period_index("ref_year", "ref_month")
    agg = silver.groupBy("seller_id").agg(
        _count().alias("rows"),
        F.count_if(F.col("late_arriving")).alias("late_rows"),
        F.count_if(F.col("late_arriving") & (offset < 0)).alias("before_period"),
        F.count_if(F.col("late_arriving") & (offset > 0)).alias("after_period"),
        F.max(F.abs(offset)).alias("max_months_off"),
    )
    return agg.filter(F.col("late_rows") > 0).select(
        "seller_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "late_rows", "before_period", "after_period")],
        F.col("max_months_off").cast("int"),
    )


def status_change_lines(silver: DataFrame) -> DataFrame:
    """Order lines (order, product, seller) held by more than one silver row, with their statuses and files.

    Statuses are at most the four valid ones; files are those re-sending the line.
    """
    agg = silver.groupBy("order_id", "product_id", "seller_id").agg(
        _count().alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.array_sort(F.collect_set("source_file")).alias("files"),
    )
    return agg.filter(F.col("versions") > 1).select(
        "order_id", "product_id", "seller_id", F.col("versions").cast("bigint"), "statuses", "files"
    )



def quarantine_rule_counts(bronze: DataFrame) -> DataFrame:
    """Lines broken per file period and row rule; a line breaking two rules counts for each."""
    typed = type_sales_rows(bronze)
    broken = typed.filter(~passes_rules()).select("ref_year", "ref_month", F.explode(failed_rules()).alias("rule"))
    return broken.groupBy("ref_year", "ref_month", "rule").agg(_count().cast("bigint").alias("lines"))


def missing_seller_files(classified: DataFrame) -> DataFrame:
    """Months without a valid file between each seller's first and last one, with the files rejected for them."""
    month = period_index("ref_year", "ref_month")
    named = classified.filter(F.col("seller_id").isNotNull()).select("seller_id", month.alias("month"), "outcome")
    valid = F.col("outcome") == OUTCOME_VALID
    months = named.groupBy("seller_id", "month").agg(F.count_if(valid).alias("valid"), F.count_if(~valid).alias("rejected_files"))
    spans = named.filter(valid).groupBy("seller_id").agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
    expected = spans.select("seller_id", F.explode("months").alias("month"))
    missing = expected.join(months, ["seller_id", "month"], "left").filter(F.coalesce("valid", F.lit(0)) == 0)
    return missing.select(
        "seller_id",
        F.floor(F.col("month") / 12).cast("int").alias("ref_year"),
        (F.col("month") % 12 + 1).cast("int").alias("ref_month"),
        F.coalesce("rejected_files", F.lit(0)).alias("rejected_files"),
    )


def period_restatement(before: DataFrame, after: DataFrame, new_files: DataFrame) -> DataFrame:
    """Revenue per file period in two states of the completed sales, its change, and the period's new files."""
    period = ["ref_year", "ref_month"]

    def revenue(sales: DataFrame, name: str) -> DataFrame:
        return sales.groupBy(*period).agg(F.round(F.sum("amount"), 2).alias(name))

    both = revenue(before, "revenue_before").join(revenue(after, "revenue_after"), period, "full")
    arrived = new_files.groupBy(*period).agg(_count().alias("new_files"))
    change = F.coalesce("revenue_after", F.lit(0)) - F.coalesce("revenue_before", F.lit(0))
    return both.join(arrived, period, "left").select(
        *period,
        F.col("revenue_before").cast("double").alias("revenue_before"),
        F.col("revenue_after").cast("double").alias("revenue_after"),
        change.cast("double").alias("revenue_change"),
        F.coalesce("new_files", F.lit(0)).cast("bigint").alias("new_files"),
    )

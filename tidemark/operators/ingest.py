"""Bronze ingestion operators: new-file selection, raw rows with lineage, ledger and reject rows.

Work is set-based: one join of the line table with the batch's file list,
never a loop over files on the driver. The file list is broadcast only when
its size is proven small; otherwise it is a shuffle join on file_name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import SALE_VALUE_COLUMNS


def ts_literal(run_ts: datetime | Column) -> Column:
    """A run time as a timestamp Column; a naive datetime is read as UTC."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp")


def ledger_file_names(ledger: DataFrame | None) -> DataFrame | None:
    """Distinct file names recorded in a ledger (``file_name`` or ``filename`` column)."""
    if ledger is None:
        return None
    column = "file_name" if "file_name" in ledger.columns else "filename"
    return ledger.select(F.col(column).alias("file_name")).distinct()


def select_new_files(valid: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Valid files whose name is not in the ledger; a changed file under a known name is skipped."""
    names = ledger_file_names(ledger)
    if names is None:
        return valid
    return valid.join(names, "file_name", "left_anti")


def bronze_rows(sale_rows: DataFrame, files: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Every line of the given files, values untouched, with file lineage.

    files carries file_name, seller_id, ref_year and ref_month. Columns a
    file lacks are NULL; columns beyond the known sales columns are carried
    after them, so appending the rows widens the bronze table. Repeated
    lines are kept.
    """
    lineage = files.select(
        "file_name",
        F.col("seller_id").cast("int").alias("_seller_id"),
        F.col("ref_year").cast("int").alias("_ref_year"),
        F.col("ref_month").cast("int").alias("_ref_month"),
    )
    joined = sale_rows.join(lineage, "file_name")
    values = [
        (F.col(c) if c in sale_rows.columns else F.lit(None)).cast("string").alias(c)
        for c in SALE_VALUE_COLUMNS
    ]
    extras = [F.col(f"`{c}`") for c in sale_rows.columns if c not in SALE_VALUE_COLUMNS and c != "file_name"]
    return joined.select(
        *values,
        *extras,
        "_seller_id",
        "_ref_year",
        "_ref_month",
        F.col("file_name").alias("_source_file"),
        ts_literal(run_ts).alias("_bronze_ts"),
    )


def lines_near(sale_rows: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of all files that share a period with one of these sales files.

    A calendar has few periods, and a file's name tells its own. So lines that
    a batch can't need are dropped where they are read, before any join moves them.
    """
    periods = [f"{year:04d}_{month:02d}" for year, month in files.select("ref_year", "ref_month").distinct().collect()]
    return sale_rows.filter(F.substring_index(F.substring_index("file_name", "_sales", 1), "_", -2).isin(periods))


def lines_per_file(sale_rows: DataFrame) -> DataFrame:
    """file_name and row_count of every file with lines.

    Joined with a list of files, this moves one row per file and task, where
    joining the lines themselves would shuffle and sort each of them.
    """
    return sale_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))


def line_counts(sale_rows: DataFrame, files: DataFrame) -> DataFrame:
    """file_name and its number of lines, repeated lines counted, 0 for header-only files."""
    names = files.select("file_name")
    return names.join(lines_per_file(sale_rows), "file_name", "left").select(
        "file_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def _line_sums() -> dict[str, Column]:
    """Aggregates over raw lines that a digest is made of; those of parts of a file add up to the file's."""
    values = [F.col(c) for c in SALE_VALUE_COLUMNS]
    missing = [value.isNull() for value in values]
    sums = {f"_sum{seed}": F.sum(F.xxhash64(F.lit(seed), *values, *missing).cast("decimal(20,0)")) for seed in (1, 2)}
    return {"_lines": F.count(F.lit(1)), **sums}


def lines_digest() -> Column:
    """Aggregate over raw lines: equal for the same lines in any order, with repeats counted and NULL unlike any text."""
    return F.concat_ws(":", *_line_sums().values())


def digests_of_files(sale_rows: DataFrame, files: DataFrame) -> DataFrame:
    """file_name and ``digest``, the lines_digest of the bronze lines of each file that has any.

    Lines are added up per file before they meet the list, so only sums move.
    A file that is listed twice counts its lines twice, as its bronze lines do.
    """
    values = [(F.col(c) if c in sale_rows.columns else F.lit(None)).cast("string").alias(c) for c in SALE_VALUE_COLUMNS]
    sums = sale_rows.select("file_name", *values).groupBy("file_name").agg(*(total.alias(name) for name, total in _line_sums().items()))
    listed = sums.join(files.select("file_name"), "file_name")
    return listed.groupBy("file_name").agg(F.concat_ws(":", *(F.sum(name) for name in _line_sums())).alias("digest"))


def ledger_rows(files: DataFrame, counts: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """One ledger row per loaded file: name parts, line count and the run time."""
    return files.join(counts, "file_name", "left").select(
        F.col("file_name").alias("filename"),
        F.col("seller_id").cast("int").alias("seller_id"),
        F.col("ref_year").cast("int").alias("ref_year"),
        F.col("ref_month").cast("int").alias("ref_month"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        ts_literal(run_ts).alias("processed_at"),
    )


def reject_log_rows(rejected: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Audit rows for rejected files: name, reason and run time."""
    return rejected.select(
        F.col("file_name").alias("filename"),
        F.col("outcome").alias("rejection_reason"),
        ts_literal(run_ts).alias("rejected_at"),
    )

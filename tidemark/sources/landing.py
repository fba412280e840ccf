"""Landing-folder manifest: which files ingestion considers and whether they are valid.

The manifest has one row per file (``file_name``, ``landed_at``, ``byte_size``,
``header``). Everything here is a projection or filter on it, so it scales
with the number of files, never with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import (
    OUTCOME_BAD_NAME,
    OUTCOME_MISSING_COLUMNS,
    OUTCOME_READ_ERROR,
    OUTCOME_VALID,
    REGISTER_FILES,
    REQUIRED_COLUMNS,
    SALES_FILE_PATTERN,
)


def discover_files(manifest: DataFrame, register_files: tuple[str, ...] = REGISTER_FILES) -> DataFrame:
    """Files whose name ends in exactly '.csv', register files left out.

    '.CSV' and '.csv.bak' are not candidates; names starting with '_' or '.'
    and empty or unreadable files are, so that they reach the reject log.
    """
    name = F.col("file_name")
    return manifest.filter(name.endswith(".csv") & ~name.isin(*register_files))


def _name_parts(name: Column) -> tuple[Column, Column, Column]:
    matches = name.rlike(SALES_FILE_PATTERN)
    seller = F.regexp_extract(name, SALES_FILE_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(name, SALES_FILE_PATTERN, 2).try_cast("int")
    month = F.regexp_extract(name, SALES_FILE_PATTERN, 3).try_cast("int")
    ok = matches & seller.isNotNull() & month.between(1, 12)
    return F.when(ok, seller), F.when(ok, year), F.when(ok, month)


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add seller_id, ref_year and ref_month from the file name, NULL when it does not match.

    The month must be 1 to 12; the year is not range-checked; leading zeros
    are allowed in the seller.
    """
    seller, year, month = _name_parts(F.col("file_name"))
    return files.withColumns({"seller_id": seller, "ref_year": year, "ref_month": month})


def missing_required(header: Column, required: tuple[str, ...] = REQUIRED_COLUMNS) -> Column:
    """True when the comma-separated header lacks a required column (exact names)."""
    names = F.split(header, ",", -1)
    wanted = F.array(*[F.lit(c) for c in required])
    return F.size(F.array_except(wanted, names)) > 0


def classify_files(files: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Add outcome: the first failing test, or 'valid'.

    A bad name wins; a file without a readable header is a read error
    unless it is known to be empty; an empty file or a header lacking a required column misses
    columns. Header-only files are valid.
    """
    parsed = parse_file_names(files)
    header = F.col("header")
    outcome = (
        F.when(F.col("seller_id").isNull(), F.lit(OUTCOME_BAD_NAME))
        .when(header.isNull() & ~F.col("byte_size").eqNullSafe(0), F.lit(OUTCOME_READ_ERROR))
        .when(header.isNull() | missing_required(header, required), F.lit(OUTCOME_MISSING_COLUMNS))
        .otherwise(F.lit(OUTCOME_VALID))
    )
    return parsed.withColumn("outcome", outcome)


def classified_landing(manifest: DataFrame) -> DataFrame:
    """Discover, parse and classify the files of a landing manifest."""
    return classify_files(discover_files(manifest))


def valid_files(manifest: DataFrame) -> DataFrame:
    """The valid sales files of a manifest with their parsed name parts."""
    return classified_landing(manifest).filter(F.col("outcome") == OUTCOME_VALID)


def rejected_files(manifest: DataFrame) -> DataFrame:
    """The candidate files ingestion rejects, with the reason in outcome."""
    return classified_landing(manifest).filter(F.col("outcome") != OUTCOME_VALID)

"""Reading the landing tables and reading or writing stored tables.

The landing folder is described by Parquet tables: ``landing_files`` lists
every file with its size, arrival time and header line; ``sale_rows`` holds
the parsed lines of every sales file; ``seller_register`` and
``product_register`` hold the two register files; ``load_ledger`` is the
record of files loaded by earlier runs; ``stage_runs`` is the scheduler's task
log. ``sources.csv_folder`` builds the same shapes from a folder of real CSVs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


LANDING_TABLES = (
    "landing_files",
    "sale_rows",
    "seller_register",
    "product_register",
    "load_ledger",
    "stage_runs",
)


@dataclass(frozen=True)
class Landing:
    """The landing tables kept as Parquet files ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def rows(self) -> DataFrame:
        """Every line of every sales file."""
        return self.table("sale_rows")

    @property
    def seller_register(self) -> DataFrame:
        return self.table("seller_register")

    @property
    def product_register(self) -> DataFrame:
        return self.table("product_register")

    @property
    def ledger(self) -> DataFrame:
        return self.table("load_ledger")

    @property
    def stage_runs(self) -> DataFrame:
        return self.table("stage_runs")


def read_table(spark: SparkSession, path: str, merge_schema: bool = False, schema: str | None = None) -> DataFrame:
    """Scan a stored Parquet table; merge_schema reads a table widened by appends."""
    reader = spark.read.schema(schema) if schema else spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a table. The path must not be an input of df: write elsewhere first."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append by column name; new columns widen the table (read with merge_schema)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_if_exists(
    spark: SparkSession, path: str, merge_schema: bool = False, schema: str | None = None
) -> DataFrame | None:
    """The table at path, or None when nothing has been written there yet.

    Only a missing path counts as an empty table; any other read error is raised.
    """
    try:
        df = read_table(spark, path, merge_schema, schema)
        df.schema
        return df
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

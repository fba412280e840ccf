"""Parquet table store for the four stages, with commit records instead of a transaction log.

Exactly-once ingestion without a table format: every row a batch writes
(bronze lines, quarantined lines, reject-log and ledger rows) carries the
batch id, and one row in ``batch_commits`` is appended last. Readers keep only
committed batches, so a run that stops anywhere before the commit leaves
nothing visible and the next run loads those files again under a new id.

Silver and gold tables of a run are written under their own run folder and
become visible when a row naming the run is appended to ``silver_published`` or
``gold_published``. Both facts are partitioned by file period, so that later files
replace only the periods that they change. A full refresh opens a new generation
of bronze, the ledger and the logs: readers only see the latest one, and earlier
files are left in place rather than deleted. Silver and published gold stay until
the next run replaces them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import GOLD_TYPES, SILVER_TYPES
from tidemark.sources.tables import append_table, overwrite_table, read_table_if_exists

BRONZE = "bronze_sales_raw"
LEDGER = "ingest_ledger"
REJECTED = "rejected_files"
QUARANTINE = "quarantined_lines"
SILVER_FACT = "silver_fact_sales"
SILVER_SELLERS = "silver_dim_sellers"
SILVER_PRODUCTS = "silver_dim_products"
QUALITY_LOG = "pipeline_quality_log"
RUN_METRICS = "pipeline_run_metrics"
INGESTION_METRICS = "pipeline_ingestion_metrics"
ROW_FUNNEL = "pipeline_row_funnel"
SILVER_PUBLISHED = "silver_published"
GOLD_FACT = "gold_fact_sales"
GOLD_PUBLISHED = "gold_published"
SILVER_BATCHES = "silver_batches"
MERGE_PLANS = "merge_plans"
MERGES = "merges"
REPLACED = "replaced_files"
PERIOD_STATES = "gold_period_states"
BATCH_COMMITS = "batch_commits"
BATCH_FILES = "_batches"
GENERATIONS = "_generations"

COMMIT_SCHEMA = "batch_id string, stream string, epoch long, committed_at timestamp"

SILVER_TABLES = (SILVER_FACT, SILVER_SELLERS, SILVER_PRODUCTS)

#: Tables that a full refresh leaves as they are, so that readers keep what was last published.
LASTING = (SILVER_PUBLISHED, GOLD_PUBLISHED, SILVER_BATCHES, MERGE_PLANS, MERGES, INGESTION_METRICS, ROW_FUNNEL, PERIOD_STATES)

LEDGER_SCHEMA = (
    "filename string, seller_id int, ref_year int, ref_month int, "
    "row_count bigint, processed_at timestamp, batch_id string, lines_digest string"
)
#: The ledger's digest of a file without lines.
NO_LINES = "0"


def new_batch_id() -> str:
    """A unique id for one ingestion batch."""
    return uuid.uuid4().hex


def _union(tables: Iterable[DataFrame | None]) -> DataFrame | None:
    found = [t for t in tables if t is not None]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found) if found else None


@dataclass
class Store:
    """Tables of one deployment under a root folder every executor can reach."""

    spark: SparkSession
    root: str
    _generation: int | None = field(default=None, repr=False)

    # ------------------------------------------------------------ locations

    def generation(self) -> int:
        """The current generation, read once per Store (one writer per store is assumed)."""
        if self._generation is None:
            gens = read_table_if_exists(self.spark, f"{self.root}/{GENERATIONS}")
            latest = None if gens is None else gens.agg(F.max("generation")).first()[0]
            self._generation = int(latest or 0)
        return self._generation

    def path(self, table: str) -> str:
        if table in SILVER_TABLES:
            published = self._published(SILVER_PUBLISHED)
            if published is None:
                return self.silver_path("none", table)
            return self.silver_path(published["fact_run" if table == SILVER_FACT else "run_id"], table)
        return f"{self.root}/{table}" if table in LASTING else f"{self.root}/g{self.generation()}/{table}"

    def silver_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/silver/run={run_id}/{table}"

    def gold_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/gold/run={run_id}/{table}"

    # ------------------------------------------------------------ plain tables

    def read(self, table: str, merge_schema: bool = False) -> DataFrame | None:
        schema = {SILVER_FACT: SILVER_TYPES, LEDGER: LEDGER_SCHEMA}.get(table)
        return read_table_if_exists(self.spark, self.path(table), merge_schema, schema)

    def append(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        append_table(df, self.path(table), partition_by)

    def overwrite(self, table: str, df: DataFrame) -> None:
        overwrite_table(df, self.path(table))

    # ------------------------------------------------------------ ledger and bronze

    def commit(self, batch_id: str, committed_at: datetime, stream: str | None = None, epoch: int | None = None) -> None:
        """Make every row written under batch_id visible; the single commit point of a batch."""
        row = self.spark.createDataFrame(
            [(batch_id, stream, epoch, committed_at)],
            COMMIT_SCHEMA,
        )
        self.append(BATCH_COMMITS, row)

    def committed_batches(self) -> DataFrame | None:
        commits = self.read(BATCH_COMMITS)
        if commits is None:
            return None
        return commits.select(F.col("batch_id").alias("_batch_id")).distinct()

    def epoch_committed(self, stream: str, epoch: int) -> bool:
        """True when a stream's micro-batch was already committed (it is being replayed)."""
        commits = self.read(BATCH_COMMITS)
        if commits is None:
            return False
        return commits.filter((F.col("stream") == stream) & (F.col("epoch") == epoch)).limit(1).count() > 0

    def bronze_of(self, batch_ids: list[str]) -> DataFrame | None:
        """The lines that these batches stored, committed or not; other batches' files aren't opened."""
        found = (read_table_if_exists(self.spark, f"{self.path(BRONZE)}/_batch_id={b}") for b in batch_ids)
        return _union(found)

    def files_of(self, batch_ids: list[str]) -> DataFrame | None:
        """The files that these batches loaded, with their arrival times."""
        return _union(read_table_if_exists(self.spark, f"{self.path(BATCH_FILES)}/{b}") for b in batch_ids)

    def _current(self, rows: DataFrame, file: str, batch: str) -> DataFrame:
        """The rows but those of files whose lines a later, committed batch replaced."""
        replaced = self.read(REPLACED)
        if replaced is None:
            return rows
        done = replaced.join(self.committed_batches(), F.col("replaced_by") == F.col("_batch_id"), "left_semi")
        return rows.join(done.select(F.col("file_name").alias(file), F.col("batch_id").alias(batch)), [file, batch], "left_anti")

    def _committed(self, table: str, merge_schema: bool = False, file: str | None = None) -> DataFrame | None:
        """Rows of committed batches. file: the column with the file's name, where files can be replaced."""
        rows = self.read(table, merge_schema=merge_schema)
        batches = self.committed_batches()
        if rows is None or batches is None:
            return None
        rows = rows.join(batches, "_batch_id", "left_semi")
        return (self._current(rows, file, "_batch_id") if file else rows).drop("_batch_id")

    def ledger(self) -> DataFrame | None:
        """Files recorded as loaded: seeded records plus those of committed batches."""
        rows = self.read(LEDGER)
        if rows is None:
            return None
        batches = self.committed_batches()
        seeded = rows.filter(F.col("batch_id").isNull())
        if batches is None:
            return seeded
        mine = rows.join(batches.withColumnRenamed("_batch_id", "batch_id"), "batch_id", "left_semi")
        return seeded.unionByName(self._current(mine, "filename", "batch_id"))

    def seed_ledger(self, load_ledger: DataFrame) -> None:
        """Record files loaded by earlier runs (a ledger kept elsewhere) as already loaded."""
        name = "file_name" if "file_name" in load_ledger.columns else "filename"
        rows = load_ledger.select(
            F.col(name).alias("filename"),
            F.col("seller_id").cast("int"),
            F.col("ref_year").cast("int"),
            F.col("ref_month").cast("int"),
            F.col("row_count").cast("bigint"),
            F.col("processed_at").cast("timestamp"),
            F.lit(None).cast("string").alias("batch_id"),
            F.lit(None).cast("string").alias("lines_digest"),
        )
        self.append(LEDGER, rows)

    def bronze(self) -> DataFrame | None:
        """Bronze lines of committed batches only."""
        return self._committed(BRONZE, merge_schema=True, file="_source_file")

    def quarantine(self) -> DataFrame | None:
        """Quarantined lines of committed batches only."""
        return self._committed(QUARANTINE, file="source_file")

    def rejected(self) -> DataFrame | None:
        """Reject-log rows of committed batches only."""
        return self._committed(REJECTED)

    # ------------------------------------------------------------ publication

    def _publish(self, log: str, run_id: str, published_at: datetime, fact_run: str | None = None) -> None:
        published = self.read(log)
        number = 0 if published is None else published.agg(F.max("number")).first()[0]
        schema = "run_id string, published_at timestamp, number long, fact_run string"
        row = self.spark.createDataFrame([(run_id, published_at, number + 1, fact_run or run_id)], schema)
        self.append(log, row)

    def _published(self, log: str) -> Row | None:
        published = self.read(log)
        return None if published is None else published.orderBy(F.desc("number")).first()

    def publish_silver(self, run_id: str, published_at: datetime, fact_run: str | None = None) -> None:
        """Make a complete silver run the one that readers get. fact_run: as in publish_gold."""
        self._publish(SILVER_PUBLISHED, run_id, published_at, fact_run)

    def silver_fact_run(self) -> str | None:
        """The run whose folder holds the published silver fact."""
        published = self._published(SILVER_PUBLISHED)
        return None if published is None else published["fact_run"]

    def silver_run(self) -> str | None:
        """The run that published silver last."""
        published = self._published(SILVER_PUBLISHED)
        return None if published is None else published["run_id"]

    def batches_not_in_silver(self) -> list[str]:
        """Committed bronze batches whose lines aren't in silver yet."""
        held = self.read(SILVER_BATCHES).filter(F.col("silver_run") == self.silver_fact_run()).select(F.col("batch_id").alias("_batch_id"))
        committed = self.committed_batches()
        if not held.join(committed, "_batch_id", "left_anti").isEmpty():
            raise RuntimeError("bronze was reset since silver was built; run the silver stage first")
        return [row[0] for row in committed.join(held, "_batch_id", "left_anti").collect()]

    def hold_in_silver(self, fact_run: str, batches: list[str]) -> None:
        """Record that a silver fact has these batches' lines."""
        self.append(SILVER_BATCHES, self.spark.createDataFrame([(fact_run, batch) for batch in batches], "silver_run string, batch_id string"))

    def publish_gold(self, run_id: str, published_at: datetime, fact_run: str | None = None) -> None:
        """Make a gold run the one that readers get, whatever its run time.

        fact_run: the run whose fact it goes on with, if it has none of its own.
        """
        self._publish(GOLD_PUBLISHED, run_id, published_at, fact_run)

    def published_run(self) -> str | None:
        published = self._published(GOLD_PUBLISHED)
        return None if published is None else published["run_id"]

    def fact_run(self, run_id: str) -> str:
        """The run whose folder holds this run's fact."""
        published = self.read(GOLD_PUBLISHED)
        row = None if published is None else published.filter(F.col("run_id") == run_id).orderBy(F.desc("number")).first()
        return run_id if row is None else row["fact_run"]

    def gold(self, table: str, run_id: str | None = None) -> DataFrame | None:
        """A gold table of the given run, or of the latest published run."""
        run_id = run_id or self.published_run()
        if run_id is None:
            return None
        if table == GOLD_FACT:
            return read_table_if_exists(self.spark, self.gold_path(self.fact_run(run_id), table), schema=GOLD_TYPES)
        return read_table_if_exists(self.spark, self.gold_path(run_id, table))

    # ------------------------------------------------------------ reset

    def new_generation(self, started_at: datetime) -> int:
        """Start an empty generation; readers stop seeing earlier bronze lines, ledger rows and logs."""
        nxt = self.generation() + 1
        row = self.spark.createDataFrame([(nxt, started_at)], "generation int, started_at timestamp")
        append_table(row, f"{self.root}/{GENERATIONS}")
        self._generation = nxt
        return nxt

"""Shuffling a corpus into shards with a Feistel permutation of its row numbers.

A row's place in the shuffled corpus is a keyed permutation of its row number,
so it can be computed for any row alone, and the row number back from the
place. The permutation works on a grid of about as many cells as there are
rows; a number that lands outside the corpus is permuted again until it is
inside (cycle walking). Places are dealt to shards in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4


def _permute(number: Column, rows: int, columns: int, seed: int) -> Column:
    """One application of the permutation of 0 .. rows * columns - 1."""
    left, right = F.floor(number / F.lit(columns)).cast("long"), number % F.lit(columns)
    sides = (rows, columns)
    for k in range(ROUNDS):
        noise = F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(sides[k % 2]))
        left, right = right, (left + noise) % F.lit(sides[k % 2])
    return left * F.lit(columns) + right


def shuffled_place(number: Column, total: int, seed: int = 0) -> Column:
    """The place of each row number 0 .. total - 1 in an order that the seed decides; no two share one."""
    columns = max(1, math.isqrt(max(total - 1, 0)) + 1)
    rows = max(1, -(-total // columns))
    once = _permute(number, rows, columns, seed)
    # A walk leaves the corpus for as many steps at most as the grid has cells outside it.
    outside = rows * columns - total
    if outside <= 0:
        return once
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)),
        once,
        lambda place, _: F.when(place < total, place).otherwise(_permute(place, rows, columns, seed)),
    )
    return F.when(once < total, once).otherwise(walked)


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """A file-backed DataFrame with ``row_number``, counted from 0 through its files in order of their paths, and the total.

    The numbers depend on the files alone, not on how Spark splits them, so a
    lost task or another cluster numbers the rows alike.
    """
    files = docs.groupBy(F.col("_metadata.file_path").alias("_path")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), "_n")
    total = starts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    rows = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    numbered = rows.join(starts.drop("_n"), "_path").withColumn("row_number", F.col("_start") + F.col("_index"))
    return numbered.drop("_path", "_index", "_start"), total


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` in it; shards differ by one row at most.

    docs is read from Parquet files; after a projection it still has their
    ``_metadata`` column, which isn't returned. Slots of a shard run from 0 without gaps.
    Repeated rows and nulls are rows like others. Columns named ``row_number``,
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    numbered, total = numbered_rows(docs.drop("row_number", "shard", "slot"))
    placed = numbered.withColumn("_place", shuffled_place(F.col("row_number"), total, seed))
    return placed.select(
        *(c for c in placed.columns if c not in ("_place", "row_number", "_metadata")),
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write the shuffled corpus: a folder for each shard, whose files hold consecutive slots in order."""
    placed = assign_shards(docs, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""How a corpus's filters act on each other, in every order that they can be applied in.

Each document's failed filters are found once. What any order of the filters
keeps and removes follows from counts of documents by the filters they fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm.tries import first_documents, text_hash

#: The filters by letter: few words, few different words, many capitals, symbols, a copy of an earlier document.
FILTERS = "ABCDE"
FEWEST_WORDS = 100
#: Percentages: different words of all words at least, capitals of all characters at most.
DIFFERENT_WORDS = 80
CAPITALS = 10
SYMBOLS = b"#$%&*|"

_CAPITAL_LETTERS = bytes(range(65, 91))


def failed_by_text(text: bytes) -> str:
    """Which of the filters A to D a UTF-8 text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITAL_LETTERS))
    failed = {
        "A": len(words) < FEWEST_WORDS,
        "B": 100 * len(set(words)) < DIFFERENT_WORDS * len(words),
        "C": 100 * capitals > CAPITALS * len(text.decode()),
        "D": len(text.translate(None, SYMBOLS)) < len(text),
    }
    return "".join(letter for letter, fails in failed.items() if fails)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column(2)]
        failed = pa.array([failed_by_text(text) for text in texts], pa.string())
        hashes = pa.array([text_hash(text) for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), failed, hashes], ["id", "part", "failed", "text_hash"])


def failed_filters(docs: DataFrame, row_id: str, part: str, text: str = "text") -> DataFrame:
    """One row for each document: ``id``, ``part`` and ``failed``, the letters of the filters that it fails.

    A missing text is an empty one and a missing part an empty string. A document
    fails E if one with a smaller row_id has the same text; a missing row_id comes
    after all others. Rows that share both row_id and text don't count as copies.
    """
    fields = [StructField("id", docs.schema[row_id].dataType), StructField("part", StringType()), StructField("failed", StringType()), StructField("text_hash", LongType())]
    rows = docs.select(
        F.col(row_id).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(text, F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(_judged, StructType(fields))
    first = first_documents(docs, row_id, text).select(F.col("id").alias("first"), F.col("text_hash").alias("hash"))
    joined = rows.join(first, F.col("id").eqNullSafe(F.col("first")) & (F.col("text_hash") == F.col("hash")), "left")
    copied = F.when(F.col("hash").isNull(), "E").otherwise("")
    return joined.select("id", "part", F.concat("failed", copied).alias("failed"))


def filter_interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters does, for each part.

    judged has a row for each document: ``part``, ``failed``, and the booleans
    ``good`` and ``toxic``, which may be missing. Counts within the part: ``kept``
    after the step and ``removed`` by it, ``redundant`` (fails its filter but is
    gone before), ``unique_fails`` (fails no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here), and ``shapley``, what its filter removes over all
    orders. No documents give no rows.
    """
    counts = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations(filters)))
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') <> failed"))
        .withColumn("fails", F.contains("failed", "filter"))
    )
    here = F.col("fails") & ~F.col("gone")

    def total(column: str, rows: Column) -> Column:
        return F.sum(F.when(rows, F.col(column)).otherwise(0))

    done = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", ~F.col("fails") & ~F.col("gone")).alias("kept"),
        total("n", here).alias("removed"),
        total("n", F.col("fails") & F.col("gone")).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
    )
    return done.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")

"""Importance resampling of a corpus towards a target.

Two generative models over hashed word n-grams are counted, one on target
texts and one on all texts. A document's weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the logarithm of each
weight and keeping the largest sums samples documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Block, blocks, spaced_table, window_hashes

#: Size of the hashed feature table. It bounds what the driver and each task hold of the models.
BUCKETS = 1 << 18
#: Labelled documents that the target model is fitted on, at most.
TARGET_ROWS = 20_000
#: Occurrences of each feature that the target model takes over from the corpus. They shrink ratios that few occurrences tell.
PRIOR = 5.0

_TABLE = spaced_table(fold=True)


def _features(block: Block, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every word and every pair of neighbouring words."""
    hashes, doc = block.hashes(), block.doc_of_word()
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    features = np.concatenate([hashes, window_hashes(hashes, 2)[pairs]])
    return (features % np.uint64(buckets)).astype(np.int64), np.concatenate([doc, doc[pairs]])


def _count(text: str, target: str, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            chosen = batch.column(target).to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column(text), _TABLE):
                feature, doc = _features(block, buckets)
                counts[0] += np.bincount(feature, minlength=buckets)
                counts[1] += np.bincount(feature[chosen[block.rows[0] : block.rows[1]][doc]], minlength=buckets)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "n_all", "n_target"]
        )

    return run


def fit_ratio(docs: DataFrame, is_target: Column, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of target to corpus probability for each bucket, counted over all documents.

    The target model is smoothed by the corpus model, so every bucket has its
    ratio, nearer to 0 the less its count tells. Without target texts all ratios
    are 0.
    """
    flagged = docs.select(F.col(text).alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    counted = flagged.mapInArrow(_count("text", "target", buckets), "bucket long, n_all long, n_target long")
    rows = counted.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toPandas()
    everywhere, target = np.zeros(buckets), np.zeros(buckets)
    everywhere[rows["bucket"]] = rows["n_all"]
    target[rows["bucket"]] = rows["n_target"]
    if not target.sum():
        return np.zeros(buckets)
    expected = target.sum() * everywhere / everywhere.sum()
    return np.log((target + PRIOR) / (expected + PRIOR))


def _weigh(ratio, text: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratio.value
        for batch in batches:
            for block in blocks(batch.column(text), _TABLE):
                part = batch.slice(block.rows[0], block.rows[1] - block.rows[0])
                feature, doc = _features(block, len(table))
                weight = np.bincount(doc, table[feature], minlength=block.n_docs)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(weight, pa.float64())], [*keep, "log_weight"]
                )

    return run


def log_weights(docs: DataFrame, ratio: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with ``log_weight``, the log ratio of its target and corpus probability; 0 for a text without words."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != "log_weight"]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "log_weight double"])
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(_weigh(shared, text, keep), schema)


def _threshold(ranks: DataFrame, k: int) -> int:
    """The k-th largest of a column of whole numbers, found by counting 16 bits at a time."""
    prefix, left = None, k
    for shift in (48, 32, 16, 0):
        part = ranks if prefix is None else ranks.filter(F.shiftright("rank", shift + 16) == prefix)
        counts = part.groupBy(F.shiftright("rank", shift).alias("part")).count().collect()
        for row in sorted(counts, key=lambda r: -r["part"]):
            if left <= row["count"]:
                prefix = row["part"]
                break
            left -= row["count"]
    return prefix


def gumbel_top_k(weighted: DataFrame, share: float, key: str, seed: int = 0) -> DataFrame:
    """The rows with ``kept``: true for a sample of this share, drawn without replacement by ``log_weight``.

    The noise is a function of the key and the seed, so a rerun draws the same
    sample. Sums are compared to a thousandth; rows that tie with the last one
    kept are kept too. weighted is read several times, so it should be stored.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    tie = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(1 << 20))
    rank = F.shiftleft(F.floor(noisy * 1000).cast("long"), 20).bitwiseOR(tie)
    ranked = weighted.withColumn("rank", rank)
    k = round(share * weighted.count())
    if k <= 0:
        return weighted.withColumn("kept", F.lit(False))
    return ranked.withColumn("kept", F.col("rank") >= _threshold(ranked.select("rank"), k)).drop("rank")

"""Vectors projected on their leading components and scaled to unit variance.

The covariance is never built. Its products with a few directions are summed up
by Spark over blocks of centred vectors, and an eigenvalue iteration on the
driver, which holds some directions only, asks for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from tidemark.llm.eigen import leading_eigenpairs
from tidemark.session import scratch_path

COMPONENTS = 8
#: Larger entries are held at this size, which keeps their sums in range.
LARGEST = 2.0**42


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """floor(scale * entry) + offset for each entry of an array, as longs; null if any entry is missing or not finite."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    held = F.transform(vector, lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.when(whole, F.transform(held, lambda c: F.floor(c) + offset))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs each batch's vectors into one binary value beside the list of their ids."""
    for batch in batches:
        if len(batch):
            entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i8")
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([ids, pa.array([entries.tobytes()], pa.binary())], ["ids", "entries"])


def _entries(value: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<i8").reshape(-1, size)


def _summed(blocks: DataFrame, size: int, width: int, terms, kind: str, total: str) -> list:
    """The sum over all blocks of what terms gives for a block's vectors, size * width numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = 0
        for batch in batches:
            for value in batch.column(0):
                own = own + terms(_entries(value, size))
        if not isinstance(own, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * width), pa.int64()), pa.array(own.ravel())], ["place", "value"])

    parts = blocks.select("entries").mapInArrow(run, f"place long, value {kind}")
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast(total)).alias("value")).collect()
    return [value for _, value in sorted((row["place"], row["value"]) for row in rows)]


@dataclass(frozen=True)
class _Means:
    """Each dimension's mean as a whole number and the rest, so that centring whole numbers costs no digits."""

    whole: np.ndarray
    rest: np.ndarray

    def centre(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.whole).astype(float) - self.rest


def _deviations(entries: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """Sum of (n * x - sum)**2 over the dimensions, exact as longs wrap around; null where it is too large for one."""
    exact = entries * np.int64(n) - sums
    exact = (exact * exact).sum(axis=1)
    about = ((entries.astype(float) * n - sums.astype(float)) ** 2).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=about > 2.0**63 * 0.999)


def whiten(vectors: DataFrame, row_id: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, one row for each: row_id, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    vector is an array of longs. The components are unit eigenvectors of the
    covariance of all vectors, numbered from 1 by falling variance. ``n`` is the
    number of vectors and ``deviation`` the sum of (n * x - sum)**2 over a vector's
    dimensions, null beyond a long. ``explained`` is the component's share of all
    variance and ``identity_error`` how far the covariance of what is returned is
    from the identity. Rows without a vector, or with null or no entries, are left
    out, as are vectors that aren't as long as most. Components without variance
    can't be scaled and give no rows. Repeated rows and missing ids stay; other
    columns are left out.
    """
    spark = vectors.sparkSession
    id_field = StructField("id", vectors.schema[row_id].dataType)
    whole = vectors.select(F.col(row_id).alias("id"), F.col(vector).alias("vector")).filter((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    out = StructType(
        [
            StructField(row_id, id_field.dataType),
            StructField("component", IntegerType()),
            *(StructField(name, LongType()) for name in ("n", "deviation")),
            *(StructField(name, DoubleType()) for name in ("whitened", "explained", "identity_error")),
        ]
    )
    common = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], out)
    size, n = common
    path = scratch_path(spark, "vectors")
    packed = StructType([StructField("ids", ArrayType(id_field.dataType)), StructField("entries", BinaryType())])
    whole.filter(F.size("vector") == size).mapInArrow(_blocks, packed).write.parquet(path)
    blocks = spark.read.schema(packed).parquet(path)

    sums = [int(s) for s in _summed(blocks, size, 1, lambda x: x.sum(axis=0), "long", "decimal(38,0)")]
    means = _Means(np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums]))
    trace = sum(_summed(blocks, size, 1, lambda x: (means.centre(x) ** 2).sum(axis=0), "double", "double")) / n

    def product(directions: np.ndarray) -> np.ndarray:
        """The covariance times the directions."""

        def terms(entries: np.ndarray) -> np.ndarray:
            centred = means.centre(entries)
            return centred.T @ (centred @ directions)

        total = _summed(blocks, size, directions.shape[1], terms, "double", "double")
        return np.array(total).reshape(size, -1) / n

    variances, axes = leading_eigenpairs(product, size, components)
    kept = variances > size * np.finfo(float).eps * max(variances[0], 0)
    variances, axes = variances[kept], axes[:, kept]
    if not len(variances):
        return spark.createDataFrame([], out)
    scaled = axes / np.sqrt(variances)
    identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max())
    explained = variances / trace
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).astype(np.int64)
    count = len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, value in zip(batch.column(0), batch.column(1)):
                entries = _entries(value, size)
                rows = np.repeat(np.arange(len(entries)), count)
                columns = [
                    ids.values.take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(entries))),
                    pa.array(np.full(len(rows), n), pa.int64()),
                    _deviations(entries, wrapped, n).take(pa.array(rows)),
                    pa.array((means.centre(entries) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(entries))),
                    pa.array(np.full(len(rows), identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, out.names)

    return blocks.mapInArrow(project, out)

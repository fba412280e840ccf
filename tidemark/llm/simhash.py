"""Near-duplicate texts by SimHash fingerprints, found through a multi-index of fingerprint halves.

Fingerprints that differ in two bits or fewer differ in at most one bit of one
of their halves. Each fingerprint is kept in two tables, by its first and by its
second half, and looks in both for its own half and for those one bit away.
What it finds there is compared in full.

A half that many fingerprints share would give a pair for each two of them. Such
fingerprints, and those that look there, meet at whole fingerprints instead: two
of them are at most two bits apart just where both are within one bit of the same
64 bits. No more than 65 fingerprints are that near a point, however many texts
there are, and all of them are linked, so one link each is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tidemark.operators.components import components
from tidemark.session import scratch_path

SHINGLE = 3
SEED = 42
DISTANCE = 2
#: Fingerprints that share a half before they meet at whole fingerprints instead.
CROWD = 64


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number; 0 for a text without words."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[min(SHINGLE, len(words)) - 1 :].tolist())] if words else [0]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    often = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(often, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        found = pa.array([fingerprint(text.as_py() or b"") for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "fingerprint"])


def _halves(value: Column) -> Column:
    """Both halves of a fingerprint; bit 32 tells the second from the first."""
    return F.array(F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(2**32 - 1)).bitwiseOR(F.lit(2**32)))


def _flipped(value: Column, width: int) -> Column:
    """The value with each of its lowest bits flipped in turn."""
    bits = F.array(*(F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(width)))
    return F.transform(bits, lambda bit: value.bitwiseXOR(bit))


def similar_fingerprints(found: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints at most DISTANCE bits apart, enough to hold each group together."""
    table = found.select(F.col("fingerprint").alias("b"), F.explode(_halves(F.col("fingerprint"))).alias("half"))
    crowded = table.groupBy("half").agg(F.count("*").alias("n")).filter(F.col("n") > CROWD).select("half")
    own = found.select(F.col("fingerprint").alias("a"), F.explode(_halves(F.col("fingerprint"))).alias("own"))
    # Of two halves one bit apart, the one without the bit looks for the other.
    near = F.filter(_flipped(F.col("own"), 32), lambda half: half >= F.col("own"))
    looked_up = own.select("a", F.explode(F.array_append(near, F.col("own"))).alias("half"))

    different = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = looked_up.join(table.join(crowded, "half", "left_anti"), "half").filter(different.between(1, DISTANCE)).select("a", "b")

    near_crowds = looked_up.join(crowded, "half", "left_semi").select("a").distinct()
    points = near_crowds.select("a", F.explode(F.array_append(_flipped(F.col("a"), 64), F.col("a"))).alias("point"))
    meeting = points.groupBy("point").agg(F.collect_set("a").alias("met")).filter(F.size("met") > 1)
    stars = meeting.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).filter("a <> b")
    return pairs.union(stars).distinct()


def simhash_groups(docs: DataFrame, row_id: str, text: str = "text") -> DataFrame:
    """Every document's row_id with the ``fingerprint`` of its text (a long) and its ``component_id``.

    Words stand between spaces, tabs and line ends, A-Z read as a-z. A
    fingerprint's bit is set where it is set in over half the hashes of the text's
    runs of three words; a text of fewer words is one run. Documents whose
    fingerprints are joined by links of at most two different bits share a
    ``component_id``, the least row_id among them. Missing and empty texts have
    fingerprint 0, which is linked like any other. Repeated rows stay, a missing
    row_id stays missing and doesn't count as the least, and other columns are
    left out.
    """
    spark = docs.sparkSession
    schema = StructType([StructField("id", docs.schema[row_id].dataType), StructField("fingerprint", LongType())])
    path = scratch_path(spark, "fingerprints")
    docs.select(row_id, text).mapInArrow(_fingerprints, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)

    path = scratch_path(spark, "different-fingerprints")
    rows.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(path)
    different = spark.read.parquet(path)
    roots = components(similar_fingerprints(different)).withColumnRenamed("node", "fingerprint")
    rooted = different.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("least", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(row_id), "fingerprint", "component_id")

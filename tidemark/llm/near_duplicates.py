"""Near-duplicate texts by a chosen-path similarity join on word shingles.

Texts that share most shingles also agree on most samples of them. Each run
puts texts into buckets by one sampled shingle, and all texts of a bucket are
compared: by min-hash signatures first, then exactly on their shingle sets.
Large buckets are compared part by part, so that no task holds many texts. Very
large ones are first split by further samples, which parts texts that share
only some passage. The runs are repeated until a pair at the threshold is missed
with less than the accepted probability, more often for texts that were split.

Equal texts are one text throughout. A pair is checked where it first meets.
There its link is counted, and the links found together are passed on as a
spanning forest, so a large group of copies gives few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import text_key
from tidemark.llm.words import alphanumeric_table, blocks, mix, shingles
from tidemark.operators.components import components
from tidemark.session import scratch_path

SHINGLE = 5
THRESHOLD = 0.8
#: Probability that a pair at the threshold shares a bucket in some run.
RECALL = 0.99999
#: Texts in a part of a bucket. Two parts are compared at a time.
BUCKET = 500
#: Parts of a bucket that isn't split by further samples.
PARTS = 8
#: Samples that a bucket can be made by. What they leave together is compared whole, however large.
DEPTH = 3
SIGNATURE = 64
#: Signatures may understate a similarity by so much before a candidate is dropped unchecked: five standard errors.
SLACK = 0.25

_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(text: str, emit):
    """A function for mapInArrow that hands emit each block's rows, shingles and their document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text), alphanumeric_table()):
                part = batch.slice(block.rows[0], block.rows[1] - block.rows[0])
                found, begins = shingles(block, block.hashes(), SHINGLE)
                bounds = np.searchsorted(begins, block.first)
                yield emit(part, found, bounds)

    return run


def _signatures(part: pa.RecordBatch, found: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(np.diff(bounds))
    least = np.empty((len(some), SIGNATURE), np.uint32)
    for k, factor in enumerate(_FACTORS):
        if len(some):
            least[:, k] = np.minimum.reduceat(found * factor, bounds[some]) >> np.uint64(32)
    return pa.RecordBatch.from_arrays([part.column("_key").take(pa.array(some)), pa.array([x.tobytes() for x in least], pa.binary())], ["node", "signature"])


def _shingle_sets(part: pa.RecordBatch, found: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    short = (found >> np.uint64(32)).astype(np.uint32)
    sets = [np.unique(short[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.RecordBatch.from_arrays([part.column("_key"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's parent and root in a spanning forest of a matrix of links; roots are their own parents."""
    parent, root = np.arange(len(linked)), np.arange(len(linked))
    left = np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            parent[new], root[new] = at, start
            reached.extend(new.tolist())
    return parent, root


def _first_met(texts: pa.Table) -> np.ndarray:
    """Which pairs of a block's texts are to be compared in it: those that shared no bucket in an earlier run.

    In a block of two parts these are the pairs across them, as each part is a block of its own too.
    """
    part = texts.column("part").to_numpy()
    met = texts.column("met").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
    pairs = part[:, None] != part if texts.column("crossed")[0].as_py() else ~np.eye(len(part), dtype=bool)
    for earlier in met[:, : texts.column("run")[0].as_py()].T:
        pairs &= (earlier[:, None] != earlier) | (earlier == 0)
    return pairs


def _candidates(texts: pa.Table) -> pa.Table:
    """A block's texts that may be similar to another one, in groups that hold all such pairs."""
    signatures = np.frombuffer(b"".join(texts.column("signature").to_pylist()), np.uint32).reshape(len(texts), -1)
    agree = np.zeros((len(texts), len(texts)), np.uint8)
    for values in signatures.T:
        agree += values[:, None] == values
    close = agree >= (THRESHOLD - SLACK) * SIGNATURE
    close &= _first_met(texts)
    root = _forest(close)[1]
    texts = texts.drop_columns(["signature"]).append_column("part_of", pa.array(root, pa.int64()))
    return texts.filter(pa.array(close.any(axis=1)))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    shingle, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = held > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[a:b], column[a:b] - begin] = 1
        total += holds @ holds.T
    return total


def _links(texts: pa.Table) -> pa.Table:
    """For each text its number of similar texts among the pairs to compare, and one of them unless it is a root of their forest."""
    sets = [np.frombuffer(x, np.uint32) for x in texts.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    shared = _shared(sets)
    similar = (shared >= THRESHOLD * (sizes[:, None] + sizes - shared)) & _first_met(texts)
    parent = _forest(similar)[0]
    nodes = texts.column("node").combine_chunks()
    others = nodes.take(pa.array(parent, mask=parent == np.arange(len(parent))))
    counts = pa.array(similar.sum(axis=1), pa.int64())
    return pa.table({"a": nodes, "b": others, "n": counts}).filter(pa.array(similar.any(axis=1)))


def _runs(recall: float, samples: int) -> int:
    """Runs after which a pair at the threshold that meets where this many samples agree has met with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - THRESHOLD**samples))


def _buckets(signed: DataFrame, runs: range) -> tuple[DataFrame, DataFrame | None]:
    """(run, node, bucket, size) of every bucket that holds two texts or more, and the texts whose buckets were split, if any."""

    def path(run: int) -> Column:
        samples = ((run * DEPTH + k) % SIGNATURE for k in range(DEPTH))
        return F.struct(F.lit(run).alias("run"), *(F.substring("signature", 4 * s + 1, 4).alias(f"s{k}") for k, s in enumerate(samples)))

    entries = signed.select("node", F.inline(F.array(*(path(run) for run in runs)))).withColumn("bucket", F.xxhash64("run", "s0"))
    done = split = None
    for level in range(1, DEPTH + 1):
        stored = scratch_path(signed.sparkSession, "paths")
        sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        entries.join(sizes, "bucket").write.parquet(stored)
        sized = signed.sparkSession.read.parquet(stored)
        large = (F.col("size") > BUCKET * PARTS) & F.lit(level < DEPTH)
        whole = sized.filter(~large).select("run", "node", "bucket", "size")
        done = whole if done is None else done.union(whole)
        rest = sized.filter(large)
        if rest.isEmpty():
            break
        split = rest.select("node").distinct() if split is None else split
        entries = rest.drop("size").withColumn("bucket", F.xxhash64("bucket", f"s{level}"))
    return done, split


def _blocks(signed: DataFrame, recall: float) -> DataFrame:
    """The texts to compare with each other, by ``block``: a part of a bucket or two.

    ``met`` has a text's bucket in each run, 0 where it was alone. A pair whose
    buckets weren't split meets where one sample agrees, any other where DEPTH
    samples do; split texts get as many more runs as that takes.
    """
    runs = _runs(recall, 1)
    placed, split = _buckets(signed, range(runs))
    if split is not None:
        more = range(runs, _runs(recall, DEPTH))
        placed, runs = placed.union(_buckets(signed.join(split, "node", "left_semi"), more)[0]), more.stop
    places = placed.groupBy("node").agg(
        F.collect_list(F.struct("run", "bucket", "size")).alias("places"),
        F.array(*(F.coalesce(F.max(F.when(F.col("run") == run, F.col("bucket"))), F.lit(0)) for run in range(runs))).alias("met"),
    )
    rows = places.join(signed, "node").select("node", "signature", "met", F.inline("places"))
    n_parts = F.ceil(F.col("size") / BUCKET)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), n_parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)))
    return rows.select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        "run",
        "node",
        "part",
        (F.col("part") != F.col("other")).alias("crossed"),
        "met",
        "signature",
    )


def similar_links(keyed: DataFrame, text: str, recall: float = RECALL) -> DataFrame:
    """Links (a, b) between the keys of different texts with similar shingles, enough to hold each group together.

    ``n`` adds up to the number of texts that are similar to a; b can be null.
    """
    spark = keyed.sparkSession
    texts = keyed.select("_key", text)
    path = scratch_path(spark, "signatures")
    texts.mapInArrow(_sets(text, _signatures), "node string, signature binary").dropDuplicates(["node"]).write.parquet(path)
    signed = spark.read.parquet(path)
    path = scratch_path(spark, "candidates")
    compared = _blocks(signed, recall)
    compared.groupBy("block").applyInArrow(_candidates, compared.drop("signature").schema.add("part_of", "long")).write.parquet(path)
    candidates = spark.read.parquet(path)

    wanted = candidates.select(F.col("node").alias("_key")).distinct()
    path = scratch_path(spark, "shingles")
    # The few keys are hashed, so the texts needn't be sorted.
    texts.join(wanted.hint("shuffle_hash"), "_key", "left_semi").mapInArrow(_sets(text, _shingle_sets), "node string, shingles binary").dropDuplicates(
        ["node"]
    ).write.parquet(path)
    path, sets = scratch_path(spark, "links"), spark.read.parquet(path)
    candidates.join(sets, "node").groupBy("block", "part_of").applyInArrow(_links, "a string, b string, n long").write.parquet(path)
    return spark.read.parquet(path)


def _classes(docs: DataFrame, row_id: str, text: str, recall: float) -> DataFrame:
    """Every document's ``id`` and ``_key``, the ``root`` text of its class and its text's ``n_links``."""
    keyed = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"), text_key(F.col(text)).alias("_key"))
    links = similar_links(keyed, "text", recall)
    roots = components(links)
    counts = links.groupBy(F.col("a").alias("_key")).agg(F.sum("n").alias("n_links"))
    linked = roots.withColumnRenamed("node", "_key").join(counts, "_key")
    rows = keyed.select("id", "_key").join(linked, "_key", "left")
    return rows.select("id", "_key", F.coalesce("least", "_key").alias("root"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicate_classes(docs: DataFrame, row_id: str, text: str = "text", recall: float = RECALL) -> DataFrame:
    """Every document's row_id with ``_key``, ``class_id`` and ``n_links``.

    Two texts are similar where at least 0.8 of the runs of five words that
    either has are in both; words are letters, digits and non-ASCII characters,
    A-Z read as a-z, and a text of fewer words counts as one run. Documents
    whose texts are equal or joined by similar ones share a ``class_id``, the
    least row_id among them. ``n_links`` is the number of different texts that are
    similar to a document's. Texts without words, null among them, are similar
    to their equals only.
    """
    rows = _classes(docs, row_id, text, recall)
    least = rows.groupBy("root").agg(F.min("id").alias("class_id"))
    return rows.join(least, "root").select(F.col("id").alias(row_id), "_key", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, row_id: str, text: str = "text") -> DataFrame:
    """One document of each class, the one with the least row_id; columns as they were.

    Repeated rows count as copies. A missing row_id comes after all others.
    Different texts stay, also where they have no row_id or share one.
    """
    rows = _classes(docs, row_id, text, RECALL)
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("without"), "id", "_key")).alias("first")).select("first.id", "first._key")
    keyed = docs.select(F.col(row_id).alias("id"), text_key(F.col(text)).alias("_key"), F.struct("*").alias("document"))
    kept = keyed.join(first, (keyed["_key"] == first["_key"]) & keyed["id"].eqNullSafe(first["id"]), "left_semi")
    return kept.dropDuplicates(["_key", "id"]).select("document.*")

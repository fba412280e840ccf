"""Compressed tries of texts, and the first document of each different text in a corpus.

A trie shares the common beginnings of its texts, and each text ends at a
terminal that holds the least id put in for it. The corpus is dealt out by range
of the texts' beginnings, so that equal texts meet in one trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tidemark.session import scratch_path

#: Bytes of different texts that a trie is meant to hold at most.
TRIE_BYTES = 128_000_000
#: Bytes that may share a beginning in any case.
LEAST_BYTES = 1_000_000
#: Bytes of a text's beginning that ranges are cut by, at first. It grows until no beginning holds too much.
PREFIX = 8

_NOTHING = object()


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie. A node is a list of the least id that ends there and its edges, by first byte."""

    def __init__(self) -> None:
        self._root = [_NOTHING, {}]
        self.bytes = 0

    def insert(self, text: bytes, row_id: object) -> None:
        """Adds a text, or lowers the id at its terminal. None counts as larger than every id."""
        node, at = self._root, 0
        while at < len(text):
            edge = node[1].get(text[at])
            if edge is None:
                self.bytes += len(text) - at
                node[1][text[at]] = (text[at:], [row_id, {}])
                return
            label, below = edge
            if not text.startswith(label, at):
                size = _shared(label, text[at : at + len(label)])
                fork = [_NOTHING, {label[size]: (label[size:], below)}]
                node[1][text[at]] = (label[:size], fork)
                label, below = label[:size], fork
            node, at = below, at + len(label)
        held = node[0]
        if held is _NOTHING or held is None or (row_id is not None and row_id < held):
            node[0] = row_id

    def terminals(self) -> Iterator[tuple[bytes, object]]:
        """Every text with the least id put in for it."""
        left = [(b"", self._root)]
        while left:
            text, (row_id, edges) = left.pop()
            if row_id is not _NOTHING:
                yield text, row_id
            left.extend((text + label, below) for label, below in edges.values())


def text_hash(text: bytes) -> int:
    """A signed 64-bit hash of a text's bytes."""
    value = xxh64_intdigest(text)
    return value - (value >> 63 << 64)


def _tries(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[TextTrie]:
    """Tries of the batches' (id, text) rows, each given out once it holds so many bytes."""
    trie = TextTrie()
    for batch in batches:
        for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            trie.insert(text.as_py(), row_id)
            if trie.bytes > most:
                yield trie
                trie = TextTrie()
    yield trie


def _combined(id_type: pa.DataType):
    """A function for mapInArrow that gives each text once for each trie of a task, with its least id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie in _tries(batches, TRIE_BYTES):
            texts, ids, hashes = [], [], []
            for text, row_id in trie.terminals():
                texts.append(text)
                ids.append(row_id)
                hashes.append(text_hash(text))
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(texts, pa.binary()), pa.array(hashes, pa.int64())], ["id", "text", "text_hash"])

    return run


def _firsts(id_type: pa.DataType):
    """A function for mapInArrow that gives the least id of each text in the task's trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie in _tries(batches, float("inf")):
            found = [(row_id, text_hash(text)) for text, row_id in trie.terminals()]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], id_type), pa.array([x[1] for x in found], pa.int64())], ["id", "text_hash"])

    return run


def _prefix_length(texts: DataFrame, most: int) -> int:
    """The length at which no beginning is shared by different texts of more than so many bytes together."""
    size = PREFIX
    while True:
        shared = texts.groupBy(F.substring("text", 1, size)).agg(
            F.sum(F.length("text")).alias("held"), (F.min("text_hash") < F.max("text_hash")).alias("differ")
        )
        if shared.filter(F.col("differ") & (F.col("held") > most)).isEmpty():
            return size
        size *= 4


def first_documents(docs: DataFrame, row_id: str, text: str = "text") -> DataFrame:
    """(id, text_hash) for each different text: the least row_id that has it, and the text's hash.

    A missing text is an empty one. A missing row_id comes after all others.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    id_type: DataType = docs.schema[row_id].dataType
    fields = [StructField("id", id_type), StructField("text", BinaryType()), StructField("text_hash", LongType())]
    path = scratch_path(spark, "different-texts")
    rows = docs.select(F.col(row_id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    rows.mapInArrow(_combined(to_arrow_type(id_type)), StructType(fields)).write.parquet(path)
    texts = spark.read.parquet(path)
    held = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    ranges = max(4 * spark.sparkContext.defaultParallelism, 1 + held // TRIE_BYTES)
    prefix = F.substring("text", 1, _prefix_length(texts, max(LEAST_BYTES, held // ranges)))
    dealt = texts.select("id", "text").repartitionByRange(ranges, prefix)
    return dealt.mapInArrow(_firsts(to_arrow_type(id_type)), StructType([fields[0], fields[2]]))

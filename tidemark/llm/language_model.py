"""A bigram language model by deleted interpolation, over corpora of any size.

A token's probability mixes the maximum-likelihood estimates of its bigram, of
the token alone and of an even choice. The weights depend on how frequent the
context is. They are learned by expectation-maximisation on held-out counts:
each training token in turn is deleted from the counts and then predicted.

Counting moves packed arrays instead of a row for each n-gram. Documents are
taken in batches of some million tokens. A batch sends its distinct n-grams,
sorted by hash and cut into ranges; one task adds up a range over a group of
batches and answers each with the totals in the order it asked; the batch then
scores its documents. Where there are more batches than a group takes, each group
asks in turn with what it added up, in finer ranges. So every task is bounded, and
the rows grow with the corpus and the number of such levels, its logarithm. A
frequent n-gram is one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import blocks, spaced_table, window_hashes
from tidemark.session import scratch_path

#: Tokens in a batch, at least, but for the last of each task.
BATCH_TOKENS = 2_000_000
#: Bytes of text for each range of hashes.
RANGE_BYTES = 16_000_000
#: Ranges that n-grams are cut into at a time, at most; a power of two.
RANGES = 1024
#: Batches whose n-grams are added up in one task, about.
GROUP = 1024
#: Weights are learned for contexts seen 0, 1, 2-3, 4-7, ... times in training.
CONTEXTS = 40
#: Estimates are put into bins of half a power of two while the weights are learned.
BINS = 96

#: Names the place before a text's first word and after its last one.
END = np.uint64(0x5851F42D4C957F2D)
_TABLE = spaced_table(fold=True)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all first bytes before all second ones, compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _pairs(words: np.ndarray, stream: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct bigrams of a stream of word numbers by hash, and which one ends at each token."""
    both = window_hashes(np.concatenate([[END], words[stream]]), 2) >> np.uint64(64 - bits)
    return np.unique(both, return_inverse=True)


def _frequent_first(counts: np.ndarray) -> np.ndarray:
    """The places of a batch's words from the most frequent to the rarest; streams number words so, as small numbers pack well."""
    return np.argsort(-counts.astype(np.int64), kind="stable")


def _gather(text: str, keep: list[str], ranges: int, bits: int):
    """A function for mapInArrow: a row for each document, and one for each batch and range with its n-grams."""
    names = [*keep, "_train", "_batch", "_place", "_order", "_range", "_tokens", "_grams", "_counts"]

    def rows(part: pa.Table | None, schema: list[pa.Field], size: int, **values: list) -> pa.RecordBatch:
        columns = [part.column(f.name).combine_chunks() if part is not None else pa.nulls(size, f.type) for f in schema]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns += [pa.array(values[n], k) if n in values else pa.nulls(size, k) for n, k in zip(names[-7:], kinds)]
        return pa.RecordBatch.from_arrays(columns, names)

    def batch_rows(number: int, parts: list[pa.RecordBatch], streams: list[np.ndarray], sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        part, stream = pa.Table.from_batches(parts), np.concatenate(streams)
        train = np.repeat(part.column("_train").to_numpy(), sizes).astype(bool)
        words, numbers = np.unique(stream, return_inverse=True)
        ends = np.cumsum(sizes)
        rank = np.empty(len(words), np.uint32)
        rank[_frequent_first(np.bincount(numbers[train], minlength=len(words)))] = np.arange(len(words))
        tokens = [_pack(rank[numbers[a:b]]) for a, b in zip(ends - sizes, ends)]
        size = part.num_rows
        yield rows(part, part.schema, size, _batch=[number] * size, _place=range(size), _order=[0] * size, _tokens=tokens)
        pairs, which = _pairs(words, numbers, bits)
        for order, grams, index, width in ((1, words, numbers, 64), (2, pairs, which, bits)):
            counts = np.bincount(index[train], minlength=len(grams)).astype(np.uint64)
            cut = np.searchsorted(grams >> np.uint64(width - ranges.bit_length() + 1), np.arange(ranges + 1).astype(np.uint64))
            yield rows(
                None, part.schema, ranges, _batch=[number] * ranges, _order=[order] * ranges, _range=range(ranges),
                _grams=[_pack_sorted(grams[a:b]) for a, b in zip(cut, cut[1:])],
                _counts=[_pack(counts[a:b]) for a, b in zip(cut, cut[1:])],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, streams, sizes = [], [], []
        for batch in batches:
            for block in blocks(batch.column(text), _TABLE):
                parts.append(batch.slice(block.rows[0], block.rows[1] - block.rows[0]).select([*keep, "_train"]))
                streams.append(np.insert(block.hashes(), block.first[1:], END))
                sizes.append(block.counts + 1)
                if sum(map(len, streams)) >= BATCH_TOKENS:
                    yield from batch_rows(number, parts, streams, np.concatenate(sizes))
                    number, parts, streams, sizes = number + 1, [], [], []
        if parts:
            yield from batch_rows(number, parts, streams, np.concatenate(sizes))

    return run


def _added(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct n-grams that some batches ask for, their counts added up, and where each batch's are among them."""
    grams = [_unpack_sorted(x) for x in asked.column("_grams").to_pylist()]
    counts = np.concatenate([_unpack(x, np.uint64) for x in asked.column("_counts").to_pylist()])
    found, index = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(index, counts, minlength=len(found)).astype(np.int64)
    return found, totals, np.split(index, np.cumsum([len(g) for g in grams])[:-1])


def _answered(asked: pa.Table, totals: np.ndarray, places: list[np.ndarray], total: int, distinct: int) -> pa.Table:
    """Each batch's answer. The sums over all its n-grams stand in the first row."""
    # Bigrams are put together again from the words' hashes, so only these and their counts are sent back.
    words = asked.column("_order")[0].as_py() == 1
    once = [1] + [0] * (asked.num_rows - 1)
    return pa.table(
        {
            **{c: asked.column(c) for c in ("_batch", "_order", "_range")},
            **{c: asked.column(c) if words else pa.nulls(asked.num_rows, pa.binary()) for c in ("_grams", "_counts")},
            "_totals": pa.array([_pack(totals[p]) for p in places], pa.binary()),
            "_sum": pa.array([total * k for k in once], pa.int64()),
            "_distinct": pa.array([distinct * k for k in once], pa.int64()),
        }
    )


def _add_up(asked: pa.Table) -> pa.Table:
    """The totals of one range of n-grams over all batches, as an answer to each."""
    _, totals, places = _added(asked)
    return _answered(asked, totals, places, int(totals.sum()), int((totals > 0).sum()))


def _ask_on(bits: int, used: int):
    """A function for grouped batches: what they ask for together, in finer ranges. used: bits that tell their ranges apart."""

    def run(asked: pa.Table) -> pa.Table:
        found, totals, _ = _added(asked)
        order, group, parts = (asked.column(c)[0].as_py() for c in ("_order", "_group", "_range"))
        finer = RANGES.bit_length() - 1
        first = parts << finer
        prefix = found >> np.uint64((64 if order == 1 else bits) - used - finer)
        cut = np.searchsorted(prefix, np.arange(first, first + RANGES + 1).astype(np.uint64))
        return pa.table(
            {
                "_batch": pa.array([group] * RANGES, pa.int64()),
                "_order": pa.array([order] * RANGES, pa.int32()),
                "_range": pa.array(range(first, first + RANGES), pa.int64()),
                "_grams": pa.array([_pack_sorted(found[a:b]) for a, b in zip(cut, cut[1:])], pa.binary()),
                "_counts": pa.array([_pack(totals[a:b].astype(np.uint64)) for a, b in zip(cut, cut[1:])], pa.binary()),
            }
        )

    return run


def _pass_on(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """The answers that a group of batches got together, for each of them."""
    answers = answers.sort_by("_range")
    totals = np.concatenate([_unpack(x, np.int64) for x in answers.column("_totals").to_pylist()])
    sums = [int(np.sum(answers.column(c).to_numpy())) for c in ("_sum", "_distinct")]
    return _answered(asked, totals, _added(asked)[2], *sums)


ANSWER = "_batch long, _order int, _range long, _grams binary, _counts binary, _totals binary, _sum long, _distinct long"


def _answers(asked: DataFrame, bits: int, used: int) -> DataFrame:
    """The totals over all batches, for each row (_batch, _order, _range, _grams, _counts) that asks for them."""
    spark = asked.sparkSession
    groups = -(-asked.select("_batch").distinct().count() // GROUP)
    path = scratch_path(spark, "totals")
    if groups <= 1:
        asked.groupBy("_order", "_range").applyInArrow(_add_up, ANSWER).write.parquet(path)
        return spark.read.schema(ANSWER).parquet(path)
    grouped = asked.withColumn("_group", F.pmod(F.xxhash64("_batch"), F.lit(groups)))
    by_group = grouped.groupBy("_order", "_range", "_group")
    together = scratch_path(spark, "asked")
    by_group.applyInArrow(_ask_on(bits, used), asked.schema).write.parquet(together)
    above = _answers(spark.read.schema(asked.schema).parquet(together), bits, used + RANGES.bit_length() - 1)
    above = above.select("_order", F.floor(F.col("_range") / RANGES).alias("_above"), "_batch", "_range", "_totals", "_sum", "_distinct")
    by_group.cogroup(above.groupBy("_order", "_above", "_batch")).applyInArrow(_pass_on, ANSWER).write.parquet(path)
    return spark.read.schema(ANSWER).parquet(path)


def _count_tokens(keep: list[str], bits: int):
    """A function for cogrouped batches: each document with the training counts of its tokens, and of the bigrams that end at them."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("_order", "ascending"), ("_range", "ascending")])
        order = answers.column("_order").to_numpy()
        totals = answers.column("_totals").to_pylist()
        words = np.concatenate([_unpack_sorted(x) for x in answers.column("_grams").to_pylist() if x is not None])
        of_word, of_pair = (np.concatenate([_unpack(x, np.int64) for x, o in zip(totals, order) if o == k]) for k in (1, 2))
        counts = np.concatenate([_unpack(x, np.uint64) for x in answers.column("_counts").to_pylist() if x is not None])
        docs = docs.sort_by("_place")
        streams = [_unpack(x, np.uint32) for x in docs.column("_tokens").to_pylist()]
        ends = np.cumsum([len(s) for s in streams])
        stream = _frequent_first(counts)[np.concatenate(streams)]
        token, pair = of_word[stream], of_pair[_pairs(words, stream, bits)[1]]
        cuts = [(end - len(s), end) for s, end in zip(streams, ends)]
        columns = {c: docs.column(c) for c in [*keep, "_train"]}
        found = {n: pa.array([_pack(x[a:b]) for a, b in cuts], pa.binary()) for n, x in (("_of_token", token), ("_of_pair", pair))}
        return pa.table(columns | found)

    return run


class _Counts:
    """The counts of some documents' tokens, of the contexts before them and of their bigrams."""

    def __init__(self, docs: pa.RecordBatch):
        tokens = [_unpack(x, np.int64) for x in docs.column("_of_token").to_pylist()]
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.token = np.concatenate(tokens)
        self.pair = np.concatenate([_unpack(x, np.int64) for x in docs.column("_of_pair").to_pylist()])
        # A text begins after an end, which is also its own last token.
        self.context = np.concatenate([[0], self.token[:-1]])
        self.context[self.starts] = self.token[self.starts + self.sizes - 1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def context_class(count: np.ndarray) -> np.ndarray:
    """0 for contexts never seen in training, then one class for each doubling."""
    return np.minimum(np.frexp(count.astype(float))[1], CONTEXTS - 1)


def _bin(estimate: np.ndarray) -> np.ndarray:
    """0 for an estimate of 0, then one bin for each half power of two downwards from 1."""
    with np.errstate(divide="ignore"):
        return np.where(estimate > 0, np.clip(np.floor(-2 * np.log2(estimate)) + 1, 1, BINS - 1), 0).astype(np.int64)


def _deleted(total: int):
    """A function for mapInArrow: how many training tokens have which estimates once they are deleted from the counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            counts = _Counts(part)
            token, context, pair = counts.token - 1, counts.context - 1, counts.pair - 1
            of_pair = _bin(np.where(context > 0, pair / np.maximum(context, 1), 0))
            cells = (context_class(context) * BINS + of_pair) * BINS + _bin(token / max(total - 1, 1))
            found, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])

    return run


def learn_weights(cells: np.ndarray, counts: np.ndarray, distinct: int, steps: int = 50) -> np.ndarray:
    """Weights of bigram, token and even choice for each class of contexts, by expectation-maximisation."""
    middle = np.concatenate([[0.0], 2.0 ** (-(np.arange(BINS - 1) + 0.5) / 2)])
    kind = cells // BINS**2
    estimates = np.column_stack([middle[cells // BINS % BINS], middle[cells % BINS], np.full(len(cells), 1 / (distinct + 1))])
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(steps):
        shares = weights[kind] * estimates
        shares *= (counts / np.maximum(shares.sum(axis=1), 1e-300))[:, None]
        # One token's worth of each estimate keeps every weight above 0.
        gathered = np.ones((CONTEXTS, 3))
        np.add.at(gathered, kind, shares)
        weights = gathered / gathered.sum(axis=1, keepdims=True)
    # After a context that training lacks, there is no bigram estimate.
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _score(keep: list[str], total: int, distinct: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            counts = _Counts(part)
            own = weights[context_class(counts.context)]
            chance = own[:, 0] * counts.pair / np.maximum(counts.context, 1)
            chance += own[:, 1] * counts.token / max(total, 1) + own[:, 2] / (distinct + 1)
            base = np.log10((counts.token + 0.1) / (total + 0.1 * (distinct + 1)))
            known, base, score = (
                np.add.reduceat(x, counts.starts) for x in ((counts.token > 0).astype(np.int64), base, np.log10(chance))
            )
            results = [pa.array(counts.sizes, pa.int64()), pa.array(known), pa.array(base), pa.array(score)]
            names = [*keep, "_train", "n_tokens", "n_known", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in names[: len(keep) + 1]] + results, names)

    return run


RESULTS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_texts(docs: DataFrame, is_training: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with its log10 probability under a model of the training documents.

    Tokens are the words between spaces, tabs and line ends, A-Z read as a-z,
    and one end for each text; a null text has its end alone. Columns:
    ``held_out``, whether the model didn't learn from the document;
    ``n_tokens``; ``n_known``, those that training has; ``train_tokens``, the
    tokens in training; ``base_score``, under smoothed counts of single tokens;
    ``score``, under the interpolated bigram model. A null ``is_training`` means
    held out. ``keep`` names the columns to return besides, all by default;
    columns named like a result are replaced.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c not in RESULTS]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    ranges = min(RANGES, 1 << (size // RANGE_BYTES).bit_length())
    # Wide enough that about one bigram in a million shares its hash with another; a text has fewer than one for every four bytes.
    bits = min(64, max(40, (size // 4).bit_length() + 20))
    kept = [f"`{c}` {kinds[c]}" for c in keep]
    gathered = scratch_path(spark, "tokens")
    own = "_train boolean, _batch long, _place int, _order int, _range long, _tokens binary, _grams binary, _counts binary"
    flagged = docs.select(*dict.fromkeys([*keep, text]), F.coalesce(is_training, F.lit(False)).alias("_train"))
    rows = flagged.mapInArrow(_gather(text, keep, ranges, bits), ", ".join([*kept, own]))
    rows.withColumn("documents", F.col("_order") == 0).write.partitionBy("documents").parquet(gathered)
    stored = spark.read.schema(", ".join([*kept, own, "documents boolean"])).parquet(gathered)

    asked = stored.filter(~F.col("documents")).select("_batch", "_order", "_range", "_grams", "_counts")
    answers = _answers(asked, bits, ranges.bit_length() - 1)
    totals = answers.filter("_order = 1").agg(F.sum("_sum"), F.sum("_distinct")).first()
    total, distinct = (x or 0 for x in totals)

    texts = stored.filter("documents").select(*keep, "_train", "_batch", "_place", "_tokens").groupBy("_batch")
    with_answers = texts.cogroup(answers.select("_batch", "_order", "_range", "_grams", "_counts", "_totals").groupBy("_batch"))
    own, path = "_train boolean, _of_token binary, _of_pair binary", scratch_path(spark, "counts")
    with_answers.applyInArrow(_count_tokens(keep, bits), ", ".join([*kept, own])).write.parquet(path)
    counted = spark.read.schema(", ".join([*kept, own])).parquet(path)

    cells = counted.filter("_train").select("_of_token", "_of_pair").mapInArrow(_deleted(total), "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float), distinct)
    result = "_train boolean, n_tokens long, n_known long, base_score double, score double"
    scored = counted.mapInArrow(_score(keep, total, distinct, weights), ", ".join([*kept, result]))
    return scored.select(
        *keep, (~F.col("_train")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )

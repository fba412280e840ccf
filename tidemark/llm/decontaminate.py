"""Benchmark decontamination with suffix arrays of the training text.

Documents are cut into shards. In each shard the word positions at which a
benchmark window could begin are sorted by the words that follow them, which
makes a suffix array; a binary search of every test suffix then finds all
places where its first ``window`` words occur. Each place is extended to the
longest verbatim match by a search in the test items' own suffix array.

The test items are read in blocks of bounded size, and every block is searched
in all documents, so neither the driver nor a task holds more than one block
and one shard at a time. Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.names import with_free_names
from tidemark.llm.words import alphanumeric_table, blocks, shingles

#: Words of test items that are searched at once.
TEST_BLOCK_WORDS = 2_000_000
#: Bytes of text in a shard.
SHARD_BYTES = 4_000_000

RESULT = "n_words long, spans array<struct<first:long,last:long>>, items array<string>, longest_match long"


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of text, sorted by the depth words that start there (by doubling the compared length)."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < depth and len(text) > length:
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        found, rank = np.unique(rank * (len(text) + 1) + following, return_inverse=True)
        if len(found) == len(text):
            break
        length *= 2
    return np.argsort(rank, kind="stable")


def common_prefix(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """How many words a[i:] and b[j:] share at their start, up to depth. Both texts end with a mark the other lacks."""
    shared = np.zeros(len(i), np.int64)
    live = np.flatnonzero(depth > 0)
    while live.size:
        live = live[a[i[live] + shared[live]] == b[j[live] + shared[live]]]
        shared[live] += 1
        live = live[shared[live] < depth[live]]
    return shared


def insertion_points(
    text: np.ndarray, order: np.ndarray, queries: np.ndarray, at: np.ndarray, depth: np.ndarray, after: bool
) -> np.ndarray:
    """Where queries[at:at + depth] belongs in the suffix array: before the suffixes that start with it, or after them."""
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order), np.int64)
    open_ = np.flatnonzero(low < high)
    while open_.size:
        middle = (low[open_] + high[open_]) // 2
        i, j, most = order[middle], at[open_], depth[open_]
        shared = common_prefix(text, i, queries, j, most)
        whole = shared == most
        end = np.where(whole, 0, shared)
        right = np.where(whole, after, text[i + end] < queries[j + end])
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


class TestSuffixes:
    """A block of test items: their words as small numbers, their distinct windows, and the items each window is in."""

    __test__ = False

    def __init__(self, ids: list[str], texts: list[str], window: int):
        (block,) = blocks(pa.array(texts, pa.large_string()), alphanumeric_table(), 1 << 62)
        hashes = block.hashes()
        self.ids = np.array(ids, object)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        doc = block.doc_of_word()
        # Each item's words are followed by -1, which no document has.
        self.text = np.full(len(codes) + block.n_docs + 1, -1, np.int64)
        place = np.arange(len(codes)) + doc
        self.text[place] = codes + 1
        self.order = suffix_order(self.text, int(block.counts.max(initial=1)))

        keys, begins = shingles(block, hashes, window)
        lengths = np.minimum(block.counts[doc[begins]], window)
        _, one, same = np.unique(keys, return_index=True, return_inverse=True)
        self.starts, self.lengths = place[begins[one]], lengths[one]
        pairs = np.unique(np.column_stack([same, doc[begins]]), axis=0)
        self.window_items = pairs[:, 1]
        self.window_first = np.searchsorted(pairs[:, 0], np.arange(len(one) + 1))
        # The fewest words that a window has which starts with a given word.
        self.needed = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.needed, self.text[self.starts], self.lengths)
        # Most words of documents are told from the test items' by this table, without a search.
        self.shift = np.uint64(64 - min(26, len(self.vocabulary).bit_length() + 5))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[self.vocabulary >> self.shift] = True

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no test item has."""
        out = np.zeros(len(hashes), np.int64)
        if len(self.vocabulary):
            maybe = np.flatnonzero(self.maybe[hashes >> self.shift])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
            out[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return out

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places of all windows in a shard: word position, window, and length of the longest match from there."""
        none = np.empty(0, np.int64)
        n = len(codes)
        stop = codes == 0
        last = np.zeros(n + 1, bool)
        last[first] = True
        # A stretch is a run of test words within one document; it ends where the next word isn't one or is another document's.
        breaks = np.flatnonzero(stop | last[1:])
        if not n:
            return none, none, none
        following = breaks[np.searchsorted(breaks, np.arange(n))]
        left = following - np.arange(n) + ~stop[following]
        possible = ~stop & (self.needed[codes] <= left)
        if not possible.any():
            return none, none, none
        useful = np.zeros(n, bool)
        useful[following[possible]] = True
        kept = np.flatnonzero(useful[following] & ~stop)
        gap = np.concatenate([[0], np.cumsum(following[kept][1:] != following[kept][:-1])])
        text = np.zeros(len(kept) + gap[-1] + 2, np.int64)
        place = np.arange(len(kept)) + gap
        text[place] = codes[kept]
        word = np.full(len(text), -1, np.int64)
        word[place] = kept

        order = suffix_order(text, int(self.lengths.max()))
        order = order[word[order] >= 0]
        order = order[possible[word[order]]]
        present = np.zeros(len(self.needed), bool)
        present[codes[possible]] = True
        windows = np.flatnonzero(present[self.text[self.starts]])
        at, depth = self.starts[windows], self.lengths[windows]
        low = insertion_points(text, order, self.text, at, depth, after=False)
        high = insertion_points(text, order, self.text, at, depth, after=True)
        count = high - low
        each = np.repeat(np.arange(len(windows)), count)
        found = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[each]]

        whole = np.full(len(found), len(text), np.int64)
        near = insertion_points(self.text, self.order, text, found, whole, after=False)
        longest = np.maximum(
            common_prefix(text, found, self.text, self.order[np.minimum(near, len(self.order) - 1)], whole),
            common_prefix(text, found, self.text, self.order[np.maximum(near - 1, 0)], whole),
        )
        return word[found], windows[each], longest

    def items_of(self, doc: np.ndarray, window: np.ndarray) -> dict[int, set[str]]:
        """The names of the items whose windows each document holds."""
        pairs = np.unique(np.column_stack([doc, window]), axis=0)
        count = np.diff(self.window_first)[pairs[:, 1]]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        items = self.window_items[at + np.repeat(self.window_first[pairs[:, 1]], count)]
        out: dict[int, set[str]] = {}
        for row, item in np.unique(np.column_stack([np.repeat(pairs[:, 0], count), items]), axis=0).tolist():
            out.setdefault(row, set()).add(self.ids[item])
        return out


def _test_blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_words: int) -> Iterator[TestSuffixes]:
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit("")))
    for name, content in rows.toLocalIterator():
        ids.append(name)
        texts.append(content)
        size += len(content) // 5 + 1
        if size >= block_words:
            yield TestSuffixes(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids or size == 0:
        yield TestSuffixes(ids or [""], texts or [""], window)


def _search_pass(tests, text: str, keep: list[str]):
    """A function for mapInArrow that adds one block's matches to those of the blocks before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_of_tests = tests.value
        for batch in batches:
            for shard in blocks(batch.column(text), alphanumeric_table(), SHARD_BYTES):
                part = batch.slice(shard.rows[0], shard.rows[1] - shard.rows[0])
                doc = shard.doc_of_word()
                place, window, longest = block_of_tests.search(block_of_tests.codes(shard.hashes()), shard.first)
                edge = np.zeros(len(doc) + 1, np.int64)
                np.add.at(edge, place, 1)
                np.add.at(edge, place + block_of_tests.lengths[window], -1)
                most = np.zeros(shard.n_docs, np.int64)
                np.maximum.at(most, doc[place], longest)
                items = block_of_tests.items_of(doc[place], window)
                earlier = part.column("items").to_pylist()
                for row in np.flatnonzero(pc.list_value_length(part.column("spans")).to_numpy(zero_copy_only=False)):
                    items.setdefault(int(row), set()).update(earlier[row])
                    for span in part.column("spans")[int(row)].as_py():
                        edge[shard.first[row] + span["first"]] += 1
                        edge[shard.first[row] + span["last"]] -= 1
                hit = np.cumsum(edge[:-1]) > 0
                spans = [[] for _ in range(shard.n_docs)]
                for row in items:
                    own = np.diff(np.concatenate([[0], hit[shard.first[row] : shard.first[row + 1]], [0]]).astype(np.int8))
                    spans[row] = [
                        {"first": a, "last": b}
                        for a, b in zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist())
                    ]
                most = np.maximum(most, part.column("longest_match").to_numpy(zero_copy_only=False))
                where = pa.struct([("first", pa.int64()), ("last", pa.int64())])
                results = [
                    pa.array(shard.counts, pa.int64()),
                    pa.array(spans, pa.list_(where)),
                    pa.array([sorted(items.get(row, ())) for row in range(shard.n_docs)], pa.list_(pa.string())),
                    pa.array(most, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + results, [*keep, "n_words", "spans", "items", "longest_match"]
                )

    return run


def find_test_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
    block_words: int = TEST_BLOCK_WORDS,
) -> DataFrame:
    """Every document with the test items whose text it repeats, and where.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    An item counts where ``window`` consecutive words of it occur in a row; an
    item of fewer words, where all of them do.

    Added columns: ``n_words``; ``spans``, the stretches of words covered by
    matches (first word, and the word after the last); ``items``, the ids as
    sorted text; ``longest_match``, the words of the longest verbatim match.
    They replace columns of these names. ``keep`` names the columns to return
    besides, all by default. A null text has no words. Items without an id are
    named by an empty text; repeated ids count once. An empty benchmark matches
    nothing.
    """
    spark = docs.sparkSession
    added = ["n_words", "spans", "items", "longest_match"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    carried = list(dict.fromkeys([*keep, text]))
    out = docs.select(
        *carried,
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
        F.lit(0).cast("long").alias("longest_match"),
    )
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    tests = [spark.sparkContext.broadcast(b) for b in _test_blocks(benchmark, item_id, item_text, window, block_words)]
    for k, one in enumerate(tests):
        columns = keep if k == len(tests) - 1 else carried
        schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), RESULT])
        out = out.mapInArrow(_search_pass(one, text, columns), schema)
    return out


def hit_words(spans: str = "spans") -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])


def is_contaminated(share: float = 0.05) -> Column:
    """Whether at least this share of a document's words, and one at least, repeats test text."""
    return (hit_words() > 0) & (hit_words() * F.lit(1 / share) >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, **options) -> DataFrame:
    """The documents without those of whose words a share or more repeats test text; columns as they were.

    Options are those of find_test_text, without keep.
    """

    def clean(own: DataFrame) -> DataFrame:
        found = find_test_text(own, benchmark, **options)
        return found.filter(~is_contaminated(share)).drop("n_words", "spans", "items", "longest_match")

    return with_free_names(docs, options.get("text", "text"), clean)

"""Quality rules kept as a ledger of failure bits.

Every document is measured once and every rule evaluated once. The result, a
bit for each failed rule beside the measurements, is stored; policies, which
are versioned sets of rules, and ablations work on the bits alone and never
read a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.names import with_free_names
from tidemark.llm.words import Block, blocks, mix, spaced_table, span_hashes, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_same_words")
WINDOW = 8

#: Rules in the order of their bits. New rules go to the end, so that stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "stuttered_words": "2 * n_same_words > n_words",
}

#: Each version's rules. A published version isn't changed; a new one is added.
POLICIES = {
    "1": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "repeated_lines", "symbols", "short_words", "long_words", "stuttered_words"),
}
LATEST = "2"

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SEPARATED = spaced_table()


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not twice.size:
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _repeat_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Words in runs that occur again, and words that equal the one before."""
    doc, hashes = block.doc_of_word(), block.hashes()
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]))
    runs = window_hashes(hashes, WINDOW)
    whole = doc[: len(runs)] == doc[WINDOW - 1 :] if len(runs) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    again = at[_repeated(mix(runs[at] + doc[at].astype(np.uint64)))]
    edge = np.zeros(len(doc) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(doc[covered], minlength=block.n_docs), np.bincount(doc[same], minlength=block.n_docs)


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them that equal an earlier one."""
    feeds = np.flatnonzero(block.raw == 10)
    starts = np.union1d(block.offsets[:-1], feeds + 1)
    ends = np.minimum(np.append(starts[1:], len(block.raw)), np.append(feeds, len(block.raw))[np.searchsorted(feeds, starts)])
    held = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[held], ends[held]
    doc = np.searchsorted(block.offsets, starts, side="right") - 1
    keys = mix(span_hashes(block.raw, starts, ends, skip_zero=False) + doc.astype(np.uint64))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return np.bincount(doc, minlength=block.n_docs), np.bincount(doc[~first], minlength=block.n_docs)


def _measure(text: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text), _SEPARATED):
                part = batch.slice(block.rows[0], block.rows[1] - block.rows[0])
                n_lines, n_dup_lines = _lines(block)
                results = [
                    block.counts,
                    block.sums((block.data != 0) & (block.raw & 0xC0 != 0x80)),
                    block.sums(_SYMBOLS[block.raw]),
                    n_lines,
                    n_dup_lines,
                    *_repeat_words(block),
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(r, pa.int64()) for r in results], [*keep, *MEASURES]
                )

    return run


def failure_bits(rules: dict[str, str] = RULES) -> Column:
    """A bit for each rule that a measured document fails."""
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return bits


def mask(policy: str = LATEST) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with its measurements and ``failed_bits``.

    Words stand between spaces, tabs and line ends. ``word_chars`` counts the
    characters in words, ``n_symbols`` the characters #*$%&|<>, ``n_lines`` the
    lines that hold a word, ``n_dup_lines`` those of them that equal an earlier
    one, and ``n_repeat_words`` the words in runs of eight that occur twice or
    more, and ``n_same_words`` those that equal the word before. A null text has none of these. ``keep`` names the columns to return
    besides, all by default; columns named like a result are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (*MEASURES, "failed_bits")]
    carried = docs.select(*dict.fromkeys([*keep, text]))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{m} long" for m in MEASURES)])
    return carried.mapInArrow(_measure(text, keep), schema).withColumn("failed_bits", failure_bits())


def passes(policy: str = LATEST) -> Column:
    """Whether a document of the ledger fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(policy))) == 0


def apply_policy(docs: DataFrame, policy: str = LATEST, text: str = "text") -> DataFrame:
    """The documents that pass a policy; columns as they were."""
    return with_free_names(docs, text, lambda own: rule_ledger(own, text).filter(passes(policy)).drop(*MEASURES, "failed_bits"))


def ablation(ledger: DataFrame, policy: str = LATEST) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that only it rejects.

    The ledger is first reduced to a count for each set of failed rules, so the
    texts, and even the documents, aren't looked at again. An empty ledger
    gives zeros.
    """
    used = mask(policy)
    sets = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(used)).alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    totals = sets.agg(
        *(
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << names.index(rule))) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                F.coalesce(F.sum(F.when(F.col("bits") == 1 << names.index(rule), F.col("n"))), F.lit(0)).alias("n_only"),
            ).alias(rule)
            for rule in POLICIES[policy]
        )
    )
    return totals.select(F.inline(F.array(*POLICIES[policy])))

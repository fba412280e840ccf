"""Byte-pair encoding that reuses the tokens of passages which documents share.

A rolling hash cuts texts where their content says so, so a passage is cut
alike in whatever document it stands. Each chunk is encoded once and its
tokens are reused. A cut can fall inside a word, so the tokens next to it may
differ from those of the whole text: the joins are repaired by encoding the
text around each cut again, from the last place before it to the first place
after it at which the chunks' tokens and the whole text's must agree.

Such places are where a single space follows a character other than white
space and precedes one: a byte-level tokenizer always begins a new piece there,
whatever stands around. A chunk without two such places is encoded with its
neighbours.

Documents are dealt to tasks by a hash that texts with common lines tend to
share, so copies meet in one task's store of chunks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes whose hash decides about a cut, and the mean length of chunks in bytes (a power of two).
ROLLING_BYTES = 32
CHUNK_BYTES = 1024
#: Bytes of chunks, tokens and decoded texts that a task remembers; beyond it, it starts afresh.
STORE_BYTES = 64_000_000

_AGREED = re.compile(rb"(?<=[^\x00-\x20\x7f-\xff]) (?=[!-~])")
_GEAR = np.random.default_rng(1).integers(0, 2**32, 256, dtype=np.uint32)


def cuts(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where the rolling hash of the last ROLLING_BYTES bytes says to cut. It doubles each byte's share at each step."""
    rolling = _GEAR[data]
    length = 1
    while length < ROLLING_BYTES:
        shifted = rolling[:-length] << np.uint32(length)
        rolling = rolling.copy()
        rolling[length:] += shifted
        length *= 2
    return np.flatnonzero(rolling >> np.uint32(32 - (chunk_bytes.bit_length() - 1)) == 0) + 1


def pieces(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[tuple[bytes, bool]]:
    """The text in order as (piece, reusable): insides of chunks, and the joins between them. Each can be encoded alone."""
    out, done = [], 0
    bounds = [0, *cuts(np.frombuffer(text, np.uint8), chunk_bytes).tolist(), len(text)]
    for start, end in zip(bounds, bounds[1:]):
        first = _AGREED.search(text, start, end) if start else None
        begin = 0 if not start else first.start() if first else -1
        last = text.rfind(b" ", max(begin, start) + 1, end - 1)
        while last > begin and not _AGREED.match(text, last):
            last = text.rfind(b" ", max(begin, start) + 1, last)
        stop = end if end == len(text) else last
        if begin < 0 or stop <= begin:
            continue
        if begin > done:
            out.append((text[done:begin], False))
        out.append((text[begin:stop], True))
        done = stop
    if done < len(text):
        out.append((text[done:], False))
    return out


#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def public_tokenizer(folder: str | None = None) -> str:
    """The JSON of the byte-level tokenizer byte_bpe_50k in a folder; by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@lru_cache(maxsize=2)
def byte_tokenizer(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer that a JSON file of the tokenizers library describes, in a form that encodes new words faster.

    In such a file, printable bytes stand for themselves and the others for the characters from 256 on; ids follow the order of merges.
    """
    described = json.loads(tokenizer_json)
    if described["pre_tokenizer"]["type"] != "ByteLevel" or described["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only byte-level tokenizers that add no space are supported")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("described", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """A tokenizer with the tokens and decoded texts of the chunks it has seen."""

    def __init__(self, tokenizer_json: str, store_bytes: int = STORE_BYTES):
        self.tokenizer = byte_tokenizer(tokenizer_json)
        self.store: dict[bytes, tuple[bytes, bytes]] = {}
        self.stored = 0
        self.store_bytes = store_bytes

    def _piece(self, piece: bytes, reusable: bool) -> tuple[bytes, bytes]:
        known = self.store.get(piece)
        if known is None:
            ids = self.tokenizer.encode_to_numpy(piece.decode(), allowed_special="all")
            known = ids.astype("<u4").tobytes(), self.tokenizer.decode_bytes(ids.tolist()).decode(errors="replace").encode()
            if reusable:
                if self.stored > self.store_bytes:
                    self.store, self.stored = {}, 0
                self.store[piece] = known
                self.stored += len(piece) + len(known[0]) + len(known[1])
        return known

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """Ids (little-endian unsigned 32-bit integers) and decoded text, both as bytes."""
        found = [self._piece(piece, reusable) for piece, reusable in pieces(text)]
        return b"".join(f[0] for f in found), b"".join(f[1] for f in found)


def _encode(tokenizer_json, text: str, keep: list[str], digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_json.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                encoded = [encoder.encode((x or "").encode()) for x in part.column(text).to_pylist()]
                counts = pa.array([len(ids) // 4 for ids, _ in encoded], pa.int64())
                if digests:
                    results = [pa.array([hashlib.sha256(x[k]).hexdigest() for x in encoded]) for k in (0, 1)]
                else:
                    results = [pa.array([np.frombuffer(ids, "<u4").astype(np.int32) for ids, _ in encoded], pa.list_(pa.int32()))]
                names = [*keep, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids",))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [counts, *results], names)

    return run


def meeting_key(text: Column) -> Column:
    """The least hash of a text's lines: texts share it as often as they share lines."""
    return F.array_min(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.xxhash64(line)))


def encode_texts(
    docs: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None, digests: bool = False
) -> DataFrame:
    """Every document with ``n_tokens`` and ``ids``, exactly as the tokenizer encodes the whole text.

    The tokenizer is a byte-level one in the tokenizers library's JSON form; no
    special tokens are added, and those spelled out in a text are recognised.
    With digests, ``ids_sha256`` and ``decoded_sha256`` stand for the ids and
    for the text decoded from them. A null text has no tokens. ``keep`` names
    the columns to return besides, all by default; columns named like a result
    are replaced.
    """
    added = {"n_tokens": "long", **({"ids_sha256": "string", "decoded_sha256": "string"} if digests else {"ids": "array<int>"})}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{c} {kind}" for c, kind in added.items())])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    carried = docs.select(*dict.fromkeys([*keep, text])).withColumn("meeting key", meeting_key(F.col(text)))
    # Rebalancing splits what too many texts share over several tasks.
    return carried.hint("rebalance", F.col("meeting key")).mapInArrow(_encode(shared, text, keep, digests), schema)

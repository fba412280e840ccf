"""The named corpus queries over whole tables, column by column against plain Python, and the whole pipeline on odd rows."""

from __future__ import annotations

import struct
import zlib

import pytest

import corpus_pipeline
import plain
from tidemark.llm import encode, queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def columns(frame, *names):
    rows = frame.select("doc_id", *names).collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_text(spark, folder, docs):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    windows = plain.test_windows(items)
    expected = {}
    for k, text in docs.items():
        n_words, n_hit, names = plain.overlap(text, windows)
        expected[k] = (n_words, n_hit, len(names), plain.digest(",".join(names)), n_hit > 0 and 20 * n_hit >= n_words)
    found = queries.test_text_in_documents(spark, folder)
    assert columns(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


@pytest.mark.parametrize("query, spans", [(queries.secrets_in_documents, plain.secret_spans), (queries.personal_data_in_documents, plain.personal_spans)])
def test_spans(spark, folder, docs, query, spans):
    expected = {}
    for k, text in docs.items():
        found, listed = spans(text)
        expected[k] = (*map(len, found.values()), plain.digest(listed))
    assert columns(query(spark, folder), *(f"n_{kind}" for kind in found), "base_sha256") == expected


def test_shards(spark, folder, docs):
    rows = columns(queries.document_shards(spark, folder), "size", "text_crc32", "shard", "slot")
    assert {k: r[:2] for k, r in rows.items()} == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in docs.items()}
    places = sorted(r[2:] for r in rows.values())
    counts = [sum(shard == s for shard, _ in places) for s in range(16)]
    assert places == [(s, slot) for s in range(16) for slot in range(counts[s])] and max(counts) - min(counts) <= 1


def test_quality(spark, folder, docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = {}
    for k, text in docs.items():
        found = plain.quality(text)
        expected[k] = (*(found[n] for n in names), found["n_words"] < 20 or 100 * found["n_repeat_words"] > 30 * found["n_words"])
    rows = columns(queries.quality_ledger(spark, folder), *names, "base_failed", "kept")
    assert {k: r[:-1] for k, r in rows.items()} == expected
    assert not any(failed and kept for *_, failed, kept in rows.values())


def test_token_ids(spark, folder, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(encode.public_tokenizer())
    library.no_padding()
    library.no_truncation()
    expected = {}
    for k, text in docs.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[k] = (len(ids), plain.hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), plain.digest(decoded))
    assert columns(queries.encoded_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_every_document_has_one_row(spark, folder, docs):
    for query in (queries.scored_documents, queries.near_duplicate_documents, queries.document_licenses, queries.resampled_documents, queries.simhash_components):
        assert set(columns(query(spark, folder))) == set(docs)

"""Text tries, and the filter audit against filters applied one after the other. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tidemark.llm import filter_audit, tries


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5000)]
    out: list[str | None] = [None, "", "", "a", "ab", "abc", "A\x00B", "é" * 50, "SHOUTED " * 120, "# heading", " ".join(words)]
    for size in (90, 99, 100, 101, 300):
        for few in (5000, 60):
            text = " ".join(rng.choices(words[:few], k=size))
            out += [text, text, text + " end", text[:-1], text.upper(), text + " $"]
    return out


def plain_failures(rows: list[tuple]) -> list[str]:
    out = []
    for row_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        before = float("inf") if row_id is None else row_id
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": any(i is not None and i < before and (t or "") == text for i, t, *_ in rows),
        }
        out.append("".join(letter for letter, fails in tests.items() if fails))
    return out


def rows_of() -> list[tuple]:
    rng = random.Random(4)
    rows = [(k, text, rng.choice(["en", "de", None, ""]), rng.choice([True, False, None]), rng.random() < 0.2) for k, text in enumerate(texts())]
    rng.shuffle(rows)
    return [*rows, rows[0], (None, "abc", "en", None, None), (None, "only without an id", "en", None, None)]


def test_failed_filters(spark, monkeypatch):
    rows = rows_of()
    docs = spark.createDataFrame(rows, "failed long, text string, part string, id boolean, text_hash boolean").repartition(4)
    expected = sorted((str(r[0]), r[2] or "", failed) for r, failed in zip(rows, plain_failures(rows)))
    for held in (tries.LEAST_BYTES, 300):  # short beginnings and long ones
        monkeypatch.setattr(tries, "LEAST_BYTES", held)
        monkeypatch.setattr(tries, "TRIE_BYTES", 100 * held)
        found = filter_audit.failed_filters(docs, "failed", "part").collect()
        assert sorted((str(i), part, failed) for i, part, failed in found) == expected
    assert filter_audit.failed_filters(docs.limit(0), "failed", "part").isEmpty()


def test_every_order_equals_filters_applied_in_turn(spark):
    rows = rows_of()
    judged = [(r[2] or "", failed, r[3], r[4]) for r, failed in zip(rows, plain_failures(rows))]
    frame = spark.createDataFrame(judged, "part string, failed string, good boolean, toxic boolean")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.filter_interactions(frame).collect()}
    assert len(found) == 3 * 120 * 5
    over_all: dict[tuple, int] = {}
    for part in ("en", "de", ""):
        own = [r for r in judged if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                row = found[part, order, step]
                fails = sum(letter in r[1] for r in own)
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(gone), fails - len(gone))
                assert row["unique_fails"] == sum(r[1] == letter for r in own)
                assert (row["good_lost"], row["toxic_lost"]) == (sum(r[2] is True for r in gone), sum(r[3] is True for r in gone))
                over_all[part, letter] = over_all.get((part, letter), 0) + len(gone)
    assert all(row["shapley"] == over_all[part, order[step - 1]] for (part, order, step), row in found.items())
    assert filter_audit.filter_interactions(frame.limit(0)).isEmpty()


def test_trie_keeps_the_least_id_of_every_text():
    rng = random.Random(6)
    pairs = [("".join(rng.choices("ab", k=rng.randint(0, 9))).encode(), rng.choice([None, *range(50)])) for _ in range(3000)]
    trie, least = tries.TextTrie(), {}
    for text, row_id in pairs:
        trie.insert(text, row_id)
        least.setdefault(text, []).append(row_id)
    assert dict(trie.terminals()) == {t: min((i for i in ids if i is not None), default=None) for t, ids in least.items()}

"""SimHash groups against a brute-force comparison of all fingerprints. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int | None, int]]) -> dict[int, int | None]:
    """The least id reachable from each fingerprint."""
    left, least = {f for _, f in rows}, {}
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {f for f in left if any((f ^ g).bit_count() <= 2 for g in new)}
            left -= new
        ids = [i for i, f in rows if f in group and i is not None]
        least |= dict.fromkeys(group, min(ids, default=None))
    return least


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeÉß日", k=rng.randint(1, 6))) for _ in range(400)]
    out: list[str | None] = [None, "", " \n\t", "One", "one", "two words", "\x00 NUL\x0bline \x85 \xa0 x", " ".join(rng.choices(words, k=30_000))]
    for _ in range(40):
        base = rng.choices(words, k=200)
        out += [" ".join(base), " ".join([*base[:-1], "changed"]), "\n".join(base).upper()]
    return out


def test_groups_equal_brute_force(spark):
    rows = [(k * 7 % 128, text, "x") for k, text in enumerate(texts())]
    rows += [rows[9], rows[9], (None, rows[9][1], "x"), (None, "a text without an id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    found = simhash.simhash_groups(docs, "doc_id").collect()
    prints = {text: plain_fingerprint(text) for _, text, _ in rows}
    least = plain_groups([(i, prints[text]) for i, text, _ in rows])
    expected = [(i, prints[text], least[prints[text]]) for i, text, _ in rows]
    assert sorted(((i, f % 2**64, c) for i, f, c in found), key=str) == sorted(expected, key=str)
    assert len({c for _, _, c in expected}) < len(set(prints.values()))
    assert simhash.simhash_groups(docs.limit(0), "doc_id").isEmpty()


def test_crowded_halves_lose_no_link(spark, monkeypatch):
    """Fingerprints around few points, so that many share a half, in every crowding."""
    rng = random.Random(9)
    prints = set()
    for _ in range(12):
        middle = rng.getrandbits(64)
        for _ in range(60):
            prints.add(middle ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))))
    signed = [f - (f >> 63 << 64) for f in sorted(prints)]
    frame = spark.createDataFrame([(f,) for f in signed], "fingerprint long").cache()
    expected = {f - (f >> 63 << 64): least for f, least in plain_groups(list(enumerate(sorted(prints)))).items()}
    for crowd in (0, 3, 1000):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = simhash.similar_fingerprints(frame)
        assert links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).isEmpty()
        roots = {r["node"]: r["least"] for r in simhash.components(links).collect()}
        groups: dict[int, set[int]] = {}
        for f in signed:
            groups.setdefault(roots.get(f, f), set()).add(expected[f])
        assert all(len(own) == 1 for own in groups.values())
        assert len(groups) == len(set(expected.values()))

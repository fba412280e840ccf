"""Plain Python versions of the corpus operators' measures, written straight from their definitions."""

from __future__ import annotations

import hashlib
import re


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_windows(items: list[tuple[object, str | None]], size: int = 13) -> dict[tuple[str, ...], set[str]]:
    found: dict[tuple[str, ...], set[str]] = {}
    for name, text in items:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            found.setdefault(tuple(own[k : k + size]), set()).add("" if name is None else str(name))
    return found


test_windows.__test__ = False


def overlap(text: str | None, windows: dict[tuple[str, ...], set[str]]) -> tuple[int, int, list[str]]:
    own, hit, items = words(text), set(), set()
    for size in {len(w) for w in windows}:
        for k in range(len(own) - size + 1):
            names = windows.get(tuple(own[k : k + size]))
            if names:
                items |= names
                hit.update(range(k, k + size))
    return len(own), len(hit), sorted(items)


def quality(text: str | None) -> dict[str, int]:
    text = text or ""
    own, repeated, places = spaced_words(text), set(), {}
    for k in range(len(own) - 7):
        places.setdefault(tuple(own[k : k + 8]), []).append(k)
    for starts in places.values():
        if len(starts) > 1:
            for k in starts:
                repeated.update(range(k, k + 8))
    lines = [line for line in text.split("\n") if spaced_words(line)]
    return {
        "n_words": len(own),
        "word_chars": sum(map(len, own)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_same_words": sum(a == b for a, b in zip(own, own[1:])),
    }


def _listed(found: dict[str, list[tuple[int, int]]]) -> str:
    order = {kind: k for k, kind in enumerate(found)}
    spans = sorted((start, order[kind], end, kind) for kind, own in found.items() for start, end in own)
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def secret_spans(text: str | None) -> tuple[dict[str, list[tuple[int, int]]], str]:
    text = text or ""
    keys = "password|passwd|secret|token|api_?key"
    keys = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", keys)
    assign = rf"""({keys})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {
        "assign": [m.span() for m in re.finditer(assign, text) if len(m[2]) >= 6],
        "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    return found, _listed(found)


def luhn(number: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(number)):
        worth = int(digit) * (1 + k % 2)
        total += worth - 9 * (worth > 9)
    return total % 10 == 0


def personal_spans(text: str | None) -> tuple[dict[str, list[tuple[int, int]]], str]:
    text = text or ""

    def size(m: re.Match) -> int:
        return len(re.sub("[^0-9]", "", m[0]))

    mail = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    card = r"[0-9]([\x20-]?[0-9])+"
    found = {
        "email": [m.span() for m in re.finditer(mail, text)],
        "ip": [
            m.span()
            for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(part) <= 255 for part in m[0].split("."))
        ],
        "card": [
            m.span() for m in re.finditer(card, text) if 14 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))
        ],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= size(m) <= 15],
    }
    return found, _listed(found)

"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in ``sql/<name>.sql`` beside this module and reads
the landing tables as views named after them. ``sql/_chain.sql`` holds the
shared steps (file classification, typing, rules, dedup, registers and the
gold fact) as a WITH prefix, so every query text is self-contained.
"""

from __future__ import annotations

from importlib import resources

_CHAIN = "_chain.sql"


def _read(name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", name).read_text()


def compose(body: str) -> str:
    """Complete SQL for a query body, prefixed with the shared chain when it asks for it."""
    if "-- uses chain" not in body:
        return body
    chain = _read(_CHAIN).rstrip().rstrip(",")
    return f"{chain}\n{body}"


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL text."""
    folder = resources.files("tidemark.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = compose(entry.read_text())
    return out

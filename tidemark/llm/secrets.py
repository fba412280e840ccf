"""Secrets in texts, with weak candidates linked by what stands near them.

Three kinds are reported wherever they stand: values assigned to names such as
password or token, cloud access keys, and long hexadecimal strings. Other parts
of a credential mean little alone: a random-looking string, an account name, an
address to log in to. These are reported only where a part of another role lies
within the same scope, a stretch of text around them. The parts are matched by
an interval join on stretches of the text, each summed up by role beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import located, matched, matches, outside, span_list, with_spans

BASE = ("assign", "access", "hex")
WEAK = ("random", "account", "endpoint")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{32,}+={0,2}+"
ACCOUNT = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9@._-]{3,}+"""
ENDPOINT = r"[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]++(?::[0-9]++)?+"

#: What each kind contributes to a credential. A bare hexadecimal string can as well be a check sum, so it complements nothing.
ROLE = {"assign": "secret", "random": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}

#: Characters between the starts of parts that belong together, at most.
SCOPE = 300


def _all_matches(text: Column) -> Column:
    lowered = F.lower(text)

    def has(*words: str) -> Column:
        return F.greatest(*(lowered.contains(w) for w in words))

    return F.concat(
        matches(text, "assign", ASSIGN, has("passw", "secret", "token", "api")),
        matches(text, "access", ACCESS, text.contains("AKIA")),
        matches(text, "hex", HEX, F.lit(True)),
        matches(text, "random", RANDOM, F.lit(True)),
        matches(text, "account", ACCOUNT, has("user", "login", "client", "account")),
        matches(text, "endpoint", ENDPOINT, text.contains("://")),
    )


def _sound() -> Column:
    """Whether a match has what its kind needs besides the pattern."""
    found = F.col("found")
    mixed = found.rlike("[a-z]") & found.rlike("[A-Z]") & found.rlike("[0-9]")
    return (
        F.when(F.col("kind") == "assign", F.length(F.regexp_extract(found, ASSIGN, 1)) >= 6)
        .when(F.col("kind") == "random", mixed)
        .otherwise(True)
    )


def link_parts(parts: DataFrame, scope: int = SCOPE, key: str = "_key") -> DataFrame:
    """The weak parts that have a complementary part within scope characters, start to start, in the same text.

    A secret is complemented by an identifier or an endpoint, and those by a secret.
    """
    role = F.element_at(F.create_map(*(F.lit(x) for pair in ROLE.items() for x in pair)), F.col("kind"))
    parts = parts.withColumn("secret", role == "secret").filter("secret is not null").withColumn("stretch", F.floor(F.col("start") / scope))
    near = parts.groupBy(key, "stretch", F.col("secret").alias("other")).agg(
        F.min("start").alias("lowest"), F.max("start").alias("highest")
    )
    weak = parts.filter(F.col("kind").isin(*WEAK)).withColumn(
        "stretch", F.explode(F.array(F.col("stretch") - 1, F.col("stretch"), F.col("stretch") + 1))
    )
    within = (
        (weak["secret"] != near["other"])
        & (near["highest"] >= weak["start"] - scope)
        & (near["lowest"] <= weak["start"] + scope)
    )
    linked = weak.join(near, (weak[key] == near[key]) & (weak["stretch"] == near["stretch"]) & within, "left_semi")
    return linked.drop("secret", "stretch").dropDuplicates([key, "kind", "start"])


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None, scope: int = SCOPE) -> DataFrame:
    """Every document with ``secrets``: array of (kind, start, end), by start, in characters, end exclusive.

    Kinds: ``assign``, ``access`` and ``hex`` wherever they stand; ``random``,
    ``account`` and ``endpoint`` where linked, and not inside one of the others.
    A null text has none. ``keep`` names the columns to return besides, all by
    default; a column named ``secrets`` is replaced. The texts are read once:
    what was matched is stored in the session's shared folder.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    stored = matched(docs, keep, text, _all_matches(F.coalesce(F.col(text), F.lit(""))))
    parts = located(stored).filter(_sound()).select("_key", "kind", "start", "end")
    strong = F.col("kind").isin(*BASE)
    linked = link_parts(parts, scope)
    together = outside(parts.filter(strong).unionByName(linked), strong).filter(strong | ~F.col("covered"))
    return with_spans(stored, together.groupBy("_key").agg(span_list(F.lit(True), BASE + WEAK).alias("spans")), "secrets")

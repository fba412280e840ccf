"""Places of regular-expression matches in texts, as DataFrame operations.

A match's place is the length of all that stands before it. The pieces between
the matches and the matches themselves come from two built-in functions; their
lengths are added up by a window over the matches of one text, so a text with
very many matches costs no more for each than others do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

#: Characters before a match that are kept as its context.
CONTEXT = 24

MATCHES = "array<struct<kind:string,i:int,gap:int,before:string,found:string>>"


def matches(text: Column, kind: str, pattern: str, possible: Column) -> Column:
    """All leftmost matches that don't overlap. possible: a cheap test that each text with a match passes."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    each = F.zip_with(
        F.sequence(F.lit(1), F.size(found)),
        F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between")),
        lambda i, m: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            F.length(m["between"]).alias("gap"),
            F.right(m["between"], F.lit(CONTEXT)).alias("before"),
            m["found"].alias("found"),
        ),
    )
    return F.when(possible & text.rlike(pattern), each).otherwise(F.array()).cast(MATCHES)


def text_key(text: Column) -> Column:
    """Names a text by its content. All that is found depends on the text alone, so copies share it."""
    return F.md5(F.coalesce(text, F.lit("")))


def matched(docs: DataFrame, keep: list[str], text: str, found: Column) -> DataFrame:
    """Each document's columns in ``_document``, its text's ``_key`` and ``_matches``, stored in the shared folder."""
    path = scratch_path(docs.sparkSession, "matches")
    document = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("_document")
    docs.select(document, text_key(F.col(text)).alias("_key"), found.alias("_matches")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_spans(stored: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """The stored documents' own columns and the spans of their texts (_key, spans) under a name; no spans give an empty array.

    The spans are stored first. Then Spark knows their size, and can split the
    copies of a frequent text among tasks.
    """
    path = scratch_path(stored.sparkSession, "spans")
    spans.write.parquet(path)
    known = stored.sparkSession.read.parquet(path)
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return stored.select("_document", "_key").join(known, "_key", "left").select("_document.*", F.coalesce("spans", none).alias(name))


def located(stored: DataFrame, key: str = "_key", found: str = "_matches") -> DataFrame:
    """One row for each match of each different text: key, kind, before, found, start, end (in characters, end exclusive)."""
    texts = stored.filter(F.size(found) > 0).select(key, found).dropDuplicates([key])
    rows = texts.select(key, F.inline(found))
    so_far = Window.partitionBy(key, "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return rows.withColumn("end", end).select(
        key, "kind", "before", "found", (F.col("end") - F.length("found")).alias("start"), "end"
    )


def outside(rows: DataFrame, strong: Column, key: str = "_key") -> DataFrame:
    """Adds ``covered``: whether a row's span overlaps one of the strong rows' spans in its text (its own doesn't count).

    Strong spans that start before it are summed up by their furthest end, and
    those that start at or after it by their nearest start, so no pairs are made.
    """
    order = Window.partitionBy(key).orderBy("start", strong.cast("int").desc(), "end", "kind")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    reach = F.max(F.when(strong, F.col("end"))).over(earlier)
    following = F.min(F.when(strong, F.col("start"))).over(later)
    overlaps = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return rows.withColumn("covered", overlaps)


def span_list(kept: Column, kinds: tuple[str, ...]) -> Column:
    """An aggregate: the kept spans of a text by start, then by the order of the kinds."""
    rank = F.array_position(F.array(*(F.lit(k) for k in kinds)), F.col("kind"))
    each = F.when(kept, F.struct("start", rank.alias("rank"), "end", "kind"))
    return F.transform(
        F.sort_array(F.collect_list(each)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined; an empty text for none."""
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))


def count_of(spans: Column, kind: str) -> Column:
    return F.coalesce(F.size(F.filter(spans, lambda s: s["kind"] == kind)), F.lit(0)).cast("long")


def base_spans(spans: str, kinds: tuple[str, ...]) -> Column:
    """The spans of the given kinds, as text."""
    return joined_spans(F.filter(spans, lambda s: s["kind"].isin(*kinds)))

"""Personal data: overlapping candidate spans judged by boosted trees.

Mail addresses, IP addresses, payment cards and phone numbers with their full
form are always reported. Generators with high recall propose further spans,
overlapping each other and those: number groups and loosely written addresses.
Gradient-boosted trees score them by format and context. The trees learn from
candidates of the corpus whose context tells what they are, such as "tel:" or
"order no", and from made-up ones in common formats, so that they know forms that
the corpus never labels. Candidates without such evidence are neither examples nor
counterexamples. All of them count: those that look the same to the trees are one
row with a weight, so that what is fitted stays small. A threshold, set on scores
from trees that haven't seen the text in question, keeps the precision that is asked for.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.names import with_free_names
from tidemark.llm.spans import located, matched, matches, outside, span_list, with_spans
from tidemark.session import scratch_path

BASE = ("email", "ip", "card", "phone")
PROPOSED = ("number", "address")

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"\(?[0-9][0-9().\x20/-]{5,}[0-9]"
ADDRESS = r"[A-Za-z0-9._%+-]{2,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++"

#: What stands before a phone number or an address, and before other numbers.
CONTACT = r"(?:^|[^a-z])(?:tel|telephone|phone|call|fax|mobile|cell|mail|contact|reach|write to)[^a-z0-9]*(?:(?:me|us|at|on|no|number|is)[^a-z0-9]+)*$"
COUNT = r"(?:^|[^a-z])(?:no|nr|id|ref|page|version|order|invoice|item|isbn|year|date|code|token|section|ticket|account)[^a-z0-9]*(?:(?:no|nr|number|id|is)[^a-z0-9]+)*$"
DATE = r"^\(?(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]{4} ?[-/] ?[0-9]{4})$"

#: Made-up candidates: kind, whether it is personal data, formats (# is a digit) and what may stand before them.
MADE_UP = (
    (
        "number",
        True,
        ("(###) ###-####", "###-###-####", "### ### ####", "0## #### ####", "0##/#######", "0#### ######", "(0##) #######", "0# ## ## ## ##"),
        ("tel: ", "Phone ", "call me at ", "fax: ", "my mobile is ", "contact "),
    ),
    ("number", True, ("(###) ###-####", "(0##) ### ####"), ("", "and ", "the office, ", "Ann Lee, ")),
    (
        "number",
        False,
        ("########", "##########", "################", "###-###-####", "### ### ####", "####-####", "##-######", "##########/##"),
        ("order no ", "invoice ", "id: ", "token = ", "ref ", "item number ", "ticket "),
    ),
    ("number", False, ("#######", "########", "##########", "############", "################", "####-##-##", "##/##/####", "#### ####", "## ### ###"), ("", "in ", "about ", "a1b2c3", "on ")),
    ("address", True, ("kim.lee (at) mail# (dot) org", "j.doe [at] site#.com", "sam@host# (dot) net", "info## (at) host.de"), ("", "mail: ", "write to ", "or ")),
    ("address", False, ("apples @ #.##", "pens @ ##.##", "look (at) #.#"), ("", "sold ", "of ", "buy ")),
)
#: Made-up rows of each format behind each context.
MADE_UP_ROWS = 12

#: The least share of the made-up candidates in the weight of all, so that a large corpus doesn't drown them.
MADE_UP_SHARE = 0.2
PRECISION = 0.98


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of payment cards, over a text of digits."""
    from_right = F.split(F.reverse(number), "")
    worth = F.transform(
        F.filter(from_right, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, F.lit(9)).otherwise(F.lit(0))
        ),
    )
    return F.aggregate(worth, F.lit(0), lambda total, w: total + w) % 10 == 0


def _sound() -> Column:
    """Whether a match of a base kind has what its kind needs besides the pattern."""
    found, count = F.col("found"), F.length(digits(F.col("found")))

    def part_fits(part: Column) -> Column:
        return (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)

    return (
        F.when(F.col("kind") == "ip", F.forall(F.split(found, r"\."), part_fits))
        .when(F.col("kind") == "card", F.when(count.between(14, 19), passes_luhn(digits(found))).otherwise(False))
        .when(F.col("kind") == "phone", count.between(10, 15))
        .otherwise(True)
    )


def _all_matches(text: Column) -> Column:
    digit = text.rlike("[0-9]")
    return F.concat(
        matches(text, "email", EMAIL, text.contains("@")),
        matches(text, "ip", IP, digit),
        matches(text, "card", CARD, digit),
        matches(text, "phone", PHONE, text.contains("+")),
        matches(text, "number", NUMBER, digit),
        matches(text, "address", ADDRESS, text.contains("@") | text.contains("at)") | text.contains("at]")),
    )


#: What the trees see of a candidate: its format, and what stands before it.
FEATURES = {
    "length": "length(found)",
    "n_digits": "length(regexp_replace(found, '[^0-9]', ''))",
    "n_groups": "size(split(trim(regexp_replace(found, '[^0-9]+', ' ')), ' '))",
    "n_letters": "length(regexp_replace(found, '[^A-Za-z]', ''))",
    "n_dots": "length(regexp_replace(found, '[^.]', ''))",
    "n_dashes": "length(regexp_replace(found, '[^-]', ''))",
    "n_spaces": "length(regexp_replace(found, '[^ ]', ''))",
    "has_bracket": "int(contains(found, '('))",
    "has_slash": "int(contains(found, '/'))",
    "has_at": "int(contains(found, '@') or contains(found, 'at)') or contains(found, 'at]'))",
    "after_letter": "int(before rlike '[A-Za-z]$')",
    "starts_0": "int(found rlike '^[(]?0')",
    "is_address": "int(kind = 'address')",
    "after_contact": f"int(lower(before) rlike r'{CONTACT}')",
    "after_count": f"int(lower(before) rlike r'{COUNT}' and not lower(before) rlike r'{CONTACT}')",
    "is_date": f"int(found rlike r'{DATE}')",
}


#: What the trees may compare lengths and counts with. All other features are 0 or 1.
STEPS = (*range(21), 24, 28, 32, 40, 64)
COUNTED = ("length", "n_digits", "n_groups", "n_letters", "n_dots", "n_dashes", "n_spaces")


def with_features(candidates: DataFrame) -> DataFrame:
    """Adds the features of candidates (kind, before, found)."""
    return candidates.select("*", *(F.expr(rule).cast("double").alias(name) for name, rule in FEATURES.items()))


def evidence() -> Column:
    """1 for candidates that their context or form shows to be personal data, 0 for those that it shows not to be, else null."""
    count = F.col("n_digits")
    hidden = F.lower("found").rlike(r"[(\[](?:at|dot)[)\]].*\.?[a-z]{2,}$")
    number = (
        F.when((F.col("is_date") == 1) | (F.col("after_count") == 1) | ~count.between(8, 15), 0.0)
        .when(F.col("after_contact") == 1, 1.0)
    )
    return F.when(F.col("kind") == "number", number).when(hidden, 1.0)


def made_up_candidates(spark: SparkSession) -> DataFrame:
    """Labelled candidates in common formats with random digits, the same ones each time."""
    rows = [(kind, before, shape, float(label)) for kind, label, shapes, contexts in MADE_UP for shape in shapes for before in contexts]
    shapes = spark.createDataFrame(rows, "kind string, before string, shape string, label double")
    each = shapes.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(MADE_UP_ROWS))))
    filled = F.transform(
        F.split("shape", ""), lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("shape", "before", "start", i), F.lit(10)).cast("string")).otherwise(c)
    )
    return each.select(F.concat_ws(":", "before", "shape", "start").alias("_key"), "kind", "before", F.array_join(filled, "").alias("found"), "start", "label")


def training_rows(candidates: DataFrame) -> DataFrame:
    """Every candidate with evidence and the made-up ones: features, label, ``fold`` (by text) and ``weight``, equal ones added up."""
    spark, columns = candidates.sparkSession, [*FEATURES, "label", "fold"]
    fold = F.pmod(F.xxhash64("_key"), F.lit(2)).alias("fold")

    def added_up(rows: DataFrame, made_up: bool) -> DataFrame:
        alike = rows.select(*FEATURES, "label", fold).groupBy(*columns).agg(F.count("*").cast("double").alias("weight"))
        return alike.withColumn("made_up", F.lit(made_up))

    shown = candidates.withColumn("label", evidence()).filter("label is not null")
    path = scratch_path(spark, "candidates")
    added_up(shown, False).unionByName(added_up(with_features(made_up_candidates(spark)), True)).write.parquet(path)
    rows = spark.read.parquet(path)
    total = {r["made_up"]: r["weight"] for r in rows.groupBy("made_up").agg(F.sum("weight").alias("weight")).collect()}
    factor = max(1.0, MADE_UP_SHARE / (1 - MADE_UP_SHARE) * total.get(False, 0.0) / total[True])
    return rows.withColumn("weight", F.when(F.col("made_up"), F.col("weight") * factor).otherwise(F.col("weight"))).drop("made_up")


def compared(rows: DataFrame) -> DataFrame:
    """Adds the vector ``features``: whether each feature exceeds each of its steps.

    Spark's trees would take the values to compare a number with from a sample of
    10,000 rows; yes-or-no features need none, so that every row counts.
    """
    steps = {name: STEPS if name in COUNTED else (0,) for name in FEATURES}
    names = [{"idx": i, "name": name} for i, name in enumerate(f"{name}_over_{step}" for name in steps for step in steps[name])]

    def exceeds(name: str) -> Column:
        return F.transform(F.array(*map(F.lit, steps[name])), lambda step: (F.col(name) > step).cast("double"))

    vector = array_to_vector(F.concat(*map(exceeds, steps)))
    return rows.withColumn("features", vector.alias("features", metadata={"ml_attr": {"attrs": {"binary": names}, "num_attrs": len(names)}}))


def trees_from(rows: DataFrame) -> GBTClassificationModel:
    """Boosted trees fitted on all rows of features, label and weight."""
    return GBTClassifier(maxIter=15, maxDepth=4, seed=7, maxBins=16, weightCol="weight").fit(compared(rows))


def fit_trees(candidates: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, float] | None:
    """Trees and threshold from all candidates with features, and made-up ones; None where no threshold is sure enough.

    The trees learn from every row. For the threshold each half is scored by trees fitted on the other.
    """
    rows = training_rows(candidates)
    halves = [scored(rows.filter(F.col("fold") == k), trees_from(rows.filter(F.col("fold") != k))) for k in (0, 1)]
    bins = halves[0].union(halves[1]).groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")
    )
    total = right = 0
    threshold = None
    for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
        total, right = total + row["n"], right + row["right"]
        if right >= precision * total:
            threshold = row["bin"] / 100
    return None if threshold is None else (trees_from(rows), threshold)


def scored(candidates: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Adds ``score``, the trees' probability that a candidate is personal data."""
    return model.transform(compared(candidates)).withColumn("score", vector_to_array("probability")[1]).select(*candidates.columns, "score")


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with ``personal``: array of (kind, start, end), by start, in characters, end exclusive.

    Kinds: ``email``, ``ip``, ``card`` and ``phone`` wherever they stand in full
    form; ``number`` and ``address`` where the trees are sure enough and no span
    of the first four overlaps. A null text has none. ``keep`` names the columns
    to return besides, all by default; a column named ``personal`` is replaced.
    The texts are read once: what was matched is stored in the shared folder.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c != "personal"]
    placed = scratch_path(spark, "places")
    stored = matched(docs, keep, text, _all_matches(F.coalesce(F.col(text), F.lit(""))))
    strong = F.col("kind").isin(*BASE)
    outside(located(stored).filter(_sound()), strong).write.parquet(placed)
    parts = spark.read.parquet(placed)
    candidates = with_features(parts.filter(~strong & ~F.col("covered")))
    columns = ["_key", "kind", "start", "end"]
    found = parts.filter(strong).select(*columns)
    fitted = fit_trees(candidates)
    if fitted:
        model, threshold = fitted
        sure = scored(candidates, model).filter(F.col("score") >= threshold)
        found = found.unionByName(sure.select(*columns))
    return with_spans(stored, found.groupBy("_key").agg(span_list(F.lit(True), BASE + PROPOSED).alias("spans")), "personal")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; where spans overlap, the first one's kind stands."""
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    done = F.aggregate(
        spans,
        begin,
        lambda so_far, s: F.struct(
            F.when(s["start"] < so_far["at"], so_far["text"])
            .otherwise(
                F.concat(
                    so_far["text"],
                    F.substring(text, (so_far["at"] + 1).cast("int"), (s["start"] - so_far["at"]).cast("int")),
                    F.lit("<"),
                    s["kind"],
                    F.lit(">"),
                )
            )
            .alias("text"),
            F.greatest(so_far["at"], s["end"]).alias("at"),
        ),
    )
    rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(done["text"], rest)).otherwise(text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind; columns as they were."""

    def clean(own: DataFrame) -> DataFrame:
        found = find_personal_data(own, text)
        return found.withColumn(text, redacted(F.col(text), F.col("personal"))).drop("personal")

    return with_free_names(docs, text, clean)

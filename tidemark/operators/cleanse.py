"""Silver operators: typing, row rules, quarantine, deduplication, registers and flags.

Deduplication is a grouped aggregate rather than a window: Spark combines
repeated lines map-side before the shuffle, so a key repeated in a third of
all rows still reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    normalize_status,
    strict_date,
    strict_decimal,
    strict_int,
    tidy_code,
    title_words,
)
from tidemark.operators.ingest import bronze_rows, ts_literal
from tidemark.schemas import DEDUP_KEY, MONEY, SILVER_COLUMNS, TYPED_COLUMNS, VALID_STATUSES

#: Partitions that the sales of one product are spread over while they are joined with the register.
PRODUCT_SPREAD = 16


def _raw(bronze: DataFrame, name: str) -> Column:
    return F.col(name) if name in bronze.columns else F.lit(None).cast("string")


def typed_columns(bronze: DataFrame) -> dict[str, Column]:
    """Typed expressions over raw bronze text, keyed by typed column name."""
    return {
        "order_id": _raw(bronze, "order_id"),
        "product_id": strict_int(_raw(bronze, "product_id")),
        "quantity": strict_int(_raw(bronze, "quantity")),
        "amount": strict_decimal(_raw(bronze, "amount"), MONEY),
        "discount": strict_decimal(_raw(bronze, "discount"), MONEY),
        "status": normalize_status(_raw(bronze, "status")),
        "sale_date": strict_date(_raw(bronze, "sale_date")),
        "seller_id": F.col("_seller_id").cast("int"),
        "ref_year": F.col("_ref_year").cast("int"),
        "ref_month": F.col("_ref_month").cast("int"),
        "source_file": F.col("_source_file"),
    }


def type_sales_rows(bronze: DataFrame) -> DataFrame:
    """Give raw lines their types and expose lineage; no line is dropped."""
    exprs = typed_columns(bronze)
    return bronze.select(*[exprs[c].alias(c) for c in TYPED_COLUMNS])


# Names of the seven row rules, in reporting order.
ROW_RULE_NAMES = (
    "order_id_missing",
    "product_id_invalid",
    "seller_id_missing",
    "sale_date_invalid",
    "amount_not_positive",
    "quantity_not_positive",
    "status_invalid",
)


def row_rules() -> tuple[tuple[str, Column], ...]:
    """Each row rule's name and the condition a typed line must meet."""
    conditions = (
        F.col("order_id").isNotNull(),
        F.col("product_id").isNotNull(),
        F.col("seller_id").isNotNull(),
        F.col("sale_date").isNotNull(),
        F.col("amount") > 0,
        F.col("quantity") > 0,
        F.col("status").isin(*VALID_STATUSES),
    )
    return tuple(zip(ROW_RULE_NAMES, conditions))


def passes_rules() -> Column:
    """True when a typed line meets every row rule; a NULL value fails its rule."""
    cond = F.lit(True)
    for _, rule in row_rules():
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def failed_rules() -> Column:
    """Names of the rules a typed line breaks, in rule order."""
    flags = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in row_rules()]
    return F.array_compact(F.array(*flags))


def filter_valid_sales(typed: DataFrame) -> DataFrame:
    """Typed lines that pass all seven rules; discount is not checked."""
    return typed.filter(passes_rules())


def quarantine_rows(bronze: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Lines that fail the row rules, raw values kept, with every rule they broke."""
    exprs = typed_columns(bronze)
    typed = bronze.select(
        *[exprs[c].alias(c) for c in TYPED_COLUMNS],
        *[_raw(bronze, c).alias(f"raw_{c}") for c in ("order_id", "product_id", "quantity", "amount", "status", "sale_date")],
    )
    return typed.filter(~passes_rules()).select(
        "source_file",
        F.col("raw_order_id").alias("order_id"),
        F.col("raw_product_id").alias("product_id"),
        F.col("raw_quantity").alias("quantity"),
        F.col("raw_amount").alias("amount"),
        F.col("raw_status").alias("status"),
        F.col("raw_sale_date").alias("sale_date"),
        failed_rules().alias("failed_rules"),
        ts_literal(run_ts).alias("quarantined_at"),
    )


# Survivor orderings for repeated lines: the smallest tuple wins.
# first_file: smallest source file, then the largest discount (NULL lowest).
# max_discount: the largest discount (NULL lowest), then the smallest source file.
_SURVIVOR_ORDER = {
    "first_file": ("source_file", "discount_missing", "discount_desc"),
    "max_discount": ("discount_missing", "discount_desc", "source_file"),
}


def valid_lines_of(sale_rows: DataFrame, files: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """The valid lines of the given files, partitioned by file.

    Only the file list is held in memory for the join, and the lines aren't
    sorted for it.
    """
    return filter_valid_sales(type_sales_rows(bronze_rows(sale_rows, files.hint("shuffle_hash"), run_ts)))


def dedup_sales(valid: DataFrame, survivor: str = "first_file", along: tuple[str, ...] = ()) -> DataFrame:
    """One row per dedup key; discount, period and file lie outside the key.

    survivor is 'first_file' (default) or 'max_discount'. Copies in re-sent
    files and in other periods collapse; a changed status makes another key.
    along: columns to group and sort by first, kept as well; rows partitioned
    by them don't move. With one that the key doesn't determine, such as the file,
    copies collapse within each of its values only.
    """
    order = _SURVIVOR_ORDER[survivor]
    sort_fields = {
        "source_file": F.col("source_file"),
        "discount_missing": F.col("discount").isNull(),
        "discount_desc": -F.col("discount"),
    }
    best = F.min(
        F.struct(
            *[sort_fields[f].alias(f) for f in order],
            F.col("ref_year").alias("ref_year"),
            F.col("ref_month").alias("ref_month"),
        )
    ).alias("best")
    grouped = valid.groupBy(*dict.fromkeys((*along, *DEDUP_KEY))).agg(best)
    return grouped.select(
        *[F.col(c) for c in DEDUP_KEY[:6]],
        "seller_id",
        (-F.col("best.discount_desc")).alias("discount"),
        F.col("best.ref_year").alias("ref_year"),
        F.col("best.ref_month").alias("ref_month"),
        F.col("source_file" if "source_file" in along else "best.source_file").alias("source_file"),
        *[c for c in along if c not in TYPED_COLUMNS],
    ).select(*dict.fromkeys((*TYPED_COLUMNS, *along)))


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """Every dedup key held by more than one line: copies, distinct files and the kept file.

    Two aggregation levels (key and file, then key) keep the distinct-file
    count a plain count, combined map-side like the rest.
    """
    per_file = valid.groupBy(*DEDUP_KEY, "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy(*DEDUP_KEY)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("source_file").alias("kept_file"),
        )
        .filter(F.col("copies") > 1)
        .select(*DEDUP_KEY, F.col("copies").cast("bigint"), F.col("files").cast("bigint"), "kept_file")
    )


def _named(column: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def _one_row_per_id(df: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """Keep, per id, the row with the smallest attributes in order, NULL last."""
    fields = []
    for i, a in enumerate(attrs):
        fields += [_named(a).isNull().alias(f"missing{i}"), _named(a).alias(f"value{i}")]
    picked = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("pick"))
    return picked.select(key, *[F.col(f"pick.value{i}").alias(a) for i, a in enumerate(attrs)])


def clean_seller_register(register: DataFrame) -> DataFrame:
    """Integer ids, title-cased names, upper-cased states; one row per id.

    created_on is optional, NULL when the register lacks it. Further columns
    are kept as they are.
    """
    cleaned = register.select(
        strict_int("seller_id").alias("seller_id"),
        title_words("seller_name").alias("seller_name"),
        tidy_code("state").alias("state"),
        _raw(register, "created_on").alias("created_on"),
        *map(_named, register.drop("seller_id", "seller_name", "state", "created_on").columns),
    ).filter(F.col("seller_id").isNotNull())
    return _one_row_per_id(cleaned, "seller_id", tuple(cleaned.columns[1:]))


def clean_product_register(register: DataFrame) -> DataFrame:
    """Integer ids, title-cased names and categories; one row per id.

    unit is optional, NULL when the register lacks it. Further columns are
    kept as they are.
    """
    cleaned = register.select(
        strict_int("product_id").alias("product_id"),
        title_words("product_name").alias("product_name"),
        title_words("category").alias("category"),
        _raw(register, "unit").alias("unit"),
        *map(_named, register.drop("product_id", "product_name", "category", "unit").columns),
    ).filter(F.col("product_id").isNotNull())
    return _one_row_per_id(cleaned, "product_id", tuple(cleaned.columns[1:]))


def attach_registers(sales: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join the cleaned registers: registration flags plus state, product name and category.

    Registers hold one row per id, so the row count is preserved.
    """
    s = sellers.select("seller_id", "state", F.lit(True).alias("_seller_hit"))
    p = products.select("product_id", "product_name", "category", F.lit(True).alias("_product_hit"))
    joined = sales.join(s, "seller_id", "left").join(p, "product_id", "left")
    return joined.withColumns(
        {
            "seller_registered": F.coalesce("_seller_hit", F.lit(False)),
            "product_registered": F.coalesce("_product_hit", F.lit(False)),
        }
    ).drop("_seller_hit", "_product_hit")


def late_arriving() -> Column:
    """True when the sale's year or month differs from the file's period, either way."""
    return (F.year("sale_date") != F.col("ref_year")) | (F.month("sale_date") != F.col("ref_month"))


def silver_with_attributes(
    bronze: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    run_ts: datetime | Column,
    survivor: str = "first_file",
) -> DataFrame:
    """Silver lines plus register attributes, from one join per register.

    The silver table keeps the flags; gold keeps the attributes as well.
    """
    deduped = dedup_sales(filter_valid_sales(type_sales_rows(bronze)), survivor)
    return attach_registers(deduped, sellers, products).withColumns(
        {"late_arriving": late_arriving(), "silver_ts": ts_literal(run_ts)}
    )


def silver_of_files(
    sale_rows: DataFrame, files: DataFrame, sellers: DataFrame, products: DataFrame, run_ts: datetime | Column
) -> DataFrame:
    """What silver_with_attributes gives for the bronze lines of these files, moving each line only twice.

    The lines meet their file and, as a file has one seller, the seller's
    attributes in one step, and their copies and the product's in another. The
    sales of a product are spread by month, so that no task gets all lines of a
    product that sells a lot.
    """
    known = sellers.select("seller_id", "state", F.lit(True).alias("_hit"))
    of_file = files.select(F.col("file_name").alias("source_file"), "seller_id").join(known, "seller_id", "left")
    of_file = of_file.select("source_file", "state", F.coalesce("_hit", F.lit(False)).alias("seller_registered"))
    # A line repeated many times leaves its file once.
    lines = dedup_sales(valid_lines_of(sale_rows, files, run_ts), along=("source_file",)).join(of_file.hint("shuffle_hash"), "source_file")

    place = ["_spread", "product_id"]
    spread = (F.year("sale_date") * 12 + F.month("sale_date")) % PRODUCT_SPREAD
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SPREAD - 1))).alias("_spread")
    p = products.select("product_id", "product_name", "category", F.lit(True).alias("_hit"), everywhere)
    placed = lines.withColumn("_spread", spread).join(p.hint("shuffle_hash"), place, "left")
    placed = placed.withColumn("product_registered", F.coalesce("_hit", F.lit(False)))
    attributes = ("seller_id", "state", "seller_registered", "product_name", "category", "product_registered")
    deduped = dedup_sales(placed, along=(*place, *attributes)).drop("_spread")
    return deduped.withColumns({"late_arriving": late_arriving(), "silver_ts": ts_literal(run_ts)})


def build_silver(
    bronze: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    run_ts: datetime | Column,
    survivor: str = "first_file",
) -> DataFrame:
    """Type, validate, deduplicate and flag bronze lines into the silver fact."""
    return silver_with_attributes(bronze, sellers, products, run_ts, survivor).select(*SILVER_COLUMNS)

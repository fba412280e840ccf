"""Business reports over the gold sales fact.

Revenue is the gross amount of completed lines, bucketed by the file's
period. Every report aggregates first and joins dimensions afterwards, so a
join sees one row per group, not one per sale line. Window functions run only
over per-seller monthly aggregates, whose size is bounded by the calendar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import half_up_ratio, index_label, money, percent, period_index
from tidemark.functions.text import strict_decimal
from tidemark.operators.model import date_dimension_spanning
from tidemark.schemas import INACTIVE_DAYS


def completed_sales(fact: DataFrame) -> DataFrame:
    """Lines with status 'completed', the base of revenue reports."""
    return fact.filter(F.col("status") == "completed")


def _count() -> Column:
    return F.count(F.lit(1))


def _is(status: str) -> Column:
    return F.col("status") == status


# ---------------------------------------------------------------- period totals


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue and completed line count per file period."""
    return (
        completed_sales(fact)
        .groupBy("ref_year", "ref_month")
        .agg(F.sum("amount").alias("rev"), F.count("order_id").alias("total_orders"))
        .select("ref_year", "ref_month", money("rev").alias("total_revenue"), "total_orders")
        .orderBy("ref_year", "ref_month")
    )


def net_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Gross revenue, discounts (money, NULL as 0) and net revenue of completed lines per period."""
    return (
        completed_sales(fact)
        .groupBy("ref_year", "ref_month")
        .agg(
            F.sum("amount").alias("gross"),
            F.sum(F.coalesce("discount", F.lit(0))).alias("disc"),
            F.sum("net_amount").alias("net"),
        )
        .select(
            "ref_year",
            "ref_month",
            money("gross").alias("gross_revenue"),
            money("disc").alias("total_discount"),
            money("net").alias("net_revenue"),
        )
    )


def distinct_orders_by_month(fact: DataFrame) -> DataFrame:
    """Completed distinct orders (seller and exact order id) and lines per period."""
    per_order = completed_sales(fact).groupBy("ref_year", "ref_month", "seller_id", "order_id").agg(_count().alias("n"))
    return (
        per_order.groupBy("ref_year", "ref_month")
        .agg(_count().alias("orders"), F.sum("n").alias("lines"))
        .select(
            "ref_year",
            "ref_month",
            F.col("orders").cast("bigint"),
            F.col("lines").cast("bigint"),
            half_up_ratio("lines", "orders").alias("lines_per_order"),
        )
    )


def sale_month_vs_file_month(fact: DataFrame) -> DataFrame:
    """Completed rows and revenue per sale month and file period, to trace late lines."""
    return (
        completed_sales(fact)
        .groupBy("year_month", "ref_year", "ref_month")
        .agg(_count().alias("rows"), F.sum("amount").alias("rev"))
        .select("year_month", "ref_year", "ref_month", F.col("rows").cast("bigint"), money("rev").alias("revenue"))
    )


def unregistered_revenue_share(fact: DataFrame) -> DataFrame:
    """Completed revenue from unregistered sellers and products per period, with shares."""
    agg = (
        completed_sales(fact)
        .groupBy("ref_year", "ref_month")
        .agg(
            F.sum("amount").alias("total"),
            F.sum(F.when(~F.col("seller_registered"), F.col("amount")).otherwise(F.lit(0))).alias("seller_part"),
            F.sum(F.when(~F.col("product_registered"), F.col("amount")).otherwise(F.lit(0))).alias("product_part"),
        )
    )
    return agg.select(
        "ref_year",
        "ref_month",
        money("total").alias("total_revenue"),
        money("seller_part").alias("unregistered_seller_revenue"),
        money("product_part").alias("unregistered_product_revenue"),
        percent("seller_part", "total").alias("seller_pct"),
        percent("product_part", "total").alias("product_pct"),
    )


def revenue_by_category_month(fact: DataFrame) -> DataFrame:
    """Completed revenue and units per product category and file period (NULL is one group)."""
    return (
        completed_sales(fact)
        .groupBy("ref_year", "ref_month", "category")
        .agg(F.sum("amount").alias("rev"), F.sum("quantity").alias("total_quantity"))
        .select(
            "ref_year",
            "ref_month",
            "category",
            money("rev").alias("total_revenue"),
            F.col("total_quantity").cast("bigint"),
        )
    )


def revenue_by_state_month(fact: DataFrame) -> DataFrame:
    """Completed revenue and distinct sellers per seller state and file period."""
    per_seller = (
        completed_sales(fact)
        .groupBy("state", "ref_year", "ref_month", "seller_id")
        .agg(F.sum("amount").alias("rev"))
    )
    return (
        per_seller.groupBy("state", "ref_year", "ref_month")
        .agg(F.sum("rev").alias("rev"), _count().alias("sellers"))
        .select("state", "ref_year", "ref_month", money("rev").alias("total_revenue"), F.col("sellers").cast("bigint"))
    )


def revenue_by_state(fact: DataFrame) -> DataFrame:
    """Completed revenue per seller state, largest first; unregistered sellers fall in NULL."""
    return (
        completed_sales(fact)
        .groupBy("state")
        .agg(F.sum("amount").alias("rev"))
        .select("state", money("rev").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("state"))
    )


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """Completed rows and revenue per weekday of the sale date, through the date dimension.

    Lines are first summed per day, then the (small) daily table meets the
    calendar spanning the first to the last sale day.
    """
    daily = completed_sales(fact).groupBy("sale_date").agg(_count().alias("rows"), F.sum("amount").alias("rev"))
    calendar = date_dimension_spanning(daily)
    joined = daily.join(calendar.select(F.col("date").alias("sale_date"), "day_of_week"), "sale_date")
    return (
        joined.groupBy("day_of_week")
        .agg(F.sum("rows").alias("rows"), F.sum("rev").alias("rev"))
        .select("day_of_week", F.col("rows").cast("bigint"), money("rev").alias("total_revenue"))
    )


# ---------------------------------------------------------------- whole-fact figures


def average_ticket(fact: DataFrame) -> DataFrame:
    """Mean completed amount per line, rounded half-up; NULL when there are none."""
    return completed_sales(fact).agg(
        half_up_ratio(F.sum("amount"), F.count(F.lit(1))).alias("avg_ticket")
    )


def average_ticket_per_order(fact: DataFrame) -> DataFrame:
    """Mean completed order value, an order being a distinct (seller, exact order id)."""
    per_order = completed_sales(fact).groupBy("seller_id", "order_id").agg(F.sum("amount").alias("total"))
    return per_order.agg(
        _count().cast("bigint").alias("orders"),
        half_up_ratio(F.sum("total"), F.count(F.lit(1))).alias("avg_ticket"),
    )


def cancellation_rate(fact: DataFrame) -> DataFrame:
    """Rows, cancelled rows and their share over all statuses; refunds are not cancellations."""
    agg = fact.agg(_count().alias("total"), F.count_if(_is("cancelled")).alias("cancelados"))
    return agg.select(
        F.col("total").cast("bigint"),
        F.col("cancelados").cast("bigint"),
        percent("cancelados", "total").alias("pct_cancelados"),
    )


def seller_recurrence(fact: DataFrame) -> DataFrame:
    """Sellers active in more than one file period ('Recorrente') against one ('Novo')."""
    period = F.struct("ref_year", "ref_month")
    spans = fact.groupBy("seller_id").agg(F.min(period).alias("first"), F.max(period).alias("last"))
    tipo = F.when(F.col("last") > F.col("first"), F.lit("Recorrente")).otherwise(F.lit("Novo"))
    return spans.groupBy(tipo.alias("tipo")).agg(_count().cast("bigint").alias("quantidade"))


# ---------------------------------------------------------------- top-k


def top_products_by_revenue(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the highest rounded completed revenue, ties to the smaller id."""
    return (
        completed_sales(fact)
        .groupBy("product_id", "product_name")
        .agg(F.sum("amount").alias("rev"))
        .select("product_id", "product_name", money("rev").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(n)
    )


def top_products_by_quantity(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the most completed units, ties to the smaller id."""
    return (
        completed_sales(fact)
        .groupBy("product_id", "product_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy(F.desc("total_quantity"), "product_id")
        .limit(n)
    )


def _with_seller_names(df: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Seller names and the unregistered flag for per-seller aggregates of the fact.

    seller_dim may be the whole seller dimension or only its registered
    rows: every seller of the fact missing from it is an inferred member,
    'Unknown' and unregistered. Both sides hold at most one row per seller;
    adaptive execution broadcasts whichever its runtime statistics show to
    be small and otherwise keeps a shuffle join.
    """
    names = seller_dim.select("seller_id", "seller_name", "is_unregistered", F.lit(True).alias("_known"))
    joined = df.join(names, "seller_id", "left")
    return joined.withColumns(
        {
            "seller_name": F.when(F.col("_known"), F.col("seller_name")).otherwise(F.lit("Unknown")),
            "is_unregistered": F.coalesce("is_unregistered", F.lit(True)),
        }
    ).drop("_known")


def top_sellers_by_revenue(fact: DataFrame, seller_dim: DataFrame, n: int = 5) -> DataFrame:
    """The n sellers with the highest completed revenue; unregistered ones read 'Unknown'."""
    top = (
        completed_sales(fact)
        .groupBy("seller_id")
        .agg(F.sum("amount").alias("rev"))
        .select("seller_id", money("rev").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "seller_id")
        .limit(n)
    )
    # top holds at most n rows, so broadcasting it is bounded by n.
    return (
        _with_seller_names(F.broadcast(top), seller_dim)
        .select("seller_id", "seller_name", "total_revenue")
        .orderBy(F.desc("total_revenue"), "seller_id")
    )


def _top_per_group(df: DataFrame, group: list[str], measure: str, tie: str, n: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.desc(measure), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_products_per_state(fact: DataFrame, n: int = 3) -> DataFrame:
    """Within each seller state (NULL is one), the n products with the highest revenue."""
    per = (
        completed_sales(fact)
        .groupBy("state", "product_id")
        .agg(F.sum("amount").alias("rev"))
        .select("state", "product_id", money("rev").alias("total_revenue"))
    )
    return _top_per_group(per, ["state"], "total_revenue", "product_id", n).select(
        "state", "rank", "product_id", "total_revenue"
    )


def top_products_per_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """Within each category (NULL is one), the n products with the most completed units."""
    per = (
        completed_sales(fact)
        .groupBy("category", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    return _top_per_group(per, ["category"], "total_quantity", "product_id", n).select(
        "category", "rank", "product_id", "total_quantity"
    )


def top_sellers_per_month(fact: DataFrame, n: int = 5) -> DataFrame:
    """Within each file period, the n sellers with the highest completed revenue."""
    per = (
        completed_sales(fact)
        .groupBy("ref_year", "ref_month", "seller_id")
        .agg(F.sum("amount").alias("rev"))
        .select("ref_year", "ref_month", "seller_id", money("rev").alias("total_revenue"))
    )
    return _top_per_group(per, ["ref_year", "ref_month"], "total_revenue", "seller_id", n).select(
        "ref_year", "ref_month", "rank", "seller_id", "total_revenue"
    )


# ---------------------------------------------------------------- sellers


def inactive_sellers(
    fact: DataFrame,
    seller_dim: DataFrame,
    as_of: date | Column | None = None,
    days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Sellers whose last completed sale is strictly more than `days` days before as_of."""
    ref = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    last = (
        completed_sales(fact)
        .groupBy("seller_id")
        .agg(F.max("sale_date").alias("last_sale"))
        .withColumn("days_inactive", F.datediff(ref, F.col("last_sale")))
        .filter(F.col("days_inactive") > days)
    )
    return (
        _with_seller_names(last, seller_dim)
        .select("seller_id", "seller_name", "last_sale", F.col("days_inactive").cast("int"))
        .orderBy(F.desc("days_inactive"), "seller_id")
    )


def _seller_period_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue per seller and period, rounded but still exact (decimal)."""
    return (
        completed_sales(fact)
        .groupBy("seller_id", "ref_year", "ref_month")
        .agg(F.round(F.sum("amount"), 2).alias("revenue"))
        .withColumn("pidx", period_index("ref_year", "ref_month"))
    )


def _lagged(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy("seller_id").orderBy("ref_year", "ref_month")
    return _seller_period_revenue(fact).withColumns(
        {
            "prev1": F.lag("revenue", 1).over(w),
            "prev2": F.lag("revenue", 2).over(w),
            "pidx1": F.lag("pidx", 1).over(w),
            "pidx2": F.lag("pidx", 2).over(w),
        }
    )


def _doubles(*names: str) -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in names]


def monthly_revenue_lags(fact: DataFrame) -> DataFrame:
    """Completed revenue per seller and period with the two previous observed periods' revenue."""
    return _lagged(fact).select("seller_id", "ref_year", "ref_month", *_doubles("revenue", "prev1", "prev2"))


def seller_mom_change(fact: DataFrame, contiguous: bool = False) -> DataFrame:
    """Revenue change per seller from the previous period, in percent.

    By default the previous period is the previous observed one, stepping
    over gaps; with contiguous=True it must be the calendar month before.
    """
    lagged = _lagged(fact).filter(F.col("prev1").isNotNull())
    if contiguous:
        lagged = lagged.filter(F.col("pidx") - F.col("pidx1") == 1)
    return lagged.select(
        "seller_id",
        "ref_year",
        "ref_month",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("prev1").cast("double").alias("prev_revenue"),
        half_up_ratio(F.col("revenue") - F.col("prev1"), F.col("prev1"), factor=100).alias("mom_pct"),
    ).orderBy("seller_id", "ref_year", "ref_month")


def consecutive_revenue_drops(fact: DataFrame, contiguous: bool = False) -> DataFrame:
    """Seller periods closing two strict revenue drops over three periods.

    By default the periods are observed ones, stepping over gaps; with
    contiguous=True they must be three consecutive calendar months.
    """
    lagged = _lagged(fact).filter((F.col("revenue") < F.col("prev1")) & (F.col("prev1") < F.col("prev2")))
    if contiguous:
        lagged = lagged.filter((F.col("pidx") - F.col("pidx1") == 1) & (F.col("pidx") - F.col("pidx2") == 2))
    return lagged.select(
        "seller_id", "ref_year", "ref_month", *_doubles("revenue", "prev1", "prev2")
    ).orderBy("seller_id", "ref_year", "ref_month")


def seller_month_scorecard(fact: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Per seller and period: lines, completed gross and net revenue, cancelled share."""
    agg = fact.groupBy("seller_id", "ref_year", "ref_month").agg(
        _count().alias("rows"),
        F.sum(F.when(_is("completed"), F.col("amount")).otherwise(F.lit(0))).alias("gross"),
        F.sum(F.when(_is("completed"), F.col("net_amount")).otherwise(F.lit(0))).alias("net"),
        F.count_if(_is("cancelled")).alias("cancelled"),
    )
    return _with_seller_names(agg, seller_dim).select(
        "seller_id",
        "seller_name",
        "ref_year",
        "ref_month",
        F.col("rows").cast("bigint"),
        money("gross").alias("completed_revenue"),
        money("net").alias("completed_net"),
        percent("cancelled", "rows").alias("cancel_pct"),
    )


def seller_lifecycle(fact: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Per seller: first and last period, active periods and lifetime completed revenue."""
    per_period = fact.groupBy("seller_id", "ref_year", "ref_month").agg(
        F.sum(F.when(_is("completed"), F.col("amount")).otherwise(F.lit(0))).alias("rev")
    )
    per_seller = per_period.withColumn("pidx", period_index("ref_year", "ref_month")).groupBy("seller_id").agg(
        F.min("pidx").alias("first_idx"),
        F.max("pidx").alias("last_idx"),
        _count().alias("periods"),
        F.sum("rev").alias("rev"),
    )
    return _with_seller_names(per_seller, seller_dim).select(
        "seller_id",
        index_label("first_idx").alias("first_period"),
        index_label("last_idx").alias("last_period"),
        F.col("periods").cast("bigint"),
        money("rev").alias("completed_revenue"),
        "is_unregistered",
    )


def _active_periods(fact: DataFrame) -> DataFrame:
    """Distinct (seller, period index) with at least one completed line."""
    return (
        completed_sales(fact)
        .groupBy("seller_id", "ref_year", "ref_month")
        .agg(_count().alias("n"))
        .select("seller_id", period_index("ref_year", "ref_month").alias("pidx"))
    )


def seller_activity_streaks(fact: DataFrame) -> DataFrame:
    """Per seller, the longest run of consecutive calendar months with completed sales.

    Gaps and islands: within a run, period index minus its row number is
    constant, so runs are groups of that difference.
    """
    active = _active_periods(fact)
    w = Window.partitionBy("seller_id").orderBy("pidx")
    islands = active.withColumn("island", F.col("pidx") - F.row_number().over(w))
    runs = islands.groupBy("seller_id", "island").agg(_count().alias("length"), F.min("pidx").alias("start"))
    best = runs.groupBy("seller_id").agg(
        F.sum("length").alias("active_periods"),
        F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("best"),
    )
    return best.select(
        "seller_id",
        F.col("active_periods").cast("int"),
        F.col("best.length").cast("int").alias("longest_streak"),
        index_label(-F.col("best.neg_start")).alias("streak_start"),
    )


def seller_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the sellers whose first completed sale falls in a period, how many are active k months later.

    Rows run from 0 to the distance between the cohort and the latest active
    period of any seller; a month with no active seller shows 0.
    """
    active = _active_periods(fact)
    cohorts = active.groupBy("seller_id").agg(F.min("pidx").alias("cohort"))
    offsets = active.join(cohorts, "seller_id").select(
        "cohort", (F.col("pidx") - F.col("cohort")).alias("months_since")
    )
    counts = offsets.groupBy("cohort", "months_since").agg(_count().alias("active_sellers"))
    sizes = counts.filter(F.col("months_since") == 0).select("cohort", F.col("active_sellers").alias("cohort_sellers"))
    # Latest active period of any seller, as a scalar subquery; the grid has one
    # row per cohort and month offset, so it is bounded by the calendar.
    latest = active.agg(F.max("pidx")).scalar()
    grid = sizes.select(
        "cohort",
        "cohort_sellers",
        F.explode(F.sequence(F.lit(0), latest - F.col("cohort"))).alias("months_since"),
    )
    full = grid.join(counts, ["cohort", "months_since"], "left").fillna(0, subset=["active_sellers"])
    return full.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        F.col("cohort_sellers").cast("bigint"),
        F.col("active_sellers").cast("bigint"),
        percent("active_sellers", "cohort_sellers").alias("retention_pct"),
    )



def products_bought_together(completed: DataFrame) -> DataFrame:
    """Pairs of products in the same order of a seller, with the orders of each and the lift of the pair over chance."""
    order = ["seller_id", "order_id"]
    items = completed.select(*order, "product_id").distinct()
    totals = items.groupBy("product_id").agg(_count().alias("orders"))
    n_orders = completed.select(*order).distinct().agg(_count()).scalar()
    first, second = items.withColumnRenamed("product_id", "product_a"), items.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, order).filter("product_a < product_b").groupBy("product_a", "product_b").agg(_count().alias("orders_together"))
    pairs = pairs.join(totals.toDF("product_a", "orders_a"), "product_a").join(totals.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def seller_commissions(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Commission per seller and file period: completed revenue before discounts, times the percentage in the seller register.

    sellers: a cleaned register with commission_pct as text. Sellers without a
    usable rate stay, with NULL. The exact product is rounded once.
    """
    revenue = completed_sales(fact).groupBy("seller_id", "ref_year", "ref_month").agg(F.sum("amount").alias("rev"))
    rates = sellers.select("seller_id", "seller_name", strict_decimal("commission_pct").alias("commission_pct"), F.lit(True).alias("known"))
    # Revenue times percentage is a hundred times the commission, so whole numbers of it are cents.
    cents = F.round(F.col("rev").cast("decimal(19,4)") * F.col("commission_pct"), 0)
    return revenue.join(rates, "seller_id", "left").select(
        "seller_id",
        F.when(F.col("known"), F.col("seller_name")).otherwise("Unknown").alias("seller_name"),
        "ref_year",
        "ref_month",
        money("rev").alias("revenue"),
        "commission_pct",
        (cents.cast("double") / 100).alias("commission"),
    )

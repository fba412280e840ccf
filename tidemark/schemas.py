"""Names, rules and thresholds shared by every layer."""

from __future__ import annotations

# Columns every sales file header must name, compared exactly (case matters).
REQUIRED_COLUMNS = ("order_id", "product_id", "quantity", "amount", "status", "sale_date")

# The value columns a sales file may carry; bronze keeps them as raw text.
SALE_VALUE_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "amount",
    "discount",
    "status",
    "sale_date",
    "channel",
    "coupon_code",
    "note",
)

# Lineage columns bronze adds to every raw line.
LINEAGE_COLUMNS = ("_seller_id", "_ref_year", "_ref_month", "_source_file", "_bronze_ts")

# Sales file names: seller, four-digit year and two-digit month, then "sales".
SALES_FILE_PATTERN = r"^(\d+)_(\d{4})_(\d{2})_sales.*\.csv$"

# Register files share the landing folder but are not sales files.
REGISTER_FILES = ("dim_seller.csv", "dim_product.csv")

# Status values a sales line may carry after trimming and lower-casing.
VALID_STATUSES = ("completed", "cancelled", "pending", "refunded")

# File outcomes of ingestion, in the order they are tested.
OUTCOME_BAD_NAME = "invalid_filename_pattern"
OUTCOME_READ_ERROR = "read_error"
OUTCOME_MISSING_COLUMNS = "missing_required_columns"
OUTCOME_VALID = "valid"

# Key that identifies a repeated sales line across files and periods.
DEDUP_KEY = ("order_id", "product_id", "quantity", "amount", "status", "sale_date", "seller_id")

# Key of an order line for merges: a later version replaces an earlier one.
LINE_KEY = ("order_id", "product_id", "seller_id")

# Exact money type used inside the engine; reports round and cast to double.
MONEY = "decimal(18,4)"

TYPED_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "amount",
    "discount",
    "status",
    "sale_date",
    "seller_id",
    "ref_year",
    "ref_month",
    "source_file",
)

SILVER_COLUMNS = (
    "order_id",
    "seller_id",
    "product_id",
    "sale_date",
    "quantity",
    "amount",
    "discount",
    "status",
    "ref_year",
    "ref_month",
    "seller_registered",
    "product_registered",
    "late_arriving",
    "source_file",
    "silver_ts",
)

#: Types of the stored facts, which are read by them: a partitioned table without rows has no files to tell.
SILVER_TYPES = (
    "order_id string, seller_id int, product_id int, sale_date date, quantity int, amount decimal(18,4), "
    "discount decimal(18,4), status string, ref_year int, ref_month int, seller_registered boolean, "
    "product_registered boolean, late_arriving boolean, source_file string, silver_ts timestamp"
)
GOLD_TYPES = (
    f"{SILVER_TYPES}, state string, product_name string, category string, net_amount decimal(18,4), "
    "year_month string, gold_ts timestamp"
)

GOLD_EXTRA_COLUMNS = ("state", "product_name", "category", "net_amount", "year_month", "gold_ts")

#: The file period, by which stored facts are partitioned.
PERIOD = ("ref_year", "ref_month")

# Quality monitor defaults.
MIN_FACT_ROWS = 100
MAX_CANCEL_PCT = 60.0
MIN_SELLER_COVERAGE_PCT = 70.0
SALE_DATE_RANGE = ("2020-01-01", "2030-12-31")

# Inactive sellers: days without a completed sale.
INACTIVE_DAYS = 30

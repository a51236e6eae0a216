"""Cleaning of staged dimension extracts and the staged calendar.

Each dimension extract (``extract_no``) is cleaned on its own, steps in a fixed
order. Extract rows are hash-partitioned by business id alone, which serves
both the per-extract deduplication here and the per-id merge that follows,
so a dimension is shuffled once. The steps: keep the first row per id by ``arrival_seq``, fill nulls, parse dates,
then drop rows that break a rule. Deduplication runs before validation, so an
invalid first row removes its id from that extract even if a valid copy
follows. Comparisons are exact: case and spaces count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import strict_iso_date
from martlake.functions.domains import AGE_GROUPS, CHANNELS, LOYALTY_TIERS, STORE_TYPES, in_domain
from martlake.operators.dedup import keep_first

CUSTOMER_COLUMNS = ["extract_no", "customer_id", "first_name", "last_name", "email", "phone",
                    "loyalty_tier", "region", "city", "country", "age_group",
                    "registration_date", "is_active"]
PRODUCT_COLUMNS = ["extract_no", "product_id", "product_name", "category", "subcategory", "brand",
                   "unit_cost", "unit_price", "margin_pct", "supplier_id", "supplier_name",
                   "is_active", "introduced_date"]
STORE_COLUMNS = ["extract_no", "store_id", "store_name", "store_type", "channel", "region", "city",
                 "address", "country", "opening_date", "square_footage", "is_active"]
CALENDAR_COLUMNS = ["time_key", "full_date", "day_name", "month_name", "month_num", "quarter",
                    "year", "is_weekend", "is_holiday", "week_of_year"]

UNKNOWN_EMAIL = "unknown@example.com"
UNKNOWN_PHONE = "000-000-0000"
UNKNOWN_SUPPLIER_ID = "SUPP0000"
UNKNOWN_SUPPLIER_NAME = "Unknown Supplier"
UNKNOWN_ADDRESS = "Unknown Address"


def _positive(col: F.Column) -> F.Column:
    """col > 0 with NULL failing; NaN is treated as missing."""
    return F.coalesce((col > 0) & ~F.isnan(col.cast("double")), F.lit(False))


def _non_negative(col: F.Column) -> F.Column:
    return F.coalesce((col >= 0) & ~F.isnan(col.cast("double")), F.lit(False))


def valid_customer(df: DataFrame) -> F.Column:
    return in_domain(F.col("loyalty_tier"), LOYALTY_TIERS) & in_domain(F.col("age_group"), AGE_GROUPS)


def valid_product(df: DataFrame) -> F.Column:
    return (_positive(F.col("unit_cost")) & _positive(F.col("unit_price"))
            & _non_negative(F.col("margin_pct")))


def valid_store(df: DataFrame) -> F.Column:
    return in_domain(F.col("store_type"), STORE_TYPES) & in_domain(F.col("channel"), CHANNELS)


def clean_customers(feed: DataFrame) -> DataFrame:
    """One row per (extract_no, customer_id) kept; email and phone filled."""
    first = keep_first(feed.repartition("customer_id"), ["extract_no", "customer_id"], ["arrival_seq"])
    filled = first.withColumns({
        "email": F.coalesce("email", F.lit(UNKNOWN_EMAIL)),
        "phone": F.coalesce("phone", F.lit(UNKNOWN_PHONE)),
        "registration_date": strict_iso_date(F.col("registration_date"), "registration_date"),
    })
    return filled.filter(valid_customer(filled)).select(*CUSTOMER_COLUMNS)


def clean_products(feed: DataFrame) -> DataFrame:
    """One row per (extract_no, product_id) kept; subcategory and supplier filled."""
    first = keep_first(feed.repartition("product_id"), ["extract_no", "product_id"], ["arrival_seq"])
    filled = first.withColumns({
        "subcategory": F.coalesce("subcategory", "category"),
        "supplier_id": F.coalesce("supplier_id", F.lit(UNKNOWN_SUPPLIER_ID)),
        "supplier_name": F.coalesce("supplier_name", F.lit(UNKNOWN_SUPPLIER_NAME)),
    })
    kept = filled.filter(valid_product(filled))
    return (kept.withColumn("introduced_date",
                            strict_iso_date(F.col("introduced_date"), "introduced_date"))
                .select(*PRODUCT_COLUMNS))


def clean_stores(feed: DataFrame) -> DataFrame:
    """One row per (extract_no, store_id) kept; address and floor area filled."""
    first = keep_first(feed.repartition("store_id"), ["extract_no", "store_id"], ["arrival_seq"])
    filled = first.withColumns({
        "address": F.coalesce("address", F.lit(UNKNOWN_ADDRESS)),
        "square_footage": F.coalesce("square_footage", F.lit(0)),
    })
    kept = filled.filter(valid_store(filled))
    return (kept.withColumn("opening_date", strict_iso_date(F.col("opening_date"), "opening_date"))
                .select(*STORE_COLUMNS))


def clean_calendar(feed: DataFrame) -> DataFrame:
    """One row per date, first arrival wins, keys renumbered 1..n in date order.

    Labels are kept as staged, even a wrong day name. The renumbering window
    is global, which is safe: a calendar holds one row per day.
    """
    parsed = feed.withColumn("full_date", strict_iso_date(F.col("full_date"), "full_date"))
    first = keep_first(parsed, ["full_date"], ["arrival_seq"])
    keyed = first.withColumn("time_key",
                             F.row_number().over(Window.orderBy("full_date")).cast("long"))
    return keyed.select(*CALENDAR_COLUMNS)


# DuckDB SQL stating the cleaners' results over the staged tables, for tests.
_FIRST = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
          "(PARTITION BY {keys} ORDER BY arrival_seq) AS rn FROM {table}) WHERE rn = 1")

CLEAN_CALENDAR_SQL = f"""
SELECT row_number() OVER (ORDER BY full_date)::BIGINT AS time_key, full_date, day_name, month_name,
       month_num, quarter, year, is_weekend, is_holiday, week_of_year
FROM ({_FIRST.format(keys="full_date",
                     table="(SELECT * REPLACE (CAST(full_date AS DATE) AS full_date) FROM calendar_feed)")})
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT extract_no, customer_id, first_name, last_name,
       coalesce(email, '{UNKNOWN_EMAIL}') AS email, coalesce(phone, '{UNKNOWN_PHONE}') AS phone,
       loyalty_tier, region, city, country, age_group,
       CAST(registration_date AS DATE) AS registration_date, is_active
FROM ({_FIRST.format(keys="extract_no, customer_id", table="shopper_feed")})
WHERE loyalty_tier IN ('bronze', 'silver', 'gold', 'platinum')
  AND age_group IN ('18-24', '25-34', '35-44', '45-54', '55-64', '65+')
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT extract_no, product_id, product_name, category, coalesce(subcategory, category) AS subcategory,
       brand, unit_cost, unit_price, margin_pct,
       coalesce(supplier_id, '{UNKNOWN_SUPPLIER_ID}') AS supplier_id,
       coalesce(supplier_name, '{UNKNOWN_SUPPLIER_NAME}') AS supplier_name, is_active,
       CAST(introduced_date AS DATE) AS introduced_date
FROM ({_FIRST.format(keys="extract_no, product_id", table="product_feed")})
WHERE unit_cost > 0 AND unit_price > 0 AND margin_pct >= 0
"""

CLEAN_STORES_SQL = f"""
SELECT extract_no, store_id, store_name, store_type, channel, region, city,
       coalesce(address, '{UNKNOWN_ADDRESS}') AS address, country,
       CAST(opening_date AS DATE) AS opening_date, coalesce(square_footage, 0) AS square_footage,
       is_active
FROM ({_FIRST.format(keys="extract_no, store_id", table="store_feed")})
WHERE store_type IN ('flagship', 'standard', 'outlet', 'online')
  AND channel IN ('POS', 'ERP', 'E-commerce')
"""

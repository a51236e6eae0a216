"""Data-quality checks: cleaning counts, quarantines, rule scores, table definitions, reconciliation.

Parquet enforces no NOT NULL, key or check constraint, so the warehouse's
table definitions are checked here, as DataFrame plans that count with
``count_if`` in one pass instead of one job per rule.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import try_iso_date
from martlake.functions.domains import AGE_GROUPS, CHANNELS, LOYALTY_TIERS, STORE_TYPES, in_domain
from martlake.functions.measures import pct
from martlake.operators.cleaning import (clean_calendar, clean_customers, clean_products,
                                         clean_stores)
from martlake.operators.facts import SALE_KEY
from martlake.operators.lookups import hot_ids, look_up

STATS_SCHEMA = "table_name string, extract_no int, original_count bigint, cleaned_count bigint, " \
               "removed_count bigint"


def _batch_counts(staged: DataFrame, cleaned: DataFrame, table: str,
                  by_extract: bool) -> DataFrame:
    if not by_extract:
        # One batch: a global count gives its row even when nothing was staged.
        counts = staged.agg(F.count(F.lit(1)).alias("original_count")).crossJoin(
            cleaned.agg(F.count(F.lit(1)).alias("cleaned_count")))
        return counts.select(
            F.lit(table).alias("table_name"), F.lit(0).alias("extract_no"), "original_count",
            "cleaned_count", (F.col("original_count") - F.col("cleaned_count")).alias("removed_count"))
    extract = F.col("extract_no")
    orig = staged.groupBy(extract.cast("int").alias("extract_no")).agg(
        F.count(F.lit(1)).alias("original_count"))
    kept = cleaned.groupBy(extract.cast("int").alias("extract_no")).agg(
        F.count(F.lit(1)).alias("cleaned_count"))
    joined = orig.join(kept, "extract_no", "full")
    return joined.select(
        F.lit(table).alias("table_name"), "extract_no",
        F.coalesce("original_count", F.lit(0)).cast("bigint").alias("original_count"),
        F.coalesce("cleaned_count", F.lit(0)).cast("bigint").alias("cleaned_count"),
    ).withColumn("removed_count", F.col("original_count") - F.col("cleaned_count"))


def cleaning_stats(calendar_feed: DataFrame, shopper_feed: DataFrame, product_feed: DataFrame,
                   store_feed: DataFrame, txn_lines: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Original, cleaned and removed row counts for every staged batch."""
    parts = [
        _batch_counts(calendar_feed, clean_calendar(calendar_feed), "calendar", False),
        _batch_counts(shopper_feed, clean_customers(shopper_feed), "customers", True),
        _batch_counts(product_feed, clean_products(product_feed), "products", True),
        _batch_counts(store_feed, clean_stores(store_feed), "stores", True),
        _batch_counts(txn_lines, clean_sales, "sales", False),
    ]
    return reduce(DataFrame.unionByName, parts)


def _arrival_dense_rank(keys: list[str], order: str = "arrival_seq") -> Column:
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(order))


def _rule_counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violating_rows)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violating_rows").cast("bigint"))


def _not(cond: Column) -> Column:
    """True when ``cond`` is false or NULL."""
    return ~F.coalesce(cond, F.lit(False))


def quality_rule_violations(shopper_feed: DataFrame, product_feed: DataFrame,
                            store_feed: DataFrame, txn_lines: DataFrame, calendar: DataFrame,
                            customers: DataFrame, products: DataFrame,
                            stores: DataFrame) -> DataFrame:
    """Rows breaking each rule, every staged row tested alone, rows delivered twice twice."""
    cust = shopper_feed.withColumn("_r", _arrival_dense_rank(["extract_no", "customer_id"]))
    cust_rules = {
        "duplicate_id": F.col("_r") > 1,
        "bad_tier": ~in_domain(F.col("loyalty_tier"), LOYALTY_TIERS),
        "bad_age_group": ~in_domain(F.col("age_group"), AGE_GROUPS),
        "null_email": F.col("email").isNull(),
        "null_phone": F.col("phone").isNull(),
    }
    prod = product_feed.withColumn("_r", _arrival_dense_rank(["extract_no", "product_id"]))
    prod_rules = {
        "duplicate_id": F.col("_r") > 1,
        "bad_cost": _not(F.col("unit_cost") > 0),
        "bad_price": _not(F.col("unit_price") > 0),
        "bad_margin": _not(F.col("margin_pct") >= 0),
        "null_subcategory": F.col("subcategory").isNull(),
        "null_supplier_id": F.col("supplier_id").isNull(),
    }
    stor = store_feed.withColumn("_r", _arrival_dense_rank(["extract_no", "store_id"]))
    stor_rules = {
        "duplicate_id": F.col("_r") > 1,
        "bad_type": ~in_domain(F.col("store_type"), STORE_TYPES),
        "bad_channel": ~in_domain(F.col("channel"), CHANNELS),
        "null_address": F.col("address").isNull(),
        "null_square_footage": F.col("square_footage").isNull(),
    }
    sales = (txn_lines.withColumn("_r", _arrival_dense_rank(SALE_KEY))
             .withColumn("_date", try_iso_date(F.col("transaction_date")))
             .join(F.broadcast(calendar.select(F.col("full_date").alias("_date"), F.col("time_key").alias("_cal_key"))),
                   "_date", "left")
             .join(customers.select("customer_id", F.lit(True).alias("_known_c")), "customer_id", "left")
             .join(products.select("product_id", F.lit(True).alias("_known_p")), "product_id", "left")
             .join(stores.select("store_id", F.lit(True).alias("_known_s")), "store_id", "left"))
    q, rq = F.col("quantity"), F.col("return_quantity")
    sale_rules = {
        "duplicate_key": F.col("_r") > 1,
        "unknown_customer": F.col("_known_c").isNull(),
        "unknown_product": F.col("_known_p").isNull(),
        "unknown_store": F.col("_known_s").isNull(),
        "no_time_key": F.col("_cal_key").isNull(),
        "bad_quantity": _not(q > 0),
        "bad_price": _not(F.col("unit_price") > 0),
        "bad_discount": _not(F.col("discount_pct") >= 0),
        "bad_return": _not((rq >= 0) & (rq <= q)),
        "bad_source_system": ~in_domain(F.col("source_system"), CHANNELS),
    }
    return reduce(DataFrame.unionByName, [
        _rule_counts(cust, "customers", cust_rules),
        _rule_counts(prod, "products", prod_rules),
        _rule_counts(stor, "stores", stor_rules),
        _rule_counts(sales, "sales", sale_rules),
    ])


# Customer table definition: required columns, maximum lengths, enumerated domains.
CUSTOMER_REQUIRED = ["customer_id", "first_name", "last_name", "loyalty_tier", "region", "city",
                     "country", "age_group", "registration_date", "is_active"]
CUSTOMER_MAX_LENGTH = {"customer_id": 50, "first_name": 100, "last_name": 100, "email": 255,
                       "phone": 50, "region": 50, "city": 100, "country": 50}
CUSTOMER_DOMAINS = {"loyalty_tier": LOYALTY_TIERS, "age_group": AGE_GROUPS}


def enforce_contract(rows: DataFrame, required: list[str], max_length: dict[str, int],
                     domains: dict[str, list[str]], key: list[str | Column],
                     not_negative: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split rows into conforming rows and one violation row per (key, rule) broken.

    Rules are written 'required:<column>', 'length:<column>', 'domain:<column>' and
    'range:<column>' (below zero). Lengths count characters, not bytes. A null breaks
    only the first.
    """
    checks = []
    for c in required:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"required:{c}")))
    for c, n in max_length.items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.lit(f"length:{c}")))
    for c, values in domains.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), F.lit(f"domain:{c}")))
    for c in not_negative:
        checks.append(F.when(F.col(c) < 0, F.lit(f"range:{c}")))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    tagged = rows.withColumn("_broken", broken)
    conforming = tagged.filter(F.size("_broken") == 0).drop("_broken")
    violations = (tagged.filter(F.size("_broken") > 0)
                  .select(*key, F.explode("_broken").alias("rule")))
    return conforming, violations


def enforce_customer_contract(shopper_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return enforce_contract(clean_customers(shopper_feed), CUSTOMER_REQUIRED, CUSTOMER_MAX_LENGTH,
                            CUSTOMER_DOMAINS, ["extract_no", "customer_id"])


# Maximum lengths in the calendar, product, store, sale and run tables.
TABLE_LENGTHS = {
    "calendar": {"day_name": 20, "month_name": 20},
    "products": {"product_id": 50, "supplier_id": 50, "category": 100, "subcategory": 100,
                 "brand": 100, "product_name": 255, "supplier_name": 255},
    "stores": {"store_id": 50, "region": 50, "country": 50, "city": 100, "store_name": 255,
               "address": 500},
    "sales": {"transaction_id": 100},
    "runs": {"source_system": 50},
}
OPTIONAL_COLUMNS = {"products": {"subcategory", "supplier_id", "supplier_name"},
                    "stores": {"address", "square_footage"},
                    "runs": {"end_time", "error_message", "source_system"}}
RUN_DOMAINS = {"run_mode": ["initial", "incremental"], "status": ["running", "completed", "failed"]}
NOT_NEGATIVE = {"calendar": ("month_num", "quarter", "year", "week_of_year"), "stores": ("square_footage",),
                "runs": ("run_id", "rows_processed", "rows_inserted", "rows_updated")}


def enforce_table_definition(table: str, rows: DataFrame, row_id: Column,
                             columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a table's rows by its definition; violations have table_name, extract_no, row_id and rule."""
    optional = OPTIONAL_COLUMNS.get(table, set())
    extract = F.col("extract_no") if "extract_no" in rows.columns else F.lit(0)
    return enforce_contract(
        rows, [c for c in columns if c not in optional], TABLE_LENGTHS[table],
        RUN_DOMAINS if table == "runs" else {},
        [F.lit(table).alias("table_name"), extract.cast("int").alias("extract_no"),
         row_id.cast("string").alias("row_id")], NOT_NEGATIVE.get(table, ()))


def price_mismatch_lines(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Kept lines sold at a price other than the product's current list price."""
    joined = facts.select("transaction_id", "product_id", F.col("unit_price").alias("line_price")).join(
        products.select("product_id", F.col("unit_price").alias("list_price")), "product_id")
    diff = pct(F.col("line_price") - F.col("list_price"), F.col("list_price"))
    return (joined.filter(F.col("line_price") != F.col("list_price"))
                  .select("transaction_id", "product_id", "line_price", "list_price",
                          diff.alias("diff_pct")))


def reconcile_row_counts(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Source and target row counts per table, with their difference."""
    parts = []
    for name, source, target in pairs:
        marks = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
                 .unionByName(target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
        parts.append(marks.agg(F.sum("_s").cast("bigint").alias("source_rows"),
                               F.sum("_t").cast("bigint").alias("target_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                             F.coalesce("target_rows", F.lit(0)).alias("target_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def check_referential_integrity(first_lines: DataFrame, calendar: DataFrame, customers: DataFrame,
                                products: DataFrame, stores: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Lines whose customer, product, store or date does not resolve, per dimension.

    The lines are read once and carry a flag for each dimension; only what does not resolve is
    counted by id. ``hot`` names the ids that hold many lines (see ``lookups.hot_ids``).
    """
    hot = hot_ids(first_lines, ["customer_id", "product_id", "store_id"]) if hot is None else hot
    dimensions = {"customer": ("customer_id", customers), "product": ("product_id", products), "store": ("store_id", stores)}
    checked, orphans = first_lines.select(*SALE_KEY, "customer_id", "store_id", "transaction_date"), []
    for name, (column, members) in dimensions.items():
        flag = f"_{name}_found"
        checked = look_up(checked, members.select(column, F.lit(True).alias(flag)), column, hot, SALE_KEY)
        orphans.append(F.when(F.col(flag).isNull(), F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("id"))))
    cal = F.broadcast(calendar.select(F.col("full_date").alias("_d"), F.lit(True).alias("_date_found")))
    checked = checked.withColumn("_d", try_iso_date(F.col("transaction_date").cast("string"))).join(cal, "_d", "left")
    orphans.append(F.when(F.col("_date_found").isNull(),
                          F.struct(F.lit("calendar").alias("dimension"), F.col("transaction_date").cast("string").alias("id"))))
    found = checked.select(F.explode(F.array_compact(F.array(*orphans))).alias("x")).select("x.*")
    per_id = found.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("lines"))
    per_dimension = per_id.groupBy("dimension").agg(F.sum("lines").alias("orphan_lines"), F.count("id").alias("orphan_ids"))
    names = first_lines.sparkSession.createDataFrame([(n,) for n in (*dimensions, "calendar")], "dimension string")
    return names.join(per_dimension, "dimension", "left").select(
        "dimension", F.coalesce("orphan_lines", F.lit(0)).alias("orphan_lines"), F.coalesce("orphan_ids", F.lit(0)).alias("orphan_ids"))


def reconcile_aggregates(kept_with_source: DataFrame) -> DataFrame:
    """Source systems' own net revenue against the derived one, per source system."""
    reported = F.col("source_net_revenue").isNotNull()
    per = kept_with_source.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.count_if(reported).alias("reported_lines"),
        F.sum("source_net_revenue").cast("decimal(22,2)").alias("reported_net_revenue"),
        F.sum(F.when(reported, F.col("net_revenue"))).cast("decimal(22,2)")
         .alias("derived_net_revenue"))
    return per.withColumn("difference", (F.col("reported_net_revenue")
                                         - F.col("derived_net_revenue")).cast("decimal(23,2)"))


# Lines that one task compares.
LINES_PER_TASK = 250_000


def detect_duplicates(lines: DataFrame) -> DataFrame:
    """(transaction_id, product_id) pairs on more than one staged line.

    Nearly all keys differ, so a task holds a key for each of its lines; larger tables get
    more tasks instead of larger ones.
    """
    dealt = lines.select(*SALE_KEY, "arrival_seq").repartition(lines.count() // LINES_PER_TASK + 1, *SALE_KEY)
    per = dealt.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("occurrences"),
                                       F.count_distinct("arrival_seq").alias("versions"))
    return per.filter(F.col("occurrences") > 1)


# DuckDB SQL stating some checks over the staged tables, for tests.
DETECT_DUPLICATES_SQL = """
SELECT transaction_id, product_id, count(*) AS occurrences, count(DISTINCT arrival_seq) AS versions
FROM txn_lines GROUP BY transaction_id, product_id HAVING count(*) > 1"""


def cleaning_stats_sql(clean_sales_sql: str) -> str:
    """Cleaning counts per batch, given SQL that ends in a ``clean_sales`` relation."""
    from martlake.operators.cleaning import (CLEAN_CALENDAR_SQL, CLEAN_CUSTOMERS_SQL,
                                             CLEAN_PRODUCTS_SQL, CLEAN_STORES_SQL)

    def per(table, staged, cleaned, by_extract):
        e = "extract_no" if by_extract else "0"
        return f"""
SELECT '{table}' AS table_name, CAST(o.e AS INTEGER) AS extract_no, o.n AS original_count,
  coalesce(c.n, 0) AS cleaned_count, o.n - coalesce(c.n, 0) AS removed_count
FROM (SELECT {e} AS e, count(*) AS n FROM {staged} GROUP BY 1) o
LEFT JOIN (SELECT {e} AS e, count(*) AS n FROM ({cleaned}) GROUP BY 1) c USING (e)"""
    return clean_sales_sql + " UNION ALL ".join([
        "SELECT * FROM (" + per("calendar", "calendar_feed", CLEAN_CALENDAR_SQL, False) + ")",
        "SELECT * FROM (" + per("customers", "shopper_feed", CLEAN_CUSTOMERS_SQL, True) + ")",
        "SELECT * FROM (" + per("products", "product_feed", CLEAN_PRODUCTS_SQL, True) + ")",
        "SELECT * FROM (" + per("stores", "store_feed", CLEAN_STORES_SQL, True) + ")",
        "SELECT * FROM (" + per("sales", "txn_lines", "SELECT * FROM clean_sales", False) + ")",
    ])


def _star_sql() -> str:
    from martlake.plans.star import STAR_SQL
    return STAR_SQL


def _ratio_sql(*args, **kwargs) -> str:
    from martlake.plans.reports import _sql_ratio
    return _sql_ratio(*args, **kwargs)


def reconcile_aggregates_sql() -> str:
    return _star_sql() + """
SELECT source_system, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_units,
  count(source_net_revenue) AS reported_lines,
  CAST(sum(source_net_revenue) AS DECIMAL(22,2)) AS reported_net_revenue,
  CAST(sum(net_revenue) FILTER (WHERE source_net_revenue IS NOT NULL) AS DECIMAL(22,2))
    AS derived_net_revenue,
  CAST(CAST(sum(source_net_revenue) AS DECIMAL(22,2))
       - CAST(sum(net_revenue) FILTER (WHERE source_net_revenue IS NOT NULL) AS DECIMAL(22,2))
       AS DECIMAL(23,2)) AS difference
FROM clean_sales GROUP BY source_system"""


def price_mismatch_lines_sql() -> str:
    return _star_sql() + f"""
SELECT f.transaction_id, f.product_id, f.unit_price AS line_price, p.unit_price AS list_price,
  {_ratio_sql("f.unit_price - p.unit_price", "p.unit_price", times=100)} AS diff_pct
FROM clean_sales f JOIN products p USING (product_id) WHERE f.unit_price <> p.unit_price"""


def check_referential_integrity_sql() -> str:
    return _star_sql() + """
SELECT 'customer' AS dimension, count(*) AS orphan_lines, count(DISTINCT customer_id) AS orphan_ids
FROM first_lines WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_id)
FROM first_lines WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'store', count(*), count(DISTINCT store_id)
FROM first_lines WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores)
UNION ALL
SELECT 'calendar', count(*), count(DISTINCT transaction_date)
FROM first_lines WHERE TRY_CAST(transaction_date AS DATE) IS NULL
   OR TRY_CAST(transaction_date AS DATE) NOT IN (SELECT full_date FROM clean_calendar)"""


def quality_rule_violations_sql() -> str:
    """DuckDB SQL stating the rule counts over the staged tables, for tests."""
    tiers = "('bronze', 'silver', 'gold', 'platinum')"
    ages = "('18-24', '25-34', '35-44', '45-54', '55-64', '65+')"
    channels = "('POS', 'ERP', 'E-commerce')"

    def rank(table, keys):
        return (f"(SELECT *, dense_rank() OVER (PARTITION BY {keys} ORDER BY arrival_seq) AS r "
                f"FROM {table})")

    def block(name, source, rules):
        counts = ", ".join(f"count(*) FILTER (WHERE {cond}) AS {rule}" for rule, cond in rules)
        names = ", ".join(rule for rule, _ in rules)
        return (f"SELECT '{name}' AS table_name, rule, violating_rows FROM "
                f"(SELECT {counts} FROM {source}) UNPIVOT (violating_rows FOR rule IN ({names}))")

    sales_source = (f"(SELECT s.*, c.time_key AS cal_key FROM {rank('txn_lines', 'transaction_id, product_id')} s "
                    "LEFT JOIN clean_calendar c ON c.full_date = TRY_CAST(s.transaction_date AS DATE))")
    parts = [
        block("customers", rank("shopper_feed", "extract_no, customer_id"), [
            ("duplicate_id", "r > 1"),
            ("bad_tier", f"loyalty_tier IS NULL OR loyalty_tier NOT IN {tiers}"),
            ("bad_age_group", f"age_group IS NULL OR age_group NOT IN {ages}"),
            ("null_email", "email IS NULL"), ("null_phone", "phone IS NULL")]),
        block("products", rank("product_feed", "extract_no, product_id"), [
            ("duplicate_id", "r > 1"), ("bad_cost", "NOT coalesce(unit_cost > 0, false)"),
            ("bad_price", "NOT coalesce(unit_price > 0, false)"),
            ("bad_margin", "NOT coalesce(margin_pct >= 0, false)"),
            ("null_subcategory", "subcategory IS NULL"), ("null_supplier_id", "supplier_id IS NULL")]),
        block("stores", rank("store_feed", "extract_no, store_id"), [
            ("duplicate_id", "r > 1"),
            ("bad_type", "store_type IS NULL OR store_type NOT IN ('flagship', 'standard', 'outlet', 'online')"),
            ("bad_channel", f"channel IS NULL OR channel NOT IN {channels}"),
            ("null_address", "address IS NULL"), ("null_square_footage", "square_footage IS NULL")]),
        block("sales", sales_source, [
            ("duplicate_key", "r > 1"),
            ("unknown_customer", "customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)"),
            ("unknown_product", "product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)"),
            ("unknown_store", "store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores)"),
            ("no_time_key", "cal_key IS NULL"), ("bad_quantity", "NOT coalesce(quantity > 0, false)"),
            ("bad_price", "NOT coalesce(unit_price > 0, false)"),
            ("bad_discount", "NOT coalesce(discount_pct >= 0, false)"),
            ("bad_return", "NOT coalesce(return_quantity >= 0 AND return_quantity <= quantity, false)"),
            ("bad_source_system", f"source_system IS NULL OR source_system NOT IN {channels}")]),
    ]
    return _star_sql() + " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)

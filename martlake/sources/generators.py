"""Synthetic extracts generated at cluster scale.

Every value is a hash draw of (seed, purpose, row id), so the same n, seed and
``as_of`` give the same rows on any number of partitions, and rows are
produced in parallel by ``spark.range``. Category shares follow fixed weights.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.domains import AGE_GROUPS, LOYALTY_TIERS, REGIONS
from martlake.functions.draws import pick, uniform, uniform_int, weighted_choice
from martlake.functions.measures import hundredth, sale_measures
from martlake.operators.facts import assign_time_key
from martlake.operators.keys import assign_surrogate_keys

# Loyalty tier and age-group shares, in domain order.
TIER_WEIGHTS = [50, 30, 15, 5]
AGE_WEIGHTS = [15, 25, 25, 20, 10, 5]
# Product categories.
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Sports", "Books", "Toys",
              "Food & Beverage", "Health & Beauty", "Automotive", "Jewelry"]
PRICE_TIERS = ["Premium", "Standard", "Budget"]
# Store formats and channels of physical stores, with their shares.
PHYSICAL_TYPES, PHYSICAL_TYPE_WEIGHTS = ["flagship", "standard", "outlet"], [10, 70, 20]
PHYSICAL_CHANNELS, PHYSICAL_CHANNEL_WEIGHTS = ["POS", "ERP"], [80, 20]
ONLINE_STORES = 3
# Discount levels offered and their shares.
DISCOUNTS, DISCOUNT_WEIGHTS = [0, 5, 10, 15, 20, 25], [40, 20, 15, 12, 8, 5]
SALES_START = dt.date(2024, 1, 1)

# Invented vocabularies for names, brands, places and suppliers.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Femi", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Luca", "Mira", "Nils", "Oona", "Pavel", "Quinn", "Rosa", "Sami", "Tove"]
LAST_NAMES = ["Archer", "Birch", "Calder", "Dale", "Ember", "Frost", "Glenn", "Hale", "Irving",
              "Joss", "Kestrel", "Lowe", "Marsh", "North", "Oakes", "Pike", "Reed", "Stone",
              "Thorne", "Vale"]
CITIES = ["Ashford", "Brookvale", "Cedar Point", "Dunmore", "Elmstead", "Fairhaven", "Glenrock",
          "Harbor City", "Ironwood", "Juniper Falls"]
BRANDS = ["Alder & Co", "Brightline", "Cobalt", "Driftwood", "Everly", "Foxglove", "Granite",
          "Harrow", "Ivory Lane", "Juno"]
PRODUCT_WORDS = ["classic", "nova", "summit", "lumen", "ember", "quartz", "vista", "orbit",
                 "zephyr", "harbor"]
STREETS = ["Main Street", "Market Road", "Station Avenue", "Mill Lane", "Park Way"]


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _days_before(as_of: dt.date, draw: Column, span_days: int) -> Column:
    return F.date_sub(F.lit(as_of), F.floor(draw * F.lit(span_days)).cast("int"))


def generate_customers(spark: SparkSession, n: int, seed: int = 42, as_of="2026-01-10") -> DataFrame:
    as_of = _date(as_of)
    rows = spark.range(1, n + 1)
    u = _drawer(seed)
    first = pick(u("first_name"), FIRST_NAMES)
    last = pick(u("last_name"), LAST_NAMES)
    return rows.select(
        F.format_string("CUST%06d", F.col("id")).alias("customer_id"),
        first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"),
                         F.lit("@example.com"))).alias("email"),
        F.format_string("555-%03d-%04d", uniform_int(seed, "phone_a", 100, 999, F.col("id")),
                        uniform_int(seed, "phone_b", 0, 9999, F.col("id"))).alias("phone"),
        weighted_choice(u("tier"), LOYALTY_TIERS, TIER_WEIGHTS).alias("loyalty_tier"),
        pick(u("region"), REGIONS).alias("region"),
        pick(u("city"), CITIES).alias("city"),
        F.lit("USA").alias("country"),
        weighted_choice(u("age"), AGE_GROUPS, AGE_WEIGHTS).alias("age_group"),
        _days_before(as_of, u("registered"), 5 * 365).alias("registration_date"),
        (u("active") < F.lit(0.95)).alias("is_active"),
    )


def generate_products(spark: SparkSession, n: int, seed: int = 42, as_of="2026-01-10") -> DataFrame:
    as_of = _date(as_of)
    rows = spark.range(1, n + 1)
    u = _drawer(seed)
    category = pick(u("category"), CATEGORIES)
    brand = pick(u("brand"), BRANDS)
    cost = F.round(F.lit(5) + u("cost") * F.lit(195), 2).cast("decimal(10,2)")
    margin = F.round(F.lit(15) + u("margin") * F.lit(35), 2).cast("decimal(5,2)")
    supplier = uniform_int(seed, "supplier", 1, 50, F.col("id"))
    out = rows.select(
        F.format_string("PROD%06d", F.col("id")).alias("product_id"),
        F.concat_ws(" ", brand, F.initcap(pick(u("word"), PRODUCT_WORDS)),
                    F.split(category, " ")[0]).alias("product_name"),
        category.alias("category"),
        F.concat(category, F.lit(" - "), pick(u("tier"), PRICE_TIERS)).alias("subcategory"),
        brand.alias("brand"),
        cost.alias("unit_cost"), margin.alias("margin_pct"),
        F.format_string("SUPP%04d", supplier).alias("supplier_id"),
        F.format_string("Supplier %04d", supplier).alias("supplier_name"),
        (u("active") < F.lit(0.98)).alias("is_active"),
        _days_before(as_of, u("introduced"), 3 * 365).alias("introduced_date"),
    )
    price = F.round(F.col("unit_cost") * (F.lit(1) + F.col("margin_pct") * hundredth()), 2)
    return out.withColumn("unit_price", price.cast("decimal(10,2)")).select(
        "product_id", "product_name", "category", "subcategory", "brand", "unit_cost",
        "unit_price", "margin_pct", "supplier_id", "supplier_name", "is_active", "introduced_date")


def generate_stores(spark: SparkSession, n: int, seed: int = 42, as_of="2026-01-10") -> DataFrame:
    as_of = _date(as_of)
    physical_n = max(n - ONLINE_STORES, 0)
    online_n = n - physical_n
    u = _drawer(seed)
    city = pick(u("city"), CITIES)
    physical = spark.range(1, physical_n + 1).select(
        F.format_string("STORE%04d", F.col("id")).alias("store_id"),
        F.concat(city, F.lit(" Store "), F.col("id").cast("string")).alias("store_name"),
        weighted_choice(u("type"), PHYSICAL_TYPES, PHYSICAL_TYPE_WEIGHTS).alias("store_type"),
        weighted_choice(u("channel"), PHYSICAL_CHANNELS, PHYSICAL_CHANNEL_WEIGHTS).alias("channel"),
        pick(u("region"), REGIONS).alias("region"),
        city.alias("city"),
        F.concat(uniform_int(seed, "number", 1, 9999, F.col("id")).cast("string"), F.lit(" "),
                 pick(u("street"), STREETS), F.lit(", "), city).alias("address"),
        F.lit("USA").alias("country"),
        _days_before(as_of, u("opened"), 10 * 365).alias("opening_date"),
        uniform_int(seed, "area", 5000, 50000, F.col("id")).alias("square_footage"),
        (u("active") < F.lit(0.95)).alias("is_active"),
    )
    online = spark.range(1, online_n + 1).select(
        F.format_string("ECOM%04d", F.col("id")).alias("store_id"),
        F.concat(F.lit("Online Store "), F.col("id").cast("string")).alias("store_name"),
        F.lit("online").alias("store_type"), F.lit("E-commerce").alias("channel"),
        F.lit("Online").alias("region"), F.lit("Online").alias("city"),
        F.lit("Online").alias("address"), F.lit("USA").alias("country"),
        _days_before(as_of, u("opened_online"), 5 * 365).alias("opening_date"),
        F.lit(0).alias("square_footage"), F.lit(True).alias("is_active"),
    )
    return physical.unionByName(online)


def _drawer(seed: int):
    """A draw in [0, 1) per generated row, for a named purpose."""
    def draw(purpose: str) -> Column:
        return uniform(seed, purpose, F.col("id"))
    return draw


def _numbered(dim: DataFrame, id_col: str) -> DataFrame:
    """The dimension with a dense ordinal 1..n, so a uniform draw can pick a member by join."""
    return assign_surrogate_keys(dim.withColumn("_all", F.lit(0)), id_col, "_ordinal", "_all")


def generate_sales(spark: SparkSession, n: int, customers: DataFrame, products: DataFrame,
                   stores: DataFrame, calendar: DataFrame, seed: int = 42, as_of="2026-01-10",
                   id_offset: int = 0) -> DataFrame:
    """n sale lines against the given dimensions, with derived measures and time keys."""
    as_of = _date(as_of)
    dims = {"customers": customers, "products": products, "stores": stores, "calendar": calendar}
    for name, dim in dims.items():
        if dim.isEmpty():
            raise ValueError(f"cannot generate sales: the {name} dimension is empty")
    cust = _numbered(customers.select("customer_id"), "customer_id")
    prod = _numbered(products.select("product_id", "unit_price", "margin_pct"), "product_id")
    stor = _numbered(stores.select("store_id", "channel"), "store_id")
    counts = {name: df.count() for name, df in (("c", cust), ("p", prod), ("s", stor))}
    u = _drawer(seed)
    age = F.floor(-F.lit(30.0) * F.log(F.lit(1.0) - u("age"))).cast("int")
    quantity = uniform_int(seed, "quantity", 1, 5, F.col("id"))
    lines = spark.range(1, n + 1).select(
        "id",
        F.concat(F.lit("TXN" + as_of.strftime("%Y%m%d")),
                 F.format_string("%08d", F.col("id") + F.lit(id_offset))).alias("transaction_id"),
        F.greatest(F.date_sub(F.lit(as_of), age), F.lit(SALES_START)).alias("transaction_date"),
        uniform_int(seed, "customer", 1, counts["c"], F.col("id")).cast("long").alias("_c"),
        uniform_int(seed, "product", 1, counts["p"], F.col("id")).cast("long").alias("_p"),
        uniform_int(seed, "store", 1, counts["s"], F.col("id")).cast("long").alias("_s"),
        quantity.alias("quantity"),
        weighted_choice(u("discount"), DISCOUNTS, DISCOUNT_WEIGHTS).cast("decimal(5,2)")
         .alias("discount_pct"),
        F.when((quantity > 1) & (u("return") < F.lit(0.05)), 1).otherwise(0).alias("return_quantity"),
    )
    joined = (lines.join(cust.withColumnRenamed("_ordinal", "_c"), "_c")
                   .join(prod.withColumnRenamed("_ordinal", "_p"), "_p")
                   .join(stor.withColumnRenamed("_ordinal", "_s"), "_s"))
    measured = joined.withColumns(sale_measures(F.col("unit_price"), F.col("quantity"),
                                                F.col("discount_pct"), F.col("margin_pct")))
    timed = assign_time_key(measured.withColumn("transaction_date",
                                                F.col("transaction_date").cast("string")), calendar)
    return timed.select(
        "transaction_id", "transaction_date", "time_key", "customer_id", "product_id", "store_id",
        "quantity", "unit_price", "net_revenue", "gross_profit", "discount_pct",
        "discount_amount", "return_quantity", F.col("channel").alias("source_system"))

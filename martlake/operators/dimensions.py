"""Dimension merges (upserts) and dimension history.

A merge applies cleaned extracts, in increasing ``extract_no``, to a stored
dimension: a kept row replaces every attribute of the member with the same
business id but keeps its surrogate key, a new id gets a key above every
stored key, and absent members stay as they are. Applying several extracts at
once gives the same result as applying them one after another: the latest
extract that kept an id supplies its attributes, and the first one fixes the
order of its key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.domains import LOYALTY_TIERS, position_in
from martlake.operators.cleaning import clean_customers, clean_products, clean_stores
from martlake.operators.keys import DEFAULT_BUCKETS, assign_surrogate_keys, max_key

# (business id, surrogate key) of each dimension.
DIMENSION_KEYS = {
    "customers": ("customer_id", "customer_key"),
    "products": ("product_id", "product_key"),
    "stores": ("store_id", "store_key"),
}


def merge_dimension(incoming: DataFrame, id_col: str, key_col: str,
                    stored: DataFrame | None = None,
                    buckets: int = DEFAULT_BUCKETS, top_key: int | None = None) -> DataFrame:
    """The dimension after applying cleaned extract rows ``incoming`` to ``stored``.

    ``incoming`` has one row per (extract_no, id). The result has ``key_col``,
    the attributes and ``last_extract_no``. ``top_key`` is the highest key in use, where
    ``stored`` is only a part of the dimension.
    """
    attrs = [c for c in incoming.columns if c not in ("extract_no", id_col)]
    latest = latest_members(incoming, id_col, keep_first_extract=True)
    columns = [key_col, id_col, *attrs, "last_extract_no"]
    if stored is None:
        keyed = assign_surrogate_keys(latest, id_col, key_col, "_first_extract", 0, buckets)
        return keyed.select(*columns)

    stored_keys = stored.select(id_col, key_col)
    matched = latest.join(stored_keys, id_col, "left")
    existing = matched.filter(F.col(key_col).isNotNull())
    new = matched.filter(F.col(key_col).isNull()).drop(key_col)
    new_keyed = assign_surrogate_keys(new, id_col, key_col, "_first_extract",
                                      max_key(stored, key_col) if top_key is None else top_key, buckets)
    untouched = stored.join(latest.select(id_col), id_col, "left_anti")
    return (untouched.select(*columns)
            .unionByName(existing.select(*columns))
            .unionByName(new_keyed.select(*columns)))


def latest_members(incoming: DataFrame, id_col: str, keep_first_extract: bool = False) -> DataFrame:
    """One row per id with the attributes of the latest extract that kept it.

    This is the merged dimension without surrogate keys, for plans that join on
    business ids and so need no key assignment.
    """
    by_id = Window.partitionBy(id_col)
    latest = incoming
    if keep_first_extract:
        latest = latest.withColumn("_first_extract", F.min("extract_no").over(by_id))
    return (latest.withColumn("_latest", F.row_number().over(by_id.orderBy(F.desc("extract_no"))))
                  .filter(F.col("_latest") == 1)
                  .withColumnRenamed("extract_no", "last_extract_no")
                  .drop("_latest"))


def upsert_customers(shopper_feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    return merge_dimension(clean_customers(shopper_feed), "customer_id", "customer_key", stored)


def upsert_products(product_feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    return merge_dimension(clean_products(product_feed), "product_id", "product_key", stored)


def upsert_stores(store_feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    return merge_dimension(clean_stores(store_feed), "store_id", "store_key", stored)


def customer_first_keys(shopper_feed: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """customer_id, customer_key, first_extract_no for every id kept in any extract."""
    firsts = (clean_customers(shopper_feed).groupBy("customer_id")
              .agg(F.min("extract_no").alias("first_extract_no")))
    return (assign_surrogate_keys(firsts, "customer_id", "customer_key", "first_extract_no",
                                  0, buckets)
            .select("customer_id", "customer_key", "first_extract_no"))


def member_versions(cleaned: DataFrame, id_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every version of each member over its cleaned extract rows, with all attributes.

    A kept row opens a new version if any attribute differs from the row before, null being
    equal to null. Adds ``version`` (from 1), ``valid_from_extract``, ``valid_to_extract``
    (null for the current one), ``is_current``, ``changed_columns`` in alphabetical order and
    ``version_key``. That key follows the order of extracts, so later ones never change it.
    """
    attrs = sorted(c for c in cleaned.columns if c not in ("extract_no", id_col))
    by_extract = Window.partitionBy(id_col).orderBy("extract_no")
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_extract)), F.lit(c)) for c in attrs)))
    first = F.row_number().over(by_extract) == 1
    opened = (cleaned.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(differing))
              .withColumn("_first", first).filter(F.col("_first") | (F.size("changed_columns") > 0)).drop("_first"))
    versions = opened.withColumns({"version": F.row_number().over(by_extract), "valid_to_extract": F.lead("extract_no").over(by_extract)})
    keyed = assign_surrogate_keys(versions, id_col, "version_key", "extract_no", 0, buckets)
    return (keyed.withColumn("is_current", F.col("valid_to_extract").isNull()).withColumnRenamed("extract_no", "valid_from_extract")
            .select("version_key", id_col, "version", "valid_from_extract", "valid_to_extract", "is_current", "changed_columns", *attrs))


def product_price_history(product_feed: DataFrame) -> DataFrame:
    """Validity intervals of each product's cost, price and margin across extracts.

    A kept row opens a new version only when one of the three values differs
    from the open version; extracts without a kept row change nothing.
    """
    values = ["unit_cost", "unit_price", "margin_pct"]
    rows = clean_products(product_feed).select("product_id", "extract_no", *values)
    w = Window.partitionBy("product_id").orderBy("extract_no")
    prev = [F.lag(v).over(w) for v in values]
    changed = F.lit(False)
    for v, p in zip(values, prev):
        changed = changed | ~F.col(v).eqNullSafe(p)
    opened = (rows.withColumn("_is_first", F.row_number().over(w) == 1)
                  .withColumn("_opens", F.col("_is_first") | changed)
                  .filter("_opens"))
    return (opened
            .withColumn("valid_to_extract", F.lead("extract_no").over(w))
            .select("product_id",
                    F.col("extract_no").alias("valid_from_extract"),
                    "valid_to_extract", *values,
                    F.col("valid_to_extract").isNull().alias("is_current")))


def customer_tier_changes(shopper_feed: DataFrame) -> DataFrame:
    """Loyalty tier upgrades and downgrades between successive kept extracts."""
    rows = clean_customers(shopper_feed).select("customer_id", "extract_no", "loyalty_tier")
    w = Window.partitionBy("customer_id").orderBy("extract_no")
    with_prev = rows.withColumn("from_tier", F.lag("loyalty_tier").over(w))
    changes = with_prev.filter(F.col("from_tier").isNotNull()
                               & (F.col("from_tier") != F.col("loyalty_tier")))
    up = position_in(F.col("loyalty_tier"), LOYALTY_TIERS) > position_in(F.col("from_tier"),
                                                                           LOYALTY_TIERS)
    return changes.select("customer_id", "extract_no", "from_tier",
                          F.col("loyalty_tier").alias("to_tier"),
                          F.when(up, "upgrade").otherwise("downgrade").alias("change"))

"""Exact numbers of different customers, from bitmaps that add up over months.

Surrogate keys are dense, so a set of customers is a bitmap: a bit per key, in parts of 32,768
keys. Sets of several months are joined by OR, without reading the sales again and without
keeping each customer's id once for every month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.plans.star import STAR_SQL, Star

# Trailing periods in months, the month itself included.
PERIODS = (1, 3, 12)


def key_bitmaps(rows: DataFrame, groups: list[str], key: str) -> DataFrame:
    """The different values of a dense ``key`` in each group, as bitmaps ``keys`` by ``part``."""
    parts = rows.where(F.col(key).isNotNull()).groupBy(*groups, F.bitmap_bucket_number(key).alias("part"))
    return parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("keys"))


def count_keys(bitmaps: DataFrame, groups: list[str], **sets: Column | None) -> DataFrame:
    """How many different keys the bitmaps of each group hold, for each named set of them.

    A set is a condition on the bitmaps' rows; None takes all of them.
    """
    joined = [F.bitmap_or_agg(F.col("keys") if where is None else F.when(where, F.col("keys"))).alias(name) for name, where in sets.items()]
    merged = bitmaps.groupBy(*groups, "part").agg(*joined)
    return merged.groupBy(*groups).agg(*(F.sum(F.bitmap_count(name)).alias(name) for name in sets))


def active_customers(star: Star) -> DataFrame:
    """Different customers of each store channel per month with sales, in that month and up to 3 and 12 months back."""
    sales = star.facts.join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref)
    monthly = key_bitmaps(sales.withColumn("sold", F.trunc("transaction_date", "month")), ["channel", "sold"], "customer_key")
    # Every month's set counts for that month and the months after it that look back on it.
    looked_at = monthly.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS) - 1)))).withColumn(
        "month", F.add_months("sold", F.col("back")))
    counts = count_keys(looked_at, ["channel", "month"], **{f"customers_{n}m": F.col("back") < n for n in PERIODS})
    return counts.where("customers_1m > 0").orderBy("channel", "month")


# DuckDB SQL stating the result over the staged tables, for tests.
ACTIVE_CUSTOMERS_SQL = STAR_SQL + """,
bought AS (SELECT DISTINCT s.channel, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, f.customer_id
           FROM clean_sales f JOIN stores s USING (store_id)),
months AS (SELECT DISTINCT channel, month FROM bought)
SELECT m.channel, m.month,
  count(DISTINCT CASE WHEN b.month = m.month THEN b.customer_id END) AS customers_1m,
  count(DISTINCT CASE WHEN b.month > m.month - INTERVAL 3 MONTH THEN b.customer_id END) AS customers_3m,
  count(DISTINCT b.customer_id) AS customers_12m
FROM months m JOIN bought b ON b.channel = m.channel AND b.month <= m.month AND b.month > m.month - INTERVAL 12 MONTH
GROUP BY ALL ORDER BY 1, 2"""

"""The warehouse's standard reports and parameterised report procedures.

Facts are joined to dimensions on surrogate keys, aggregated with partial
(map-side) aggregation, and only the small aggregated result is windowed or
sorted. Distinct counts are exact. Ratios are rounded half up to 2 places and
are NULL on a zero divisor.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.domains import CHANNELS, position_in
from martlake.functions.measures import mean2, pct, ratio
from martlake.plans.star import STAR_SQL, Star


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def core_aggs(count_name: str = "total_transactions") -> list[Column]:
    """Distinct transactions, units, net revenue and gross profit."""
    return [
        F.count_distinct("transaction_id").alias(count_name),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.sum("gross_profit").alias("total_gross_profit"),
    ]


CORE = ["total_transactions", "total_units_sold", "total_net_revenue", "total_gross_profit"]


def margin_pct() -> Column:
    return pct(F.col("total_gross_profit"), F.col("total_net_revenue")).alias("profit_margin_pct")


def basket_value(count_col: str = "total_transactions") -> Column:
    return ratio(F.col("total_net_revenue"), F.col(count_col), 2, 0).alias("avg_basket_value")


def _discount_aggs() -> list[Column]:
    return [F.sum("discount_pct").alias("_disc_sum"), F.count(F.lit(1)).alias("_lines")]


def avg_discount() -> Column:
    return mean2(F.col("_disc_sum"), F.col("_lines")).alias("avg_discount_pct")


def _return_aggs() -> list[Column]:
    return [F.sum("return_quantity").alias("_returned")]


def return_rate() -> Column:
    return pct(F.col("_returned"), F.col("total_units_sold"), 0, 0).alias("return_rate_pct")


def _by_category(star: Star) -> DataFrame:
    return star.facts.join(star.pick(star.products, star.product_ref, "category", "subcategory"), star.product_ref)


def _by_date(star: Star, *cols) -> DataFrame:
    return star.facts.join(F.broadcast(star.calendar.select("time_key", *cols)), "time_key")


# The groups that reports over all sales add facts up by: the facts with the columns needed, and the group's columns.
GROUPINGS = {
    "store": lambda star: (star.facts, [star.store_ref]),
    "product": lambda star: (star.facts, [star.product_ref]),
    "customer": lambda star: (star.facts, [star.customer_ref]),
    "month": lambda star: (_by_date(star, "year", "month_num", "month_name"), ["year", "month_num"]),
    "promotion": lambda star: (star.facts.withColumn("promotion_status", F.when(F.col("discount_pct") > 0, "Promoted")
                                                     .otherwise("Non-Promoted")), ["promotion_status"]),
    "category_channel": lambda star: (_by_category(star).join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref),
                                      ["category", "channel"]),
    "day_type": lambda star: (_by_date(star, F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type"),
                                       "day_name"), ["day_type", "day_name"]),
    "category": lambda star: (_by_category(star), ["category", "subcategory"]),
}


def group_totals(star: Star, grouping: str, *more: str) -> DataFrame:
    """All that reports need of the facts of each group, and of each value of ``more`` columns; Spark computes what is used."""
    facts, keys = GROUPINGS[grouping](star)
    names = [F.first("month_name").alias("month_name")] if "month_name" in facts.columns else []
    return facts.groupBy(*more, *keys).agg(*core_aggs(), *_discount_aggs(), *_return_aggs(),
                                           F.max("transaction_date").alias("last_purchase_date"), *names)


def _totals(star: Star, grouping: str) -> DataFrame:
    """The totals that the star keeps, or else those of its facts."""
    return group_totals(star, grouping) if star.kept_totals is None else star.kept_totals(grouping)


def _facts_in_range(star: Star, start, end) -> DataFrame:
    """Facts whose calendar date lies in [start, end].

    Facts of a stored warehouse are partitioned by month of transaction_date,
    and time_key always agrees with that date, so the same range also prunes
    month partitions.
    """
    cal = F.broadcast(star.calendar.filter(F.col("full_date").between(_date(start), _date(end)))
                      .select("time_key"))
    facts = star.facts.filter(F.col("transaction_date").between(_date(start), _date(end)))
    if "sale_month" in facts.columns:
        facts = facts.filter(F.col("sale_month").between(F.trunc(_date(start), "month"), _date(end)))
    return facts.join(cal, "time_key")


STORE_COLUMNS = ["store_id", "store_name", "store_type", "channel", "region"]


def _store_revenue(star: Star, per_store: DataFrame) -> DataFrame:
    joined = per_store.join(star.pick(star.stores, star.store_ref, *STORE_COLUMNS), star.store_ref)
    return (joined.select(*STORE_COLUMNS, *CORE, margin_pct(), basket_value())
                  .orderBy(F.desc("total_net_revenue"), "store_id"))


def revenue_by_store(star: Star) -> DataFrame:
    """Revenue by Store: every store with facts, revenue descending."""
    out = _store_revenue(star, _totals(star, "store"))
    return out.select(F.lit("Revenue by Store").alias("report_name"), *out.columns)


def store_revenue_summary(star: Star, p_start_date="2025-01-01", p_end_date="2025-06-30") -> DataFrame:
    """The store revenue report over calendar dates in [p_start_date, p_end_date]."""
    facts = _facts_in_range(star, p_start_date, p_end_date)
    return _store_revenue(star, facts.groupBy(star.store_ref).agg(*core_aggs()))


def monthly_sales_trends(star: Star) -> DataFrame:
    """Monthly Sales Trends with growth over the previous month that has sales."""
    monthly = _totals(star, "month")
    # One row per month with sales: a global window over this result is small.
    prev = F.lag("total_net_revenue").over(Window.orderBy("year", "month_num"))
    growth = pct(F.col("total_net_revenue") - prev, prev)
    return (monthly.select(F.lit("Monthly Sales Trends").alias("report_name"),
                           "year", "month_name", "month_num", *CORE, avg_discount(),
                           growth.alias("mom_growth_pct"))
                   .orderBy(F.desc("year"), F.desc("month_num")))


def top_products(star: Star, k: int = 10) -> DataFrame:
    """Top 10 Products by net revenue, ties by lower product_id."""
    per = _totals(star, "product").withColumnRenamed("total_transactions", "transaction_count")
    cols = ["product_id", "product_name", "category", "brand"]
    joined = per.join(star.pick(star.products, star.product_ref, *cols), star.product_ref)
    return (joined.select(F.lit("Top 10 Products").alias("report_name"), *cols,
                          "transaction_count", "total_units_sold", "total_net_revenue",
                          "total_gross_profit", margin_pct(), return_rate())
                  .orderBy(F.desc("total_net_revenue"), "product_id").limit(k))


def promotion_impact(star: Star) -> DataFrame:
    """Promotion Impact: discounted against full-price lines."""
    per = _totals(star, "promotion")
    return (per.select(F.lit("Promotion Impact").alias("report_name"), "promotion_status", *CORE,
                       avg_discount(), basket_value(), margin_pct())
               .orderBy(F.desc("total_net_revenue")))


def customer_status(days: Column) -> Column:
    return (F.when(days <= 30, "Active").when(days <= 90, "At Risk")
             .when(days <= 180, "Lapsing").otherwise("Churned"))


def _customer_purchases(star: Star, as_of) -> DataFrame:
    per = _totals(star, "customer").select(star.customer_ref, F.col("total_transactions").alias("frequency"),
                                           F.col("total_net_revenue").alias("monetary"), "last_purchase_date")
    return per.withColumn("recency_days", F.datediff(_date(as_of), "last_purchase_date"))


def _customer_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name")


def customer_rfm(star: Star, as_of="2026-01-10", k: int = 20) -> DataFrame:
    """Customer RFM Analysis: the 20 customers with the highest spend."""
    per = _customer_purchases(star, as_of)
    cust = star.pick(star.customers, star.customer_ref, "customer_id", "first_name", "last_name",
                                 "loyalty_tier", "region", "age_group")
    joined = per.join(cust, star.customer_ref)
    return (joined.select(F.lit("Customer RFM Analysis").alias("report_name"), "customer_id",
                          _customer_name(), "loyalty_tier", "region", "age_group", "frequency",
                          F.col("monetary").alias("monetary_value"),
                          ratio(F.col("monetary"), F.col("frequency"), 2, 0).alias("avg_basket_value"),
                          "last_purchase_date",
                          F.col("recency_days").alias("days_since_last_purchase"),
                          customer_status(F.col("recency_days")).alias("customer_status"))
                  .orderBy(F.desc("monetary_value"), "customer_id").limit(k))


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Fixed-threshold RFM segment; the first matching rule wins."""
    return (F.when((recency <= 30) & (frequency >= 10) & (monetary >= 1000), "Champions")
             .when((recency <= 60) & (frequency >= 5) & (monetary >= 500), "Loyal Customers")
             .when((recency <= 90) & (frequency >= 3), "Potential Loyalists")
             .when((recency <= 30) & (frequency < 3), "New Customers")
             .when((recency >= 91) & (recency <= 180), "At Risk")
             .when(recency > 180, "Churned")
             .otherwise("Others"))


def rfm_segmentation(star: Star, as_of="2026-01-10") -> DataFrame:
    """Every customer with a sale, segmented by recency, frequency and monetary value."""
    per = _customer_purchases(star, as_of)
    cust = star.pick(star.customers, star.customer_ref, "customer_id", "first_name", "last_name",
                                 "loyalty_tier")
    joined = per.join(cust, star.customer_ref)
    return (joined.select("customer_id", _customer_name(), "loyalty_tier", "frequency",
                          "monetary", "recency_days", "last_purchase_date",
                          rfm_segment(F.col("recency_days"), F.col("frequency"),
                                      F.col("monetary")).alias("rfm_segment"))
                  .orderBy(F.desc("monetary"), "customer_id"))


def category_channel_revenue(star: Star) -> DataFrame:
    """Revenue by Category × Channel with each cell's share of its category and channel."""
    cells = _totals(star, "category_channel")
    # The cell table is small (categories × channels); window totals over it are cheap.
    cat_total = F.sum("total_net_revenue").over(Window.partitionBy("category"))
    chan_total = F.sum("total_net_revenue").over(Window.partitionBy("channel"))
    return (cells.select(F.lit("Revenue by Category × Channel").alias("report_name"),
                         "category", "channel", *CORE,
                         pct(F.col("total_net_revenue"), cat_total).alias("category_share_pct"),
                         pct(F.col("total_net_revenue"), chan_total).alias("channel_share_pct"))
                 .orderBy("category", position_in(F.col("channel"), CHANNELS)))


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Weekend vs Weekday per day type and stored day name."""
    per = _totals(star, "day_type")
    return (per.select(F.lit("Weekend vs Weekday").alias("report_name"), "day_type", "day_name",
                       *CORE, basket_value(), avg_discount())
               .orderBy("day_type", "day_name"))


def daily_sales_summary(star: Star, p_date="2025-12-24") -> DataFrame:
    """One day's totals, average discount, distinct customers and active stores."""
    cal = F.broadcast(star.calendar.filter(F.col("full_date") == _date(p_date))
                      .select("time_key", "full_date", "day_name", "is_weekend"))
    facts = star.facts.filter(F.col("transaction_date") == _date(p_date)).join(cal, "time_key")
    per = facts.groupBy("full_date", "day_name", "is_weekend").agg(
        *core_aggs(), *_discount_aggs(),
        F.count_distinct(star.customer_ref).alias("unique_customers"),
        F.count_distinct(star.store_ref).alias("active_stores"))
    return per.select("full_date", "day_name", "is_weekend", *CORE, avg_discount(),
                      "unique_customers", "active_stores")


def category_performance(star: Star) -> DataFrame:
    """Per category and subcategory, unsold products included.

    Facts are aggregated per group first and then joined to per-group product
    counts, instead of outer-joining every product to every fact.
    """
    prods = star.pick(star.products, star.product_ref, "category", "subcategory")
    sold = _totals(star, "category")
    counts = prods.groupBy("category", "subcategory").agg(
        F.count_distinct(star.product_ref).alias("total_products"))
    cond = (counts["category"].eqNullSafe(sold["category"])
            & counts["subcategory"].eqNullSafe(sold["subcategory"]))
    joined = counts.join(sold, cond, "left").select(
        counts["category"], counts["subcategory"], "total_products",
        F.coalesce(sold["total_transactions"], F.lit(0)).alias("total_transactions"),
        "total_units_sold", "total_net_revenue", "total_gross_profit", "_returned")
    return (joined.select("category", "subcategory", "total_products", *CORE, margin_pct(),
                          return_rate())
                  .orderBy(F.desc_nulls_last("total_net_revenue"), "category", "subcategory"))


def channel_comparison(star: Star, p_start_date="2025-10-01", p_end_date="2025-12-31") -> DataFrame:
    """Store channels compared over a calendar date range."""
    facts = (_facts_in_range(star, p_start_date, p_end_date)
             .join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref))
    per = facts.groupBy("channel").agg(
        F.count_distinct(star.store_ref).alias("total_stores"), *core_aggs(), *_discount_aggs(),
        F.count_distinct(star.customer_ref).alias("unique_customers"))
    return (per.select("channel", "total_stores", *CORE, basket_value(), avg_discount(),
                       "unique_customers")
               .orderBy(F.desc("total_net_revenue")))


# ---- DuckDB SQL stating the reports over the staged tables, for tests ----------------
# DuckDB divides decimals as doubles, so ratios are formed from integer units and
# rounded half up with integer division, like ``martlake.functions.measures.ratio``.

def _sql_ratio(num: str, den: str, num_scale: int = 2, den_scale: int = 2, times: int = 1) -> str:
    p = f"(CAST(({num}) * {10**num_scale} AS HUGEINT) * {times * 100 * 10**den_scale})"
    q = f"(CAST(({den}) * {10**den_scale} AS HUGEINT) * {10**num_scale})"
    return (f"CAST(CAST(CASE WHEN {q} = 0 THEN NULL ELSE sign({p}) * sign({q}) * "
            f"((2 * abs({p}) + abs({q})) // (2 * abs({q}))) END AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(14,2))")


_CORE_SQL = """count(DISTINCT f.transaction_id) AS total_transactions,
  CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue,
  CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_gross_profit"""
_MARGIN_SQL = _sql_ratio("sum(f.gross_profit)", "sum(f.net_revenue)", times=100)
_BASKET_SQL = _sql_ratio("sum(f.net_revenue)", "count(DISTINCT f.transaction_id)", 2, 0)
_DISCOUNT_SQL = _sql_ratio("sum(f.discount_pct)", "count(*)", 2, 0)
_RETURN_SQL = _sql_ratio("sum(f.return_quantity)", "sum(f.quantity)", 0, 0, times=100)

_STORE_REVENUE_SQL = f"""
SELECT s.store_id, s.store_name, s.store_type, s.channel, s.region, {_CORE_SQL},
  {_MARGIN_SQL} AS profit_margin_pct, {_BASKET_SQL} AS avg_basket_value
FROM clean_sales f JOIN stores s USING (store_id) {{where}}
GROUP BY ALL ORDER BY total_net_revenue DESC, store_id"""

REVENUE_BY_STORE_SQL = STAR_SQL + f"""
SELECT 'Revenue by Store' AS report_name, * FROM ({_STORE_REVENUE_SQL.format(where="")})
ORDER BY total_net_revenue DESC, store_id"""

STORE_REVENUE_SUMMARY_SQL = STAR_SQL + _STORE_REVENUE_SQL.format(
    where="JOIN clean_calendar c USING (time_key) "
          "WHERE c.full_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'")

TOP_PRODUCTS_SQL = STAR_SQL + f"""
SELECT 'Top 10 Products' AS report_name, p.product_id, p.product_name, p.category, p.brand,
  count(DISTINCT f.transaction_id) AS transaction_count,
  CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue,
  CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_gross_profit,
  {_MARGIN_SQL} AS profit_margin_pct, {_RETURN_SQL} AS return_rate_pct
FROM clean_sales f JOIN products p USING (product_id)
GROUP BY ALL ORDER BY total_net_revenue DESC, product_id LIMIT 10"""

PROMOTION_IMPACT_SQL = STAR_SQL + f"""
SELECT 'Promotion Impact' AS report_name,
  CASE WHEN f.discount_pct > 0 THEN 'Promoted' ELSE 'Non-Promoted' END AS promotion_status,
  {_CORE_SQL}, {_DISCOUNT_SQL} AS avg_discount_pct, {_BASKET_SQL} AS avg_basket_value,
  {_MARGIN_SQL} AS profit_margin_pct
FROM clean_sales f GROUP BY ALL ORDER BY total_net_revenue DESC"""

WEEKEND_VS_WEEKDAY_SQL = STAR_SQL + f"""
SELECT 'Weekend vs Weekday' AS report_name,
  CASE WHEN c.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, c.day_name, {_CORE_SQL},
  {_BASKET_SQL} AS avg_basket_value, {_DISCOUNT_SQL} AS avg_discount_pct
FROM clean_sales f JOIN clean_calendar c USING (time_key)
GROUP BY ALL ORDER BY day_type, day_name"""

MONTHLY_SALES_TRENDS_SQL = STAR_SQL + f""",
monthly AS (
  SELECT c.year, first(c.month_name) AS month_name, c.month_num, {_CORE_SQL},
    {_DISCOUNT_SQL} AS avg_discount_pct
  FROM clean_sales f JOIN clean_calendar c USING (time_key) GROUP BY c.year, c.month_num)
SELECT 'Monthly Sales Trends' AS report_name, year, month_name, month_num, total_transactions,
  total_units_sold, total_net_revenue, total_gross_profit, avg_discount_pct,
  {_sql_ratio("total_net_revenue - prev", "prev", times=100)} AS mom_growth_pct
FROM (SELECT *, lag(total_net_revenue) OVER (ORDER BY year, month_num) AS prev FROM monthly)
ORDER BY year DESC, month_num DESC"""

CATEGORY_CHANNEL_REVENUE_SQL = STAR_SQL + f""",
cells AS (
  SELECT p.category, s.channel, {_CORE_SQL}
  FROM clean_sales f JOIN products p USING (product_id) JOIN stores s USING (store_id)
  GROUP BY ALL)
SELECT 'Revenue by Category × Channel' AS report_name, category, channel, total_transactions,
  total_units_sold, total_net_revenue, total_gross_profit,
  {_sql_ratio("total_net_revenue", "sum(total_net_revenue) OVER (PARTITION BY category)", times=100)}
    AS category_share_pct,
  {_sql_ratio("total_net_revenue", "sum(total_net_revenue) OVER (PARTITION BY channel)", times=100)}
    AS channel_share_pct
FROM cells
ORDER BY category, CASE channel WHEN 'POS' THEN 1 WHEN 'ERP' THEN 2 ELSE 3 END"""

_PURCHASES_SQL = """
purchases AS (
  SELECT customer_id, count(DISTINCT transaction_id) AS frequency,
    CAST(sum(net_revenue) AS DECIMAL(22,2)) AS monetary, max(transaction_date) AS last_purchase_date,
    CAST(DATE '2026-01-10' - max(transaction_date) AS INTEGER) AS recency_days
  FROM clean_sales GROUP BY customer_id)"""

CUSTOMER_RFM_SQL = STAR_SQL + "," + _PURCHASES_SQL + f"""
SELECT 'Customer RFM Analysis' AS report_name, p.customer_id,
  c.first_name || ' ' || c.last_name AS customer_name, c.loyalty_tier, c.region, c.age_group,
  p.frequency, p.monetary AS monetary_value,
  {_sql_ratio("p.monetary", "p.frequency", 2, 0)} AS avg_basket_value, p.last_purchase_date,
  p.recency_days AS days_since_last_purchase,
  CASE WHEN p.recency_days <= 30 THEN 'Active' WHEN p.recency_days <= 90 THEN 'At Risk'
       WHEN p.recency_days <= 180 THEN 'Lapsing' ELSE 'Churned' END AS customer_status
FROM purchases p JOIN customers c USING (customer_id)
ORDER BY monetary_value DESC, customer_id LIMIT 20"""

RFM_SEGMENTATION_SQL = STAR_SQL + "," + _PURCHASES_SQL + """
SELECT p.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.loyalty_tier,
  p.frequency, p.monetary, p.recency_days, p.last_purchase_date,
  CASE WHEN recency_days <= 30 AND frequency >= 10 AND monetary >= 1000 THEN 'Champions'
       WHEN recency_days <= 60 AND frequency >= 5 AND monetary >= 500 THEN 'Loyal Customers'
       WHEN recency_days <= 90 AND frequency >= 3 THEN 'Potential Loyalists'
       WHEN recency_days <= 30 AND frequency < 3 THEN 'New Customers'
       WHEN recency_days BETWEEN 91 AND 180 THEN 'At Risk'
       WHEN recency_days > 180 THEN 'Churned' ELSE 'Others' END AS rfm_segment
FROM purchases p JOIN customers c USING (customer_id)
ORDER BY monetary DESC, customer_id"""

DAILY_SALES_SUMMARY_SQL = STAR_SQL + f"""
SELECT c.full_date, c.day_name, c.is_weekend, {_CORE_SQL}, {_DISCOUNT_SQL} AS avg_discount_pct,
  count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.store_id) AS active_stores
FROM clean_sales f JOIN clean_calendar c USING (time_key)
WHERE c.full_date = DATE '2025-12-24' GROUP BY ALL"""

CHANNEL_COMPARISON_SQL = STAR_SQL + f"""
SELECT s.channel, count(DISTINCT f.store_id) AS total_stores, {_CORE_SQL},
  {_BASKET_SQL} AS avg_basket_value, {_DISCOUNT_SQL} AS avg_discount_pct,
  count(DISTINCT f.customer_id) AS unique_customers
FROM clean_sales f JOIN stores s USING (store_id) JOIN clean_calendar c USING (time_key)
WHERE c.full_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
GROUP BY ALL ORDER BY total_net_revenue DESC"""

CATEGORY_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT p.category, p.subcategory, count(DISTINCT p.product_id) AS total_products,
  {_CORE_SQL}, {_MARGIN_SQL} AS profit_margin_pct, {_RETURN_SQL} AS return_rate_pct
FROM products p LEFT JOIN clean_sales f USING (product_id)
GROUP BY ALL ORDER BY total_net_revenue DESC NULLS LAST, category, subcategory"""

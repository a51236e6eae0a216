"""Analyses beyond the standard reports: discounts, baskets, returns, cohorts, daily series.

Every plan aggregates the facts first (partial aggregation before the shuffle)
and only then windows, joins or fills the much smaller result. Daily series
are completed with generated dates per group (``sequence`` + ``explode``), not
with cross joins.
"""

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.domains import CHANNELS
from martlake.functions.measures import pct, ratio
from martlake.plans.reports import (CORE, _return_aggs, _sql_ratio, core_aggs, margin_pct,
                                    return_rate, rfm_segment)
from martlake.plans.star import STAR_SQL, Star


def _d(value) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def _month() -> Column:
    return F.trunc("transaction_date", "month").alias("month")


def _with(star: Star, *dims: str) -> DataFrame:
    """Facts joined to the named dimension attributes."""
    facts = star.facts
    for attr in dims:
        if attr == "category":
            facts = facts.join(star.pick(star.products, star.product_ref, "category"), star.product_ref)
        elif attr == "channel":
            facts = facts.join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref)
        elif attr == "store_region":
            facts = facts.join(star.pick(star.stores, star.store_ref, F.col("region").alias("store_region")),
                               star.store_ref)
        elif attr == "customer_region":
            facts = facts.join(star.pick(star.customers, star.customer_ref, F.col("region").alias("customer_region")), star.customer_ref)
    return facts


def discount_band_profitability(star: Star) -> DataFrame:
    per = star.facts.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("lines"), *core_aggs(),
        F.sum("discount_amount").alias("total_discount_amount"), *_return_aggs())
    return (per.select("discount_pct", "lines", "total_transactions", "total_units_sold",
                       "total_discount_amount", "total_net_revenue", "total_gross_profit",
                       margin_pct(), return_rate())
               .orderBy("discount_pct"))


def basket_size_distribution(star: Star) -> DataFrame:
    baskets = star.facts.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("int").alias("basket_lines"),
        F.sum("net_revenue").alias("basket_value"),
        F.min(star.store_ref).alias(star.store_ref))
    with_channel = baskets.join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref)
    per = with_channel.groupBy("channel", "basket_lines").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("basket_value").cast("decimal(22,2)").alias("total_net_revenue"))
    return per.withColumn("avg_basket_value",
                          ratio(F.col("total_net_revenue"), F.col("transactions"), 2, 0))


def return_trends(star: Star) -> DataFrame:
    per = _with(star, "category").groupBy("category", _month()).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("return_quantity").cast("bigint").alias("units_returned"),
        F.count_if(F.col("return_quantity") > 0).alias("lines_with_returns"))
    return per.withColumn("return_rate_pct",
                          pct(F.col("units_returned"), F.col("units_sold"), 0, 0))


def year_over_year_category(star: Star, year: int = 2025, prior: int = 2024) -> DataFrame:
    cal = F.broadcast(star.calendar.filter(F.col("year").isin(year, prior))
                      .select("time_key", "year", "month_num"))
    facts = _with(star, "category").join(cal, "time_key")
    zero = F.lit(0).cast("decimal(22,2)")
    per = facts.groupBy("category", "month_num").agg(
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("net_revenue"))), zero)
         .cast("decimal(22,2)").alias(f"revenue_{year}"),
        F.coalesce(F.sum(F.when(F.col("year") == prior, F.col("net_revenue"))), zero)
         .cast("decimal(22,2)").alias(f"revenue_{prior}"))
    return per.withColumn("yoy_growth_pct",
                          pct(F.col(f"revenue_{year}") - F.col(f"revenue_{prior}"),
                              F.col(f"revenue_{prior}")))


def store_rank_in_region(star: Star) -> DataFrame:
    per = star.facts.groupBy(star.store_ref, _month()).agg(
        F.sum("net_revenue").alias("total_net_revenue"))
    joined = per.join(star.pick(star.stores, star.store_ref, "store_id", "region"), star.store_ref)
    # One row per store and month: these windows run over the aggregate, not the facts.
    w = Window.partitionBy("region", "month")
    return joined.select(
        "store_id", "month", "region", "total_net_revenue",
        F.rank().over(w.orderBy(F.desc("total_net_revenue"))).cast("int").alias("region_rank"),
        pct(F.col("total_net_revenue"), F.sum("total_net_revenue").over(w))
         .alias("region_share_pct"))


def cross_region_shopping(star: Star) -> DataFrame:
    per = _with(star, "customer_region", "store_region").groupBy(
        "customer_region", "store_region").agg(
        F.count_distinct(star.customer_ref).alias("customers"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("net_revenue").alias("total_net_revenue"))
    total = F.sum("total_net_revenue").over(Window.partitionBy("customer_region"))
    return per.withColumn("share_of_customer_region_pct", pct(F.col("total_net_revenue"), total))


def customer_lifetime_summary(star: Star, as_of="2026-01-10") -> DataFrame:
    facts = _with(star, "category")
    per = facts.groupBy(star.customer_ref).agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("transaction_id").alias("frequency"),
        F.sum("net_revenue").alias("monetary"),
        F.count_distinct(star.product_ref).alias("distinct_products"))
    by_cat = facts.groupBy(star.customer_ref, "category").agg(F.sum("net_revenue").alias("_rev"))
    top = by_cat.groupBy(star.customer_ref).agg(
        F.min_by("category", F.struct(-F.col("_rev"), F.col("category"))).alias("top_category"))
    recency = F.datediff(_d(as_of), F.col("last_purchase_date"))
    joined = (star.pick(star.customers, star.customer_ref, "customer_id", "loyalty_tier")
              .join(per, star.customer_ref, "left").join(top, star.customer_ref, "left"))
    return joined.select(
        "customer_id", "loyalty_tier", "first_purchase_date", "last_purchase_date",
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "monetary",
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"), "top_category",
        F.when(F.col("frequency").isNotNull(),
               rfm_segment(recency, F.col("frequency"), F.col("monetary"))).alias("rfm_segment"))


def _customer_months(star: Star) -> DataFrame:
    """One row per (customer, month) with revenue, and the customer's first month."""
    per = star.facts.groupBy(star.customer_ref, _month()).agg(F.sum("net_revenue").alias("revenue"))
    return per.withColumn("first_month",
                          F.min("month").over(Window.partitionBy(star.customer_ref)))


def new_vs_returning_revenue(star: Star) -> DataFrame:
    cm = _customer_months(star)
    is_new = F.col("month") == F.col("first_month")
    per = cm.groupBy("month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast("decimal(22,2)")
         .alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast("decimal(22,2)")
         .alias("returning_revenue"))
    return per.withColumn("new_revenue_share_pct",
                          pct(F.col("new_revenue"), F.col("new_revenue") + F.col("returning_revenue")))


def customer_monthly_cohorts(star: Star) -> DataFrame:
    cm = _customer_months(star).withColumn(
        "months_since", F.months_between("month", "first_month").cast("int"))
    per = cm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (per.withColumn("cohort_size", size)
               .withColumn("retention_pct",
                           pct(F.col("active_customers"), F.col("cohort_size"), 0, 0)))


def _daily_by_channel(star: Star) -> DataFrame:
    return _with(star, "channel").groupBy(F.col("transaction_date").alias("full_date"), "channel").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("net_revenue").alias("revenue"))


def _channel_grid(star: Star, start, end) -> DataFrame:
    """Every calendar date in [start, end] once per channel (dates × 3 channels)."""
    days = star.calendar.filter(F.col("full_date").between(_d(start), _d(end))).select("full_date")
    return days.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in CHANNELS])))


def daily_revenue_filled(star: Star, start="2025-10-01", end="2025-12-31") -> DataFrame:
    daily = _daily_by_channel(star).filter(F.col("full_date").between(_d(start), _d(end)))
    grid = _channel_grid(star, start, end)
    joined = grid.join(daily, ["full_date", "channel"], "left")
    return joined.select("full_date", "channel",
                         F.coalesce("transactions", F.lit(0)).alias("transactions"),
                         F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")
                          .alias("total_net_revenue"))


def _day_number(col: str) -> Column:
    return F.datediff(F.col(col), F.lit(dt.date(1970, 1, 1)))


def moving_avg_daily_revenue(star: Star, start="2024-01-01", end="2025-12-31",
                             days: int = 7) -> DataFrame:
    daily = _daily_by_channel(star).select("full_date", "channel", "revenue")
    grid = _channel_grid(star, start, end).withColumn("_grid", F.lit(True))
    # Sales days outside the grid (before its start) still feed the trailing window.
    early = daily.filter(F.col("full_date") < _d(start)).select("full_date", "channel")
    rows = (grid.unionByName(early.withColumn("_grid", F.lit(False)))
                .join(daily, ["full_date", "channel"], "left")
                .withColumn("daily_revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")))
    w = (Window.partitionBy("channel").orderBy(_day_number("full_date"))
         .rangeBetween(-(days - 1), 0))
    ma = ratio(F.sum("daily_revenue").over(w), F.lit(days), 2, 0, out_type="decimal(22,2)")
    return (rows.withColumn("ma7_revenue", ma).filter("_grid")
                .select("full_date", "channel", "daily_revenue", "ma7_revenue"))


def daily_revenue_anomalies(star: Star, start="2024-01-29", end="2025-12-31",
                            lookback: int = 28, sigmas: int = 3) -> DataFrame:
    """Store-days more than ``sigmas`` population deviations from the trailing mean.

    The test uses exact decimal sums: with S1 = Σr and S2 = Σr² over the
    ``lookback`` days, the day is flagged when (n·r − S1)² > sigmas²·(n·S2 − S1²)
    and the variance is positive, so a flat series never flags from rounding.
    """
    daily = star.facts.groupBy(star.store_ref, F.col("transaction_date").alias("full_date")).agg(
        F.sum("net_revenue").alias("revenue"))
    first = dt.date.fromisoformat(start) - dt.timedelta(days=lookback)
    grid = (daily.select(star.store_ref).distinct()
            .withColumn("full_date", F.explode(F.sequence(F.lit(first), _d(end)))))
    series = (grid.join(daily, [star.store_ref, "full_date"], "left")
              .withColumn("r", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")))
    w = Window.partitionBy(star.store_ref).orderBy("full_date").rowsBetween(-lookback, -1)
    n = F.lit(lookback)
    s1 = F.sum("r").over(w)
    s2 = F.sum(F.col("r") * F.col("r")).over(w)
    stats = series.select(star.store_ref, "full_date", "r", s1.alias("s1"), s2.alias("s2"),
                          F.count(F.lit(1)).over(w).alias("_n"))
    spread = F.col("_n") * F.col("s2") - F.col("s1") * F.col("s1")
    dev = F.col("_n") * F.col("r") - F.col("s1")
    flagged = stats.filter((F.col("full_date") >= _d(start)) & (F.col("_n") == n)
                           & (spread > 0) & (dev * dev > F.lit(sigmas * sigmas) * spread))
    mean = F.col("s1").cast("double") / lookback
    std = F.sqrt(spread.cast("double")) / lookback
    out = flagged.join(star.pick(star.stores, star.store_ref, "store_id"), star.store_ref)
    return out.select("store_id", "full_date", F.col("r").alias("revenue"),
                      mean.alias("trailing_mean"), std.alias("trailing_std"),
                      ((F.col("r").cast("double") - mean) / std).alias("z_score"))


def basket_margin_by_tier(star: Star) -> DataFrame:
    """Baskets, revenue, margin and basket value per customer loyalty tier and store channel."""
    facts = (star.facts
             .join(star.pick(star.customers, star.customer_ref, "loyalty_tier"), star.customer_ref)
             .join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref))
    per = facts.groupBy("loyalty_tier", "channel").agg(*core_aggs())
    return (per.select("loyalty_tier", "channel", *CORE, margin_pct(),
                       ratio(F.col("total_net_revenue"), F.col("total_transactions"), 2, 0)
                       .alias("avg_basket_value"))
               .orderBy("loyalty_tier", "channel"))


def supplier_performance(star: Star) -> DataFrame:
    """Products sold, revenue, margin and return rate per supplier."""
    prods = star.pick(star.products, star.product_ref, "supplier_id", "supplier_name")
    per = (star.facts.join(prods, star.product_ref)
           .groupBy("supplier_id")
           .agg(F.min("supplier_name").alias("supplier_name"),
                F.count_distinct(star.product_ref).alias("products_sold"),
                *core_aggs(), *_return_aggs()))
    return (per.select("supplier_id", "supplier_name", "products_sold", *CORE, margin_pct(),
                       return_rate())
               .orderBy(F.desc("total_net_revenue"), "supplier_id"))


LATENESS_BANDS = ["before sale date", "same day", "1 day", "2-7 days", "8-30 days", "over 30 days",
                  "no valid date"]


def late_arrivals(txn_lines: DataFrame) -> DataFrame:
    """Lateness of sale lines (capture date minus sale date) per source system and band."""
    lines = txn_lines.dropDuplicates(["arrival_seq"])
    days = F.datediff(F.col("extracted_at").cast("date"),
                      F.try_to_date(F.col("transaction_date"), "yyyy-MM-dd"))
    band = (F.when(days.isNull(), "no valid date").when(days < 0, "before sale date")
             .when(days == 0, "same day").when(days == 1, "1 day").when(days <= 7, "2-7 days")
             .when(days <= 30, "8-30 days").otherwise("over 30 days"))
    per = lines.groupBy("source_system", band.alias("band")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("source_system"))
    return per.withColumn("share_pct", pct(F.col("lines"), total, 0, 0))


def channel_switchers(star: Star, first: tuple[str, str] = ("2024-01-01", "2024-12-31"),
                      second: tuple[str, str] = ("2025-01-01", "2025-12-31")) -> DataFrame:
    """Customers who bought mostly in stores in the first period and mostly online in the second.

    ``moved_revenue`` is the smaller of the fall in store revenue and the rise in online
    revenue. Both ends of a period count; an equal split is no majority.
    """
    stores = star.pick(star.stores, star.store_ref, (F.col("channel") == "E-commerce").alias("online"))
    customers = star.pick(star.customers, star.customer_ref, "customer_id")
    day = F.col("transaction_date")
    periods = {"first": day.between(*first), "second": day.between(*second)}
    sides = {"store": ~F.col("online"), "online": F.col("online")}
    sums = [F.coalesce(F.sum(F.when(inside & side, F.col("net_revenue"))), F.lit(0)).cast("decimal(22,2)")
            .alias(f"{period}_{name}_revenue") for period, inside in periods.items() for name, side in sides.items()]
    per = (star.facts.where(periods["first"] | periods["second"]).join(stores, star.store_ref)
           .groupBy(star.customer_ref).agg(*sums))
    moved = F.least(F.col("first_store_revenue") - F.col("second_store_revenue"),
                    F.col("second_online_revenue") - F.col("first_online_revenue"))
    switched = per.withColumn("moved_revenue", moved.cast("decimal(23,2)")).where(
        "first_store_revenue > first_online_revenue AND second_online_revenue > second_store_revenue "
        "AND moved_revenue > 0")
    return switched.join(customers, star.customer_ref).select(
        "customer_id", *(f"{p}_{s}_revenue" for p in periods for s in sides), "moved_revenue")


CUBE_DIMENSIONS = ["month", "channel", "region", "category"]
# A cell of the cube is one number: 17 bits for the month and 15 for each other dimension's value.
CELL_BITS = {"month": (45, 17), "channel": (30, 15), "region": (15, 15), "category": (0, 15)}


def _with_number(members: DataFrame, attr: str) -> DataFrame:
    """Members with ``<attr>_no``, which numbers the few different values of ``attr``, null included."""
    values = members.select(F.col(attr).alias("_value")).distinct().withColumn(
        f"{attr}_no", F.row_number().over(Window.orderBy("_value")).cast("smallint"))
    return members.join(values, F.col(attr).eqNullSafe(F.col("_value"))).drop("_value")


def _groupings() -> Column:
    """For each combination of dimensions the bits of a cell that it keeps, and the names of those it sums over."""
    found = []
    for k in range(2 ** len(CUBE_DIMENSIONS)):
        kept = [d for n, d in enumerate(CUBE_DIMENSIONS) if k >> n & 1]
        bits = sum((2 ** CELL_BITS[d][1] - 1) << CELL_BITS[d][0] for d in kept)
        found.append(F.struct(F.lit(bits).cast("long").alias("bits"), F.lit(",".join(d for d in CUBE_DIMENSIONS if d not in kept)).alias("summed_over")))
    return F.explode(F.array(*found)).alias("g")


def _different(lines: DataFrame, key: str, name: str) -> DataFrame:
    """How many different values of ``key`` each cell of each grouping has.

    A value's cells are gathered once. Each grouping then counts the value once for every
    different cell that is left of them, which adds up before the shuffle.
    """
    cells = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("cell").alias("cells"))
    left = F.array_distinct(F.transform("cells", lambda c: c.bitwiseAND(F.col("g.bits"))))
    return cells.select("cells", _groupings()).select("g.summed_over", F.explode(left).alias("cell")).groupBy(
        "summed_over", "cell").agg(F.count(F.lit(1)).alias(name))


def sales_cube(star: Star, keep: Callable[[str, DataFrame], DataFrame] = lambda _, rows: rows) -> DataFrame:
    """Sales totals and distinct counts for every combination of month, channel, region and category.

    ``summed_over`` names the dimensions that a subtotal row sums over, to tell them from
    nulls in the data. Sums of subtotals come from the sums of the smallest cells. ``keep``
    writes a named table and reads it back, so that sums and counts don't clean the sales again.
    """
    stores = _with_number(_with_number(star.pick(star.stores, star.store_ref, "channel", "region"), "channel"), "region")
    products = _with_number(star.pick(star.products, star.product_ref, "category"), "category")
    day = F.col("transaction_date")
    numbers = {"month": F.coalesce(F.year(day) * 12 + F.month(day), F.lit(0)), **{d: F.col(f"{d}_no") for d in CUBE_DIMENSIONS[1:]}}
    cell = reduce(Column.bitwiseOR, (F.shiftleft(numbers[d].cast("long"), at) for d, (at, _) in CELL_BITS.items()))
    measures = ["quantity", "net_revenue", "gross_profit"]
    lines = keep("cube_lines", star.facts.join(stores, star.store_ref).join(products, star.product_ref).select(
        cell.alias("cell"), F.trunc(day, "month").alias("month"), *CUBE_DIMENSIONS[1:], "transaction_id",
        F.col(star.customer_ref).alias("buyer"), *measures))
    sums = lines.groupBy("cell", *CUBE_DIMENSIONS).agg(*(F.sum(c).alias(c) for c in measures)).select("*", _groupings())
    kept = {d: F.when(~F.array_contains(F.split("g.summed_over", ","), d), F.col(d)) for d in CUBE_DIMENSIONS}
    sums = sums.withColumns(kept).groupBy("g.summed_over", F.col("cell").bitwiseAND(F.col("g.bits")).alias("cell"), *CUBE_DIMENSIONS).agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"), F.sum("net_revenue").cast("decimal(22,2)").alias("total_net_revenue"),
        F.sum("gross_profit").cast("decimal(22,2)").alias("total_gross_profit"))
    for key, name in (("transaction_id", "total_transactions"), ("buyer", "unique_customers")):
        sums = sums.join(_different(lines, key, name), ["summed_over", "cell"], "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return sums.select(*CUBE_DIMENSIONS, "summed_over", "total_transactions", "unique_customers", "total_units_sold",
                       "total_net_revenue", "total_gross_profit")


# ---- DuckDB SQL stating some analyses over the staged tables, for tests --------------

LATE_ARRIVALS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (arrival_seq) * FROM txn_lines),
banded AS (
  SELECT source_system,
    CASE WHEN d IS NULL THEN 'no valid date' WHEN d < 0 THEN 'before sale date'
         WHEN d = 0 THEN 'same day' WHEN d = 1 THEN '1 day' WHEN d <= 7 THEN '2-7 days'
         WHEN d <= 30 THEN '8-30 days' ELSE 'over 30 days' END AS band
  FROM (SELECT source_system,
          CAST(extracted_at AS DATE) - TRY_CAST(transaction_date AS DATE) AS d FROM lines)),
per AS (SELECT source_system, band, count(*) AS lines FROM banded GROUP BY ALL)
SELECT source_system, band, lines,
  {_sql_ratio("lines", "sum(lines) OVER (PARTITION BY source_system)", 0, 0, times=100)} AS share_pct
FROM per"""

DISCOUNT_BAND_PROFITABILITY_SQL = STAR_SQL + f"""
SELECT f.discount_pct, count(*) AS lines, count(DISTINCT f.transaction_id) AS total_transactions,
  CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(f.discount_amount) AS DECIMAL(20,2)) AS total_discount_amount,
  CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue,
  CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_gross_profit,
  {_sql_ratio("sum(f.gross_profit)", "sum(f.net_revenue)", times=100)} AS profit_margin_pct,
  {_sql_ratio("sum(f.return_quantity)", "sum(f.quantity)", 0, 0, times=100)} AS return_rate_pct
FROM clean_sales f GROUP BY f.discount_pct ORDER BY f.discount_pct"""

RETURN_TRENDS_SQL = STAR_SQL + f"""
SELECT p.category, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month,
  CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.return_quantity) AS BIGINT) AS units_returned,
  count(*) FILTER (WHERE f.return_quantity > 0) AS lines_with_returns,
  {_sql_ratio("sum(f.return_quantity)", "sum(f.quantity)", 0, 0, times=100)} AS return_rate_pct
FROM clean_sales f JOIN products p USING (product_id) GROUP BY ALL"""

BASKET_SIZE_DISTRIBUTION_SQL = STAR_SQL + f""",
baskets AS (SELECT transaction_id, CAST(count(*) AS INTEGER) AS basket_lines,
                   sum(net_revenue) AS v, min(store_id) AS store_id
            FROM clean_sales GROUP BY transaction_id)
SELECT s.channel, b.basket_lines, count(*) AS transactions,
  CAST(sum(b.v) AS DECIMAL(22,2)) AS total_net_revenue,
  {_sql_ratio("sum(b.v)", "count(*)", 2, 0)} AS avg_basket_value
FROM baskets b JOIN stores s USING (store_id) GROUP BY ALL"""

CROSS_REGION_SHOPPING_SQL = STAR_SQL + f""",
cells AS (
  SELECT c.region AS customer_region, s.region AS store_region,
    count(DISTINCT f.customer_id) AS customers, count(DISTINCT f.transaction_id) AS total_transactions,
    CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue
  FROM clean_sales f JOIN customers c USING (customer_id) JOIN stores s USING (store_id) GROUP BY ALL)
SELECT *, {_sql_ratio("total_net_revenue", "sum(total_net_revenue) OVER (PARTITION BY customer_region)",
                      times=100)} AS share_of_customer_region_pct FROM cells"""

STORE_RANK_IN_REGION_SQL = STAR_SQL + f""",
monthly AS (
  SELECT f.store_id, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, s.region,
    CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue
  FROM clean_sales f JOIN stores s USING (store_id) GROUP BY ALL)
SELECT store_id, month, region, total_net_revenue,
  CAST(rank() OVER (PARTITION BY region, month ORDER BY total_net_revenue DESC) AS INTEGER) AS region_rank,
  {_sql_ratio("total_net_revenue", "sum(total_net_revenue) OVER (PARTITION BY region, month)", times=100)}
    AS region_share_pct
FROM monthly"""

YEAR_OVER_YEAR_CATEGORY_SQL = STAR_SQL + f""",
cells AS (
  SELECT p.category, c.month_num,
    CAST(coalesce(sum(f.net_revenue) FILTER (WHERE c.year = 2025), 0) AS DECIMAL(22,2)) AS revenue_2025,
    CAST(coalesce(sum(f.net_revenue) FILTER (WHERE c.year = 2024), 0) AS DECIMAL(22,2)) AS revenue_2024
  FROM clean_sales f JOIN products p USING (product_id) JOIN clean_calendar c USING (time_key)
  WHERE c.year IN (2024, 2025) GROUP BY ALL)
SELECT *, {_sql_ratio("revenue_2025 - revenue_2024", "revenue_2024", times=100)} AS yoy_growth_pct
FROM cells"""

DAILY_REVENUE_FILLED_SQL = STAR_SQL + """
SELECT c.full_date, ch.channel, count(DISTINCT f.transaction_id) AS transactions,
  CAST(coalesce(sum(f.net_revenue), 0) AS DECIMAL(22,2)) AS total_net_revenue
FROM clean_calendar c
CROSS JOIN (VALUES ('POS'), ('ERP'), ('E-commerce')) ch(channel)
LEFT JOIN (SELECT f.*, s.channel FROM clean_sales f JOIN stores s USING (store_id)) f
  ON f.transaction_date = c.full_date AND f.channel = ch.channel
WHERE c.full_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
GROUP BY ALL"""

BASKET_MARGIN_BY_TIER_SQL = STAR_SQL + f"""
SELECT c.loyalty_tier, s.channel, count(DISTINCT f.transaction_id) AS total_transactions,
  CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue,
  CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_gross_profit,
  {_sql_ratio("sum(f.gross_profit)", "sum(f.net_revenue)", times=100)} AS profit_margin_pct,
  {_sql_ratio("sum(f.net_revenue)", "count(DISTINCT f.transaction_id)", 2, 0)} AS avg_basket_value
FROM clean_sales f JOIN customers c USING (customer_id) JOIN stores s USING (store_id)
GROUP BY ALL ORDER BY loyalty_tier, channel"""

SUPPLIER_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT p.supplier_id, min(p.supplier_name) AS supplier_name,
  count(DISTINCT f.product_id) AS products_sold, count(DISTINCT f.transaction_id) AS total_transactions,
  CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS total_net_revenue,
  CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_gross_profit,
  {_sql_ratio("sum(f.gross_profit)", "sum(f.net_revenue)", times=100)} AS profit_margin_pct,
  {_sql_ratio("sum(f.return_quantity)", "sum(f.quantity)", 0, 0, times=100)} AS return_rate_pct
FROM clean_sales f JOIN products p USING (product_id)
GROUP BY p.supplier_id ORDER BY total_net_revenue DESC, supplier_id"""

_CUSTOMER_MONTHS_SQL = """,
cm AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
              sum(net_revenue) AS revenue FROM clean_sales GROUP BY ALL),
cmf AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM cm)"""

NEW_VS_RETURNING_REVENUE_SQL = STAR_SQL + _CUSTOMER_MONTHS_SQL + f"""
SELECT month, count(*) FILTER (WHERE month = first_month) AS new_customers,
  count(*) FILTER (WHERE month <> first_month) AS returning_customers,
  CAST(coalesce(sum(revenue) FILTER (WHERE month = first_month), 0) AS DECIMAL(22,2)) AS new_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE month <> first_month), 0) AS DECIMAL(22,2)) AS returning_revenue,
  {_sql_ratio("coalesce(sum(revenue) FILTER (WHERE month = first_month), 0)", "sum(revenue)", times=100)}
    AS new_revenue_share_pct
FROM cmf GROUP BY month"""

CUSTOMER_MONTHLY_COHORTS_SQL = STAR_SQL + _CUSTOMER_MONTHS_SQL + f""",
per AS (SELECT first_month AS cohort_month,
               CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since,
               count(*) AS active_customers FROM cmf GROUP BY ALL)
SELECT cohort_month, months_since, active_customers,
  max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
  {_sql_ratio("active_customers",
              "max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month)",
              0, 0, times=100)} AS retention_pct
FROM per"""

CUSTOMER_LIFETIME_SUMMARY_SQL = STAR_SQL + """,
per AS (SELECT customer_id, min(transaction_date) AS first_purchase_date,
               max(transaction_date) AS last_purchase_date,
               count(DISTINCT transaction_id) AS frequency,
               CAST(sum(net_revenue) AS DECIMAL(22,2)) AS monetary,
               count(DISTINCT product_id) AS distinct_products
        FROM clean_sales GROUP BY customer_id),
cat AS (SELECT f.customer_id, p.category, sum(f.net_revenue) AS rev
        FROM clean_sales f JOIN products p USING (product_id) GROUP BY ALL),
top AS (SELECT customer_id, category AS top_category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rev DESC, category) AS rn
          FROM cat) WHERE rn = 1)
SELECT c.customer_id, c.loyalty_tier, per.first_purchase_date, per.last_purchase_date,
  coalesce(per.frequency, 0) AS frequency, per.monetary,
  coalesce(per.distinct_products, 0) AS distinct_products, top.top_category,
  CASE WHEN per.frequency IS NULL THEN NULL
       WHEN r <= 30 AND per.frequency >= 10 AND per.monetary >= 1000 THEN 'Champions'
       WHEN r <= 60 AND per.frequency >= 5 AND per.monetary >= 500 THEN 'Loyal Customers'
       WHEN r <= 90 AND per.frequency >= 3 THEN 'Potential Loyalists'
       WHEN r <= 30 AND per.frequency < 3 THEN 'New Customers'
       WHEN r BETWEEN 91 AND 180 THEN 'At Risk'
       WHEN r > 180 THEN 'Churned' ELSE 'Others' END AS rfm_segment
FROM customers c
LEFT JOIN (SELECT *, CAST(DATE '2026-01-10' - last_purchase_date AS INTEGER) AS r FROM per) per
  USING (customer_id)
LEFT JOIN top USING (customer_id)"""

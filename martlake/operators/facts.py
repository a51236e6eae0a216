"""Sale lines: time keys, measures, key resolution, cleaning and replay-safe appends.

One enrichment plan serves cleaning, rejection reasons and loading: the first
arrival per (transaction_id, product_id) is joined once to the calendar and to
the three dimensions, which gives the calendar key, the surrogate keys, the
product margin and every rule flag together.

Joins to dimensions carry no broadcast hint: customers and products grow with
the data. Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-plans at
run time; beyond that they are shuffle joins, with skew splitting for hot keys
such as the large online store. The calendar holds one row per day, a proven
bound, so it is always broadcast.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import try_iso_date
from martlake.functions.domains import CHANNELS, in_domain
from martlake.functions.measures import sale_measures
from martlake.operators.dedup import keep_first
from martlake.operators.lookups import look_up

SALE_KEY = ["transaction_id", "product_id"]
# What a later master extract can mend: the line waits for an id to become known.
UNKNOWN_REASONS = ["unknown_customer", "unknown_product", "unknown_store"]

CLEAN_SALES_COLUMNS = ["transaction_id", "product_id", "arrival_seq", "transaction_date", "time_key",
                       "customer_id", "store_id", "quantity", "unit_price", "discount_pct",
                       "discount_amount", "net_revenue", "gross_profit", "return_quantity",
                       "source_system"]
KEY_COLUMNS = ["customer_key", "product_key", "store_key"]

# Reasons a staged line is not kept, in the order the rules are applied.
REJECT_REASONS = ["duplicate_key", "no_time_key", "unknown_customer", "unknown_product",
                  "unknown_store", "bad_quantity", "bad_price", "bad_discount", "bad_return",
                  "bad_source_system", "negative_revenue", "negative_profit"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per arrival_seq; rows with equal arrival_seq are copies of one delivery."""
    return lines.dropDuplicates(["arrival_seq"])


def assign_time_key(lines: DataFrame, calendar: DataFrame, fallback_key: int | None = None,
                    date_col: str = "transaction_date") -> DataFrame:
    """Parse ``date_col`` and add the calendar's ``time_key`` (NULL, or ``fallback_key``, if absent)."""
    cal = F.broadcast(calendar.select(F.col("full_date").alias("_cal_date"), "time_key"))
    parsed = lines.drop("time_key").withColumn(date_col, _as_date(F.col(date_col)))
    joined = parsed.join(cal, parsed[date_col] == F.col("_cal_date"), "left").drop("_cal_date")
    if fallback_key is not None:
        joined = joined.withColumn("time_key", F.coalesce("time_key", F.lit(fallback_key).cast("long")))
    return joined


def _as_date(col: F.Column) -> F.Column:
    return try_iso_date(col.cast("string"))


def derive_sale_measures(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the source's measures with derived ones, using the product's margin.

    An unknown product gives a NULL gross profit only.
    """
    margins = products.select("product_id", F.col("margin_pct").alias("_margin"))
    joined = lines.drop("discount_amount", "net_revenue", "gross_profit").join(
        margins, "product_id", "left")
    measures = sale_measures(F.col("unit_price"), F.col("quantity"), F.col("discount_pct"),
                             F.col("_margin"))
    return joined.withColumns(measures).drop("_margin")


# Staged sale-line columns that cleaning and loading read.
LINE_COLUMNS = ["arrival_seq", "transaction_id", "transaction_date", "customer_id", "product_id",
                "store_id", "quantity", "unit_price", "discount_pct", "discount_amount",
                "net_revenue", "return_quantity", "source_system"]


def enrich_lines(lines: DataFrame, calendar: DataFrame, customers: DataFrame,
                 products: DataFrame, stores: DataFrame, order: list | None = None,
                 fallback_key: int | None = None, all_columns: bool = False,
                 first_only: bool = False) -> DataFrame:
    """Staged lines with arrival rank, time key, surrogate keys, derived measures and rule flags.

    ``order`` is the arrival order within a (transaction_id, product_id); by
    default ``arrival_seq``. Only the columns cleaning reads are carried, so
    the scan is pruned, unless ``all_columns`` keeps every staged column (for
    quarantine tables). ``first_only`` leaves out later arrivals, which are never
    kept; most of them then go before the lines are shuffled.
    """
    order = order or ["arrival_seq"]
    if not all_columns:
        keep = [c for c in dict.fromkeys([*order, *LINE_COLUMNS]) if c in lines.columns]
        lines = lines.select(*keep)
    ranked = keep_first(lines, SALE_KEY, order) if first_only else rank_arrivals(lines, order)
    return check_lines(ranked, calendar, customers, products, stores, fallback_key)


def check_lines(ranked: DataFrame, calendar: DataFrame, customers: DataFrame,
                products: DataFrame, stores: DataFrame,
                fallback_key: int | None = None) -> DataFrame:
    """Time key, surrogate keys, derived measures and the first broken rule of each line.

    Lines without an ``_arrival_rank`` column (a stream that is already
    deduplicated) count as first arrivals. This step has no window, so it
    also runs inside streaming queries.
    """
    if "_arrival_rank" not in ranked.columns:
        ranked = ranked.withColumn("_arrival_rank", F.lit(1))
    timed = assign_time_key(ranked, calendar, fallback_key)
    cust = _lookup(customers, "customer_id", "customer_key")
    prod = _lookup(products, "product_id", "product_key", F.col("margin_pct").alias("_margin"))
    stor = _lookup(stores, "store_id", "store_key")
    # Lines without a customer are spread by transaction, so that they don't meet in one task.
    spread = F.coalesce("customer_id", F.concat(F.lit("\0"), "transaction_id"))
    joined = (timed.withColumn("_customer_ref", spread)
                   .join(cust.withColumnRenamed("customer_id", "_customer_ref"), "_customer_ref", "left")
                   .drop("_customer_ref")
                   .join(prod, "product_id", "left")
                   .join(stor, "store_id", "left"))
    measures = sale_measures(F.col("unit_price"), F.col("quantity"), F.col("discount_pct"),
                             F.col("_margin"))
    with_measures = (joined
                     .withColumnRenamed("net_revenue", "source_net_revenue")
                     .withColumnRenamed("discount_amount", "source_discount_amount")
                     .drop("gross_profit").withColumns(measures))
    q, rq = F.col("quantity"), F.col("return_quantity")
    flags = {
        "duplicate_key": F.col("_arrival_rank") > 1,
        "no_time_key": F.col("time_key").isNull(),
        "unknown_customer": F.col("_customer_id_found").isNull(),
        "unknown_product": F.col("_product_id_found").isNull(),
        "unknown_store": F.col("_store_id_found").isNull(),
        "bad_quantity": ~F.coalesce(q > 0, F.lit(False)),
        "bad_price": ~F.coalesce(F.col("unit_price") > 0, F.lit(False)),
        "bad_discount": ~F.coalesce(F.col("discount_pct") >= 0, F.lit(False)),
        "bad_return": ~F.coalesce((rq >= 0) & (rq <= q), F.lit(False)),
        "bad_source_system": ~in_domain(F.col("source_system"), CHANNELS),
        "negative_revenue": ~F.coalesce(F.col("net_revenue") >= 0, F.lit(False)),
        "negative_profit": ~F.coalesce(F.col("gross_profit") >= 0, F.lit(False)),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(REJECT_REASONS):
        reason = F.when(flags[name], F.lit(name)).otherwise(reason)
    return (with_measures.withColumn("reject_reason", reason)
            .drop("_margin", "_customer_id_found", "_product_id_found", "_store_id_found"))


def _lookup(dim: DataFrame, id_col: str, key_col: str, *extra) -> DataFrame:
    """A dimension's id (and surrogate key, when it has one) with a found flag for joins."""
    cols = [id_col] + ([key_col] if key_col in dim.columns else []) + list(extra)
    return dim.select(*cols).withColumn(f"_{id_col}_found", F.lit(True))


def rank_arrivals(lines: DataFrame, order: list[str]) -> DataFrame:
    """Drop repeated deliveries, then rank the rest by arrival within each sale key.

    Rows equal in every column are copies of one delivery. Lines are brought
    together and sorted once for both steps: a copy follows its equals then, so
    its place is not the first that they share. All lines of a transaction meet in
    one task, since their shared values pack well in the shuffles and files that follow.
    """
    others = [c for c in lines.columns if c not in (*SALE_KEY, *order)]
    w = Window.partitionBy(*SALE_KEY).orderBy(*order, *others)
    places = {"_place": F.row_number().over(w), "_shared": F.rank().over(w), "_arrival_rank": F.dense_rank().over(w)}
    placed = lines.repartition("transaction_id").withColumns(places)
    return placed.filter(F.col("_place") == F.col("_shared")).drop("_place", "_shared")


def kept_lines(enriched: DataFrame, *more: str) -> DataFrame:
    """Lines that pass every rule, with the clean sales columns, any surrogate keys resolved and ``more`` columns."""
    keys = [k for k in KEY_COLUMNS if k in enriched.columns]
    return (enriched.filter(F.col("reject_reason").isNull())
                    .select(*CLEAN_SALES_COLUMNS, *keys, *more))


def rejected_lines(enriched: DataFrame) -> DataFrame:
    """Every staged row that cleaning removes, with the first rule it breaks."""
    return enriched.filter(F.col("reject_reason").isNotNull()).withColumnRenamed(
        "reject_reason", "reason")


def waiting_lines(checked: DataFrame) -> DataFrame:
    """The refused lines that only wait for a customer, product or store, as they were staged."""
    restored = {"net_revenue": "source_net_revenue", "discount_amount": "source_discount_amount"}
    return checked.filter(F.col("reject_reason").isin(UNKNOWN_REASONS)).select(
        *[F.col(restored.get(c, c)).alias(c) for c in LINE_COLUMNS],
        *[c for c in ("reason",) if c in checked.columns])


def surrogate_keys(lines: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
                   hot: DataFrame) -> DataFrame:
    """Lines with their three surrogate keys, null where an id is unknown or missing.

    The input is one row per (transaction_id, product_id). ``hot`` names the ids that hold
    many lines (see ``lookups.hot_ids``), whose lines are spread over tasks.
    """
    for members, id_col, key in ((customers, "customer_id", "customer_key"), (products, "product_id", "product_key"),
                                 (stores, "store_id", "store_key")):
        lines = look_up(lines, members.select(id_col, key), id_col, hot, SALE_KEY)
    return lines


def resolve_surrogate_keys(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines whose three ids all resolve; and unresolved counts per dimension.

    ``keyed`` is the result of ``surrogate_keys``. Counts are one row with
    ``unresolved_customers``, ``unresolved_products``, ``unresolved_stores`` and ``dropped_lines``.
    """
    missing = {c: F.col(c).isNull() for c in KEY_COLUMNS}
    dropped = missing["customer_key"] | missing["product_key"] | missing["store_key"]
    counts = keyed.agg(
        F.count_if(missing["customer_key"]).alias("unresolved_customers"),
        F.count_if(missing["product_key"]).alias("unresolved_products"),
        F.count_if(missing["store_key"]).alias("unresolved_stores"),
        F.count_if(dropped).alias("dropped_lines"))
    return keyed.filter(~dropped), counts


def id_ranges(lines: DataFrame) -> list[tuple[dt.date, str, str]]:
    """The lowest and the highest transaction_id for each month of sale: one small row per month."""
    month = F.trunc("transaction_date", "month").alias("month")
    return [tuple(r) for r in lines.groupBy(month).agg(F.min("transaction_id"), F.max("transaction_id")).collect()]


def new_facts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch lines whose (transaction_id, product_key) is not stored; a stored row always wins.

    Only the two key columns of ``stored`` are read, which holds at least the facts that
    share a transaction with the batch, whatever their date: a replayed line may carry another
    one. Stored keys outside the batch are dropped first, which needs no shuffle of them where
    Spark finds the batch small.
    """
    keys = ["transaction_id", "product_key"]
    present = stored.select(*keys).join(batch.select(*keys).distinct(), keys, "left_semi")
    return batch.join(present, keys, "left_anti")


def _star_sql() -> str:
    from martlake.plans.star import STAR_SQL
    return STAR_SQL


def assign_time_key_sql() -> str:
    """DuckDB SQL stating the time key of every distinct staged line, for tests."""
    return _star_sql() + """
SELECT l.arrival_seq, TRY_CAST(l.transaction_date AS DATE) AS transaction_date, c.time_key
FROM (SELECT DISTINCT ON (arrival_seq) * FROM txn_lines) l
LEFT JOIN clean_calendar c ON c.full_date = TRY_CAST(l.transaction_date AS DATE)"""


def derive_sale_measures_sql() -> str:
    """DuckDB SQL stating the derived measures of every distinct staged line, for tests."""
    return _star_sql() + """
SELECT arrival_seq, CAST(d AS DECIMAL(10,2)) AS discount_amount,
  CAST(n AS DECIMAL(12,2)) AS net_revenue, CAST(round(n * margin_pct * 0.01, 2) AS DECIMAL(12,2)) AS gross_profit
FROM (SELECT l.arrival_seq, p.margin_pct, round(l.unit_price * l.quantity * l.discount_pct * 0.01, 2) AS d,
             l.unit_price * l.quantity - round(l.unit_price * l.quantity * l.discount_pct * 0.01, 2) AS n
      FROM (SELECT DISTINCT ON (arrival_seq) * FROM txn_lines) l
      LEFT JOIN products p USING (product_id))"""

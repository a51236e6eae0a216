"""Daily revenue per store from sale lines as they arrive, tolerating late lines.

Lines arrive in the order in which they were captured. A day closes two days after it ends:
once a line captured later than that has come, or when the clock says so (``close_days``). A
day's rows are written once, when it closes; lines captured later than that are only counted.

Time is measured by capture alone, so a line with a wrong sale date can't close other days.
What the stream has to remember is kept in tables, not in a state store: every sale key's
first arrival, by which later arrivals are recognised however long they take, and the closed
days. A micro-batch publishes its lines under its own number, so one that runs again after a
stop changes nothing.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.operators.dedup import keep_first
from martlake.operators.facts import SALE_KEY, check_lines
from martlake.warehouse.store import Warehouse

LINE_SCHEMA = ("arrival_seq bigint, transaction_id string, transaction_date string, time_key bigint, "
               "customer_id string, product_id string, store_id string, quantity int, "
               "unit_price decimal(10,2), discount_pct decimal(5,2), discount_amount decimal(10,2), "
               "net_revenue decimal(12,2), return_quantity int, source_system string, "
               "extracted_at timestamp_ntz")
LINES, DAYS = "revenue/lines", "revenue/days"
OPEN_DAYS = 3
FIRST_DAY = dt.date(1970, 1, 1)


def read_line_stream(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)


def _on_time() -> F.Column:
    """Whether a line was captured before its day closed."""
    return F.col("extracted_at") < F.date_add("transaction_date", OPEN_DAYS).cast("timestamp_ntz")


def _published(wh: Warehouse, table: str) -> DataFrame | None:
    return wh.published_rows(table) if wh.committed_versions(table) else None


def book_lines(wh: Warehouse, lines: DataFrame, batch_id: int, calendar: DataFrame, customers: DataFrame,
               products: DataFrame, stores: DataFrame) -> dt.datetime:
    """Publish the first arrivals among some lines, checked; returns when the last line was captured."""
    first = keep_first(lines, SALE_KEY, ["arrival_seq"])
    low, high, captured = lines.agg(F.min("transaction_id"), F.max("transaction_id"), F.max("extracted_at")).first()
    if any(version < batch_id for version in wh.committed_versions(LINES)):
        earlier = wh.published_rows(LINES, before=batch_id).filter(F.col("transaction_id").between(low, high))
        first = first.join(earlier.select(*SALE_KEY), SALE_KEY, "left_anti")
    checked = check_lines(first, calendar, customers, products, stores)
    rows = checked.select(*SALE_KEY, "transaction_date", "store_id", "net_revenue", "extracted_at", F.col("reject_reason").isNull().alias("kept"))
    # Sorted, so that later batches read only the keys near their own.
    wh.publish_rows(LINES, rows.sortWithinPartitions("transaction_id"), batch_id)
    return captured


def close_days(wh: Warehouse, now: dt.datetime) -> None:
    """Write the rows of every day that has closed by ``now`` and wasn't written yet.

    The number of a version is that of its last day, counted from 1970-01-01.
    """
    last = (now.date() - FIRST_DAY).days - OPEN_DAYS
    closed = max(wh.committed_versions(DAYS), default=None)
    lines = _published(wh, LINES)
    if lines is None or closed is not None and last <= closed:
        return
    day = F.datediff("transaction_date", F.lit(FIRST_DAY))
    due = lines.filter(F.col("kept") & _on_time() & (day <= last))
    if closed is not None:
        due = due.filter(F.col("transaction_date") > F.lit(FIRST_DAY + dt.timedelta(days=closed)))
    wh.publish_rows(DAYS, due.groupBy("transaction_date", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").cast("decimal(22,2)").alias("total_net_revenue")), last)


def start_daily_revenue_stream(wh: Warehouse, lines: DataFrame, calendar: DataFrame, customers: DataFrame, products: DataFrame,
                               stores: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Book arriving lines and close days as time passes; the dimensions are fixed lookups."""

    def take(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            close_days(wh, book_lines(wh, batch, batch_id, calendar, customers, products, stores))

    writer = lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def daily_revenue(wh: Warehouse) -> DataFrame:
    """One row per closed (sale day, store) with counted lines, their revenue and the lines that came too late."""
    days, lines = _published(wh, DAYS), _published(wh, LINES)
    if days is None:
        return wh.spark.createDataFrame([], "transaction_date date, store_id string, lines bigint, total_net_revenue decimal(22,2), late_lines bigint")
    late = lines.filter(F.col("kept") & ~_on_time()).groupBy("transaction_date", "store_id").agg(F.count(F.lit(1)).alias("late_lines"))
    return days.join(late, ["transaction_date", "store_id"], "full").select(
        "transaction_date", "store_id", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("total_net_revenue", F.lit(0)).cast("decimal(22,2)").alias("total_net_revenue"), F.coalesce("late_lines", F.lit(0)).alias("late_lines"))

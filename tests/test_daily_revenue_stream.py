"""Daily revenue of arriving lines: late, re-sent and wrongly dated lines, and restarts. All lines are made up."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from martlake.streaming import revenue
from martlake.warehouse.store import Warehouse

DAY = dt.date(2024, 3, 1)


def _line(seq, txn, day, captured, quantity=1, store="S1", product="P1"):
    """A line sold ``day`` days and captured ``captured`` days after the first day."""
    sold, at = DAY + dt.timedelta(days=day), dt.datetime.combine(DAY, dt.time()) + dt.timedelta(days=captured)
    return (seq, txn, sold.isoformat(), 1, "C1", product, store, quantity, D("10.00"), D("0.00"), None, None, 0, "POS", at)


PARTS = [
    # T1 comes twice in one file, out of order, and T3 is dated weeks ahead of its capture.
    [_line(2, "T1", 0, 0.6, quantity=9), _line(1, "T1", 0, 0.5), _line(3, "T2", 0, 0.7, quantity=2, store="S2"), _line(4, "T3", 40, 0.8)],
    # The first day is still open for T4; T2 comes again with another date.
    [_line(5, "T4", 0, 2.9, quantity=3), _line(6, "T2", 1, 2.95), _line(7, "T5", 2, 2.99)],
    # Day 0 is closed now: T6 is late, as is T7, the only line of its store that day; an unknown product doesn't count.
    [_line(8, "T6", 0, 3.0), _line(9, "T7", 0, 3.1, store="S3"), _line(10, "T8", 3, 3.2, product="P9"), _line(11, "T8", 3, 3.3)],
    [_line(12, "T9", 5, 5.5, quantity=4), _line(12, "T9", 5, 5.5, quantity=4)],
]


def test_days_close_once_and_late_lines_are_counted(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    lookups = (spark.sql("select explode(sequence(date'2024-01-01', date'2024-12-31')) as full_date, 1L as time_key"),
               spark.sql("select 'C1' as customer_id"), spark.sql("select 'P1' as product_id, cast(30 as decimal(5,2)) as margin_pct"),
               spark.sql("select explode(array('S1', 'S2', 'S3')) as store_id"))
    closed = []
    for k, rows in enumerate(PARTS):
        spark.createDataFrame(rows, revenue.LINE_SCHEMA).repartition(3).write.parquet(str(tmp_path / "landing" / f"part={k}"))
        stream = revenue.read_line_stream(spark, str(tmp_path / "landing"))
        revenue.start_daily_revenue_stream(wh, stream, *lookups, str(tmp_path / "checkpoint")).awaitTermination()
        days = revenue.daily_revenue(wh).filter("lines > 0")
        closed.append(sorted((r.transaction_date - DAY).days for r in days.collect()))
    assert closed == [[], [], [0, 0], [0, 0, 2]]
    # A batch that runs again, and a clock that stands still, change nothing.
    revenue.book_lines(wh, spark.createDataFrame(PARTS[1], revenue.LINE_SCHEMA), 1, *lookups)
    revenue.close_days(wh, dt.datetime(2024, 3, 6))
    revenue.close_days(wh, dt.datetime(2024, 12, 1))
    found = sorted(((r.transaction_date - DAY).days, r.store_id, r.lines, int(r.total_net_revenue), r.late_lines) for r in revenue.daily_revenue(wh).collect())
    assert found == [(0, "S1", 2, 40, 1), (0, "S2", 1, 20, 0), (0, "S3", 0, 0, 1), (2, "S1", 1, 10, 0), (3, "S1", 1, 10, 0),
                     (5, "S1", 1, 40, 0), (40, "S1", 1, 10, 0)]
    emitted = wh.published_rows(revenue.DAYS).groupBy("transaction_date", "store_id").count()
    assert emitted.filter(F.col("count") > 1).count() == 0

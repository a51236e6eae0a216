"""The date dimension built from a date range.

One row per day, both ends included, generated with ``spark.range`` so the
rows are produced in parallel. Labels are full English names, the week is the
ISO week number paired with the calendar year (2021-01-01 is week 53 of
2021), weekends are Saturday and Sunday and no day is a holiday.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import try_iso_date

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2025-12-31"


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def build_calendar(spark: SparkSession, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    start, end = _as_date(start_date), _as_date(end_date)
    days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        (F.col("id") + 1).cast("long").alias("time_key"),
        d.alias("full_date"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_num"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.weekofyear(d).alias("week_of_year"),
    )


def staged_date_range(calendar_feed: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest valid yyyy-MM-dd ``full_date`` of a staged calendar."""
    parsed = try_iso_date(F.col("full_date"))
    row = calendar_feed.agg(F.min(parsed).alias("lo"), F.max(parsed).alias("hi")).first()
    return row["lo"], row["hi"]


def build_calendar_from_staged(spark: SparkSession, calendar_feed: DataFrame) -> DataFrame:
    lo, hi = staged_date_range(calendar_feed)
    if lo is None:
        return build_calendar(spark, DEFAULT_START, dt.date.fromisoformat(DEFAULT_START)
                              - dt.timedelta(days=1))
    return build_calendar(spark, lo, hi)

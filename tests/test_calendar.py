"""The date dimension over a staged calendar's range."""

import datetime as dt

from martlake import jobs
from martlake.sources.calendar import build_calendar_from_staged


def test_calendar_covers_the_staged_range(spark, small):
    rows = jobs.build_calendar_staged(spark, small).orderBy("full_date").collect()
    assert [r.full_date for r in rows] == [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(2557)]
    for r in rows:
        d = r.full_date
        assert (r.time_key, r.day_name, r.month_name, r.month_num, r.quarter, r.year, r.is_weekend, r.is_holiday, r.week_of_year) == (
            (d - rows[0].full_date).days + 1, d.strftime("%A"), d.strftime("%B"), d.month, (d.month + 2) // 3, d.year, d.weekday() > 4, False, d.isocalendar()[1])


def test_calendar_of_no_valid_dates_is_empty(spark):
    feed = spark.createDataFrame([("2024/01/01",), (None,)], "full_date string")
    assert build_calendar_from_staged(spark, feed).count() == 0

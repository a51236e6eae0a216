import datetime as dt

from pyspark.sql import functions as F

from martlake.functions.dates import try_iso_date


def test_plain_dates_are_cast_and_others_read_by_the_pattern(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-1-5", " 2024-01-05", "2024-01-05\n", "2024-01-05T00:00", "", None]
    read = spark.createDataFrame([(t,) for t in texts], "text string").select(try_iso_date(F.col("text")).alias("date"))
    assert [r.date for r in read.collect()] == [dt.date(2024, 2, 29)] + [None] * 8
    assert "RLIKE" in read._jdf.queryExecution().analyzed().toString()

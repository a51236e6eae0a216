"""Merging the many small fact files that frequent loads leave.

A month whose rows lie in more files than they need is written anew, into a folder that
readers use from its commit on; until then, and if the run stops, they use the old files. No
file is removed: the side table ``replaced_files`` names those that a clean-up of the storage
may take away once no reader uses them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.warehouse.store import Warehouse

# About 200 MB of facts.
ROWS_PER_FILE = 4_000_000


def month_files(facts: DataFrame) -> DataFrame:
    """Rows, net revenue and data files of each month of sale."""
    return facts.withColumn("file", F.input_file_name()).groupBy(F.col("sale_month").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("net_revenue").cast("decimal(22,2)").alias("total_net_revenue"),
        F.count_distinct("file").alias("files"))


def compact_facts(wh: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite every month of more files than its rows need; no row changes, its sale_key included.

    Returns one row per month with ``month``, ``fact_rows``, ``total_net_revenue`` and the
    numbers of files before and after.
    """
    facts = wh.facts()
    if facts is None:
        return wh.spark.createDataFrame([], "month date, fact_rows bigint, total_net_revenue decimal(22,2), files_before bigint, files_after bigint")
    before = wh.keep("month_files", month_files(facts))
    needed = F.ceil(F.col("fact_rows") / rows_per_file)
    # One small row per month.
    months = {r.month: r.needed for r in before.filter(F.col("files") > needed).select("month", needed.alias("needed")).collect()}
    if months:
        rows = facts.filter(F.col("sale_month").isin(list(months)))
        wh.write_side_table("replaced_files", rows.select(F.input_file_name().alias("file")).distinct(), 0)
        files = F.create_map(*(F.lit(x) for pair in months.items() for x in pair))[F.col("sale_month")]
        dealt = rows.repartition("sale_month", F.pmod(F.xxhash64("transaction_id"), files))
        wh.replace_months(dealt.sortWithinPartitions("sale_month", "transaction_id"), list(months))
    after = month_files(wh.facts()).withColumnRenamed("files", "files_after")
    return after.join(before.select("month", F.col("files").alias("files_before")), "month").select(
        "month", "fact_rows", "total_net_revenue", "files_before", "files_after")

"""Taking back faulty loads, as if their files had never been delivered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.facts import kept_lines
from martlake.warehouse.store import Warehouse

KEYS = ["transaction_id", "product_key"]


def undo_loads(wh: Warehouse, runs: list[int]) -> int:
    """Take back the facts of some load runs; returns how many facts later loads restore.

    A load skips lines that are stored already. So a line that a faulty load brought and a
    later one delivered again comes back with the values of the first load that still counts.
    Other facts keep every value and dimensions don't change. Runs that loaded nothing, are
    unknown or were taken back before change nothing. The files of a run can be loaded again.

    No stored file is rewritten: one commit hides the runs and publishes the restored facts.
    """
    counted = set(wh.fact_runs())
    gone = sorted(counted & set(runs))
    if not gone:
        return 0
    facts = wh.facts()
    removed = facts.filter(F.col("load_run").isin(gone)).select(*KEYS)
    later = wh.commits().filter((F.col("table_name") == "facts") & (F.col("version") > gone[0]) & F.col("path").isNotNull()
                                & F.col("version").isin(list(counted - set(gone)))).select("path").distinct()
    paths = [r.path for r in later.collect()]
    if not paths:
        return wh.take_back(gone, facts.limit(0))
    return wh.take_back(gone, _first_deliveries(wh, paths, removed))


def _first_deliveries(wh: Warehouse, paths: list[str], removed: DataFrame) -> DataFrame:
    """The first delivery of each removed fact among the checked lines of later loads, with its ``load_run``."""
    run = F.regexp_extract(F.col("_metadata.file_path"), "/run_id(?:=|%3D)([0-9]+)-", 1).cast("bigint")
    checked = wh.spark.read.parquet(*paths)
    delivered = kept_lines(checked.withColumn("load_run", run), "load_run")
    again = delivered.join(removed, KEYS, "left_semi")
    order = F.row_number().over(Window.partitionBy(*KEYS).orderBy("load_run"))
    return again.withColumn("delivery", order).filter("delivery = 1").drop("delivery")

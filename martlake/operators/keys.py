"""Surrogate keys: dense, stable integer keys assigned without a single-task window.

Keys are the global rank of (order value, hash bucket, business id) plus a base.
Rows are spread over a fixed number of hash buckets; each bucket is ranked in
its own task, and a small table of per-(order, bucket) counts turns the local
ranks into global ones. The result does not depend on partitioning, keys are
exactly base+1..base+n, and rows with a lower order value (an earlier extract)
always get lower keys. Adding rows with a higher order value never changes an
existing key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Part of the order of keys: a stored dimension keeps its number of buckets.
DEFAULT_BUCKETS = 4096


def assign_surrogate_keys(ids: DataFrame, id_col: str, key_col: str, order_col: str,
                          base: int = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key_col`` = base + global rank of each distinct ``id_col``.

    ``ids`` holds one row per id; ``order_col`` is the coarse order (for
    example the first extract that kept the id).
    """
    bucketed = ids.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(buckets)))
    local = bucketed.withColumn(
        "_local_rank",
        F.row_number().over(Window.partitionBy(order_col, "_bucket").orderBy(id_col)))
    # One row per (order value, bucket): at most (distinct orders × buckets) rows. Counted
    # from the ranked rows, which are already partitioned by (order value, bucket).
    counts = local.groupBy(order_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(order_col, "_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    keyed = local.join(F.broadcast(offsets.select(order_col, "_bucket", "_offset")),
                       [order_col, "_bucket"])
    return (keyed.withColumn(key_col, (F.lit(base) + F.col("_offset") + F.col("_local_rank"))
                             .cast("long"))
                 .drop("_bucket", "_local_rank", "_offset"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key in a dimension, 0 when it is empty (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)

"""Keep-first deduplication.

Spark frames have no row order, so "first" is always defined by explicit
arrival columns. The window plan shuffles once on the key and Spark adds a
per-partition group limit before the exchange.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rank(keys: list[str], order: list) -> F.Column:
    """Position of a row among rows with the same key, in arrival order from 1."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the earliest by ``order``."""
    return (df.withColumn("_arrival_rank", first_rank(keys, order))
              .filter(F.col("_arrival_rank") == 1)
              .drop("_arrival_rank"))

"""Lookups of sale lines' ids in the dimensions, spread evenly however few ids hold most lines.

A join sends all lines of an id to one task. Ids that hold more than a thousandth of the lines
are therefore counted first and their lines cut into parts, each of which meets a copy of the
member; lines without an id, which match nothing, are spread by their own key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many ids of a column can each hold more than this share of the lines.
HOT_IDS = 1000


def hot_ids(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Ids that hold many of the lines: ``column``, ``id`` and the number of ``parts`` to cut them into.

    All columns are counted in one pass, combined before the shuffle. There are at most
    ``HOT_IDS`` rows for each column, however large the table.
    """
    part = max(1, lines.count() // HOT_IDS)
    ids = lines.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("id")) for c in columns))).alias("x"))
    counts = ids.select("x.*").where("id is not null").groupBy("column", "id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") > part).select("column", "id", F.ceil(F.col("lines") / part).cast("int").alias("parts"))


def look_up(lines: DataFrame, members: DataFrame, id_col: str, hot: DataFrame, line_key: list[str]) -> DataFrame:
    """``lines`` with the columns of the member that ``id_col`` names, null where there is none.

    ``members`` has one row for each id, and ``hot`` is the result of ``hot_ids``. Lines of a
    hot id go to a part by ``line_key``, which tells lines apart.
    """
    own = F.broadcast(hot.where(F.col("column") == id_col).select(F.col("id").alias("_hot_id"), F.col("parts").alias("_parts")))
    dealt = (lines.join(own, F.col(id_col) == F.col("_hot_id"), "left")
             .withColumn("_part", F.pmod(F.xxhash64(*line_key), F.coalesce("_parts", F.lit(1))).cast("int"))
             .withColumn("_ref", F.coalesce(F.col(id_col), F.concat(F.lit("\0"), *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in line_key))))
             .drop("_hot_id", "_parts"))
    copied = (members.join(own, F.col(id_col) == F.col("_hot_id"), "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
              .withColumnRenamed(id_col, "_ref").drop("_hot_id", "_parts"))
    return dealt.join(copied, ["_ref", "_part"], "left").drop("_ref", "_part")

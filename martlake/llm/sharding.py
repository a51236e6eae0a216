"""Balanced label propagation: copies of a text move to one shard while shard sizes stay equal."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from martlake.llm.storage import save

BUCKETS = 256
# Rounds end after one that joins less than this share of what is still apart.
LEAST_GAIN = 0.01


def _at(values: list[int], index: str) -> Column:
    """The value for a shard, from a list with one entry per shard; the first one where there is no shard."""
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)), F.coalesce(index, F.lit(0)) + 1)


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """How many rows each shard has; one number per shard comes to the driver."""
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _apart(linked: DataFrame) -> int:
    """In how many shards more than one each text stands, summed over all texts."""
    held = linked.groupBy("text_key", "shard").count().groupBy("text_key").agg((F.count("*") - 1).alias("more"))
    return held.agg(F.sum("more")).first()[0] or 0


def _running(values: list[int]) -> list[int]:
    """The sum of the values before each one."""
    return [sum(values[:k]) for k in range(len(values))]


def _fills_shards(most: int) -> Column:
    """Whether a text has so many copies that they would take a good part of a shard."""
    return F.col("copies") * 50 > most


def _accepted(flows: dict[tuple[int, int], int], loads: list[int], most: int) -> list[float]:
    """The share of those who ask that each shard takes: as many as fit, counting the rows that leave it."""
    shares = [0.0] * len(loads)
    asked = [sum(n for (_, to), n in flows.items() if to == s) for s in range(len(loads))]
    for _ in range(100):
        leaving = [0.0] * len(loads)
        for (s, to), n in flows.items():
            leaving[s] += n * shares[to]
        shares = [min(1.0, max(0.0, most - loads[s] + leaving[s]) / max(1, asked[s])) for s in range(len(loads))]
    return shares


def _move_towards_copies(linked: DataFrame, single_loads: list[int], most: int, shards: int, turn: int) -> DataFrame:
    """One round: rows go to the shard that holds most copies of their text, as far as that one has room."""
    loads = [a + b for a, b in zip(single_loads, _loads(linked, shards))]
    counts = linked.groupBy("text_key", "shard").agg(F.count("*").alias("here")).withColumn(
        "pull", F.struct("here", (_at(loads, "shard") < most).alias("room"), F.xxhash64("text_key", "shard").alias("draw"), "shard"))
    best = counts.where("pull.room").groupBy("text_key").agg(F.max("pull").alias("best"))
    wishes = counts.join(best, "text_key").where("best > pull").select("text_key", "shard", F.col("best.shard").alias("wanted"))
    moving = linked.join(wishes, ["text_key", "shard"], "left")
    # At most one row for two shards comes to the driver.
    flows = {(r["shard"], r["wanted"]): r["count"] for r in moving.where("wanted is not null").groupBy("shard", "wanted").count().collect()}
    share = [int(1_000_000 * x) for x in _accepted(flows, loads, most)]
    # A share is drawn by hash: whole texts, but single rows of a text that could fill a shard alone.
    draw = F.when(_fills_shards(most), F.xxhash64("row_key", F.lit(turn))).otherwise(F.xxhash64("text_key", F.lit(turn)))
    taken = F.col("wanted").isNotNull() & (F.pmod(draw, F.lit(1_000_000)) < _at(share, "wanted"))
    return moving.withColumn("shard", F.when(taken, F.col("wanted")).otherwise(F.col("shard"))).drop("wanted")


def _ranked(rows: DataFrame, most: int) -> DataFrame:
    """``rank``, each row's number in its shard from 0, those that could leave it at least cost last.

    Texts with few copies come first, one after the other, then the rows of those that fill
    shards, then single rows. Rows are ranked within hash buckets, and the counts of the
    buckets before are added.
    """
    cost = F.when(F.col("copies") == 1, 2).when(_fills_shards(most), 1).otherwise(0)
    rows = rows.withColumn("order_key", F.when(cost == 0, F.col("text_key")).otherwise(F.col("row_key")))
    bucketed = rows.withColumn("bucket", cost * BUCKETS + F.pmod("order_key", F.lit(BUCKETS)))
    sizes = bucketed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    # At most 3 * BUCKETS rows per shard.
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).drop("n")
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order_key", "row_key", "doc_id")) - 1
    return bucketed.withColumn("inside", inside).join(F.broadcast(before), ["shard", "bucket"]).withColumn(
        "rank", F.col("inside") + F.col("before")).drop("bucket", "inside", "before", "order_key")


def assign_shards(docs: DataFrame, shards: int = 40, slack: float = 0.05) -> DataFrame:
    """Put every document into a shard so that copies of a text share one and row counts differ by at most one.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 16), ``text_crc32``, ``shard``
    and ``slot``, the row's place in its shard, without gaps from 0. A null text has no bytes
    and the checksum of none. Rows that equal each other are placed one by one.

    Documents begin in shards drawn by a hash. In each round, rows with copies elsewhere
    move to the shard where most copies are, as far as it has room within ``slack``. Rounds
    go on until one joins hardly any more copies. Then shards above the even size pass rows on to those below it, rows without copies first.
    A text with more copies than a shard has rows fills several shards.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.xxhash64("doc_id", text).alias("row_key"))
    rows = save(rows.withColumn("shard", F.pmod("row_key", F.lit(shards)).cast("int")), "shard-rows")
    repeated = rows.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    marked = save(rows.join(repeated, "text_key", "left").withColumn("copies", F.coalesce("copies", F.lit(1))), "shard-rows")
    singles, linked = marked.where("copies = 1"), marked.where("copies > 1")
    single_loads, total = _loads(singles, shards), marked.count()
    # Hashing alone leaves shards uneven by the root of their size, which needs room as well.
    most = int(total / shards + max(slack * total / shards, 3 * (total / shards) ** 0.5)) + 1
    apart, before, turn = _apart(linked), None, 0
    while apart and (before is None or apart < (1 - LEAST_GAIN) * before):
        linked = save(_move_towards_copies(linked, single_loads, most, shards, turn), "shard-round")
        apart, before, turn = _apart(linked), apart, turn + 1

    placed = save(_ranked(singles.unionByName(linked), most), "shard-ranks")
    loads = _loads(placed, shards)
    even = [total // shards + (s < total % shards) for s in range(shards)]
    over, under = [max(0, a - b) for a, b in zip(loads, even)], [max(0, b - a) for a, b in zip(loads, even)]
    filled = _running([*under, 0])[1:]
    # Surplus rows are numbered through all shards, and so are the free slots.
    surplus = F.col("rank") - _at(even, "shard") + _at(_running(over), "shard")
    taker = F.size(F.filter(F.array(*(F.lit(f).cast("long") for f in filled)), lambda end: end <= F.col("surplus")))
    moved = placed.withColumn("surplus", F.when(F.col("rank") >= _at(even, "shard"), surplus)).withColumn(
        "taker", F.when(F.col("surplus").isNotNull(), taker).cast("int"))
    return moved.select(
        "doc_id", "size", "text_crc32", F.coalesce("taker", "shard").alias("shard"),
        F.when(F.col("taker").isNull(), F.col("rank"))
        .otherwise(_at(loads, "taker") + F.col("surplus") - _at(_running(under), "taker")).cast("long").alias("slot"))

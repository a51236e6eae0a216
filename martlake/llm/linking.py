"""Links between similar items: bounded comparison blocks, spanning forests, connected components.

A group of n similar items has n * (n - 1) / 2 links but needs only n - 1 of them to hold it
together. Tasks compare all pairs of their block, and what leaves a task is a spanning forest.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martlake.llm.storage import save


def comparison_blocks(rows: DataFrame, key: str, item: str, most: int, counted: DataFrame | None = None) -> DataFrame:
    """Deal out the rows of each key so that any two of them meet in a block of bounded size.

    Keys with one row are left out, as nothing there can be linked. A key with more than
    ``most`` rows is cut into parts by a hash of ``item``, and every two parts meet in one
    block (``part_low``, ``part_high``; a row's own part is ``part``). The result is
    partitioned and sorted by block. ``counted`` has the same keys as often as ``rows``, where
    counting those would cost more.
    """
    sizes = (rows if counted is None else counted).groupBy(key).agg(F.count("*").alias("key_rows")).where("key_rows > 1")
    return (
        rows.join(sizes, key)
        .withColumn("parts", F.ceil(F.col("key_rows") / most).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64(item), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("part_low", F.least("part", "other"))
        .withColumn("part_high", F.greatest("part", "other"))
        .drop("key_rows", "parts", "other")
        .repartition(key, "part_low", "part_high")
        .sortWithinPartitions(key, "part_low", "part_high")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with each row's group number, from batches sorted by the keys."""
    rest = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _group_starts(table, keys)
        last = int(starts[-1])
        if last:
            yield _numbered(table.slice(0, last), starts[:-1])
        rest = table.slice(last)
    if rest is not None:
        yield _numbered(rest, np.zeros(1, np.int64))


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, bool)
    changed[0] = True
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def _numbered(table: pa.Table, starts: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    group = np.zeros(table.num_rows, np.int64)
    group[starts] = 1
    return table.combine_chunks(), np.cumsum(group) - 1


def pairs_in_groups(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with an equal group number, by their distance in the sorted rows."""
    first, step = np.arange(len(group)), 1
    while len(first := first[first + step < len(group)]):
        first = first[group[first] == group[first + step]]
        yield first, first + step
        step += 1


def spanning_forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same items 0 to n - 1 as the links a-b do, one for each item but one."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    linked = np.flatnonzero(root != np.arange(n))
    return root[linked], linked


def components(links: DataFrame) -> DataFrame:
    """The connected components of the links a-b, as ``item`` and ``component``, its smallest item.

    Only linked items are returned. Each round ties every item's neighbours to the smallest
    of them, first the larger ones and then the smaller ones, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = save(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("a < b").join(lowest, "a").select(F.col("low").alias("a"), "b").distinct()
        lowest = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(lowest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        links = save(smaller.union(lowest.select(F.col("low").alias("a"), "b")).distinct(), "links")
        seen, before = _fingerprint(links), seen
        if seen == before:
            break
    return links.select(F.col("b").alias("item"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

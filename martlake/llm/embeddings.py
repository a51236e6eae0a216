"""Near-duplicate embeddings: exact cosine links, found by walking two cover trees together."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martlake.llm.linking import comparison_blocks, components, spanning_forest, whole_groups
from martlake.llm.storage import save

BLOCK_ROWS = 4096
TILE = 1024


@dataclass
class Node:
    """A ball: its centre's row, the distance to its farthest row, and the balls of half the radius inside it."""

    centre: int
    reach: float = 0.0
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, radius: float = 2.0) -> Node:
    """Nested balls over the given rows of different unit vectors; the radii halve from level to level.

    Rows that a centre does not reach at half the radius open the next ball of that level.
    """
    root = Node(int(rows[0]))
    todo = [(root, rows, radius)]
    while todo:
        node, rows, radius = todo.pop()
        rest = rows[rows != node.centre]
        if not len(rest):
            continue
        away = np.linalg.norm(points[rest] - points[node.centre], axis=1)
        node.reach = float(away.max())
        radius = min(radius, node.reach)
        centre = node.centre
        while True:
            near = away <= radius / 2
            child = Node(centre)
            node.children.append(child)
            if near.any():
                todo.append((child, np.append(rest[near], centre), radius / 2))
            rest = rest[~near]
            if not len(rest):
                break
            centre, rest = int(rest[0]), rest[1:]
            away = np.linalg.norm(points[rest] - points[centre], axis=1)
    return root


def linked_pairs(points: np.ndarray, one: Node, other: Node, distance: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows under the two nodes at most ``distance`` apart; with one node twice, each pair once.

    A pair of balls is dropped when their centres are farther apart than the distance and both
    reaches together; otherwise the balls inside them are paired.
    """
    todo = [(one, other)]
    while todo:
        a, b = todo.pop()
        lefts, rights = a.children or [a], b.children or [b]
        if a is b and not a.children:
            continue
        right_centres, right_reach = np.array([x.centre for x in rights]), np.array([x.reach for x in rights])
        for k in range(0, len(lefts), TILE):
            tile = lefts[k:k + TILE]
            left_centres, left_reach = np.array([x.centre for x in tile]), np.array([x.reach for x in tile])
            apart = np.sqrt(np.maximum(0, 2 - 2 * points[left_centres] @ points[right_centres].T))
            i, j = np.nonzero(apart <= distance + left_reach[:, None] + right_reach)
            if a is b:
                i, j = i[k + i <= j], j[k + i <= j]
            rows = (left_reach[i] == 0) & (right_reach[j] == 0)
            different = rows & (left_centres[i] != right_centres[j])
            yield left_centres[i[different]], right_centres[j[different]]
            todo += [(tile[x], rights[y]) for x, y in zip(i[~rows], j[~rows])]


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Embeddings of one label with a cosine of at least ``cosine``, as connected components.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row per vector with ``vec_id``,
    ``n_links`` (other vectors linked to it directly), ``component_id`` (the smallest vec_id
    reachable by links, its own included) and ``kept`` (whether it is that smallest one).
    Null and zero vectors, vectors that hold null or non-finite numbers, and vectors without a
    label are linked with nothing; neither are vectors of different lengths.

    Equal vectors are compared once and counted as often as they occur. The vectors of a label
    are compared in blocks; in each, the pairs come from walking cover trees together.
    """
    usable = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    given = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>"))
    keyed = save(given.select("vec_id", F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("label_key"),
                              F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    keyed = keyed.withColumn("vector_key", F.when(F.col("label_key").isNotNull(), F.xxhash64("label_key", "embedding")))
    distinct = keyed.where("label_key is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("label_key").alias("label_key"), F.first("embedding").alias("embedding"))

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["label_key", "part_low", "part_high"]):
            edges = np.searchsorted(group, np.arange(group[-1] + 2))
            for start, end in zip(edges, edges[1:]):
                yield from _linked_block(table.slice(start, end - start), cosine)

    blocks = comparison_blocks(distinct, "label_key", "first_id", BLOCK_ROWS)
    links = save(blocks.mapInArrow(linked, "a long, b long, others long"), "vector-links")
    counts = links.where("others is not null").groupBy("a").agg(F.sum("others").alias("others"))
    roots = components(links.where("b is not null").select("a", "b"))
    classes = (distinct.select("vector_key", "first_id", "copies")
               .join(counts, F.col("first_id") == counts["a"], "left").join(roots, F.col("first_id") == roots["item"], "left")
               .select("vector_key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    return keyed.select("vec_id", "vector_key").join(classes, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _linked_block(table: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    """The block's links as a spanning forest (a, b) and, for each vector, how many others it is linked to."""
    ids, copies, part = (table[c].to_numpy() for c in ("first_id", "copies", "part"))
    raw = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
    norm = np.linalg.norm(scaled, axis=1)
    points = scaled / norm[:, None]
    low, high = int(table["part_low"][0].as_py()), int(table["part_high"][0].as_py())
    trees = [_tree_of_directions(points, np.flatnonzero(part == p)) for p in sorted({low, high}) if (part == p).any()]
    others = np.zeros(len(ids), np.int64)
    a = b = np.empty(0, np.int64)
    if low == high or len(trees) == 2:
        found, held = [], 0
        for i, j in _pairs(points, trees, np.sqrt(2 - 2 * cosine) + 1e-6):
            exact = np.einsum("ij,ij->i", scaled[i], scaled[j]) / (norm[i] * norm[j]) >= cosine
            i, j = i[exact], j[exact]
            np.add.at(others, i, copies[j])
            np.add.at(others, j, copies[i])
            found.append((i, j))
            held += len(i)
            if held > 1_000_000:
                found, held = [_forest(found, len(ids))], 0
        if found:
            a, b = _forest(found, len(ids))
    some = np.flatnonzero(others)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[a], ids[some]])), pa.array([*ids[b].tolist(), *[None] * len(some)], pa.int64()),
         pa.array([*[None] * len(a), *others[some].tolist()], pa.int64())], ["a", "b", "others"])


def _forest(links: list[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    return spanning_forest(*(np.concatenate(side) for side in zip(*links)), n)


def _tree_of_directions(points: np.ndarray, rows: np.ndarray) -> tuple[Node, dict[int, np.ndarray]]:
    """A cover tree over one row for each direction, and all rows of the directions that several share."""
    _, first, which = np.unique(points[rows], axis=0, return_index=True, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    shared = np.split(rows[order], np.flatnonzero(np.diff(which.ravel()[order])) + 1)
    same = {int(rows[f]): r for f, r in zip(first, shared) if len(r) > 1}
    return cover_tree(points, rows[first]), same


def _pairs(points: np.ndarray, trees: list, distance: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows between the two trees or inside the only one, directions shared by several rows included."""
    (one, same), (other, same_other) = trees[0], trees[-1]
    for i, j in linked_pairs(points, one, other, distance):
        yield i, j
        for a, b in zip(i, j) if same or same_other else ():
            left, right = same.get(int(a), [a]), same_other.get(int(b), [b])
            if len(left) * len(right) > 1:
                x, y = np.repeat(left, len(right)), np.tile(right, len(left))
                yield x[(x != a) | (y != b)], y[(x != a) | (y != b)]
    if one is other:
        for rows in same.values():
            x, y = np.triu_indices(len(rows), 1)
            yield rows[x], rows[y]

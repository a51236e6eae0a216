"""Hard negatives: rows of other labels that score high beside an anchor's positives, though clearly below them."""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window, functions as F

from martlake.llm.storage import new_path, save

BLOCK_ROWS = 4096
GROUP_ANCHORS = 4096
SPAN_BLOCKS = 256
TILE = 256
CURVE_BITS = 3
ZONES = "path string, block int, low array<double>, high array<double>, least_label long, most_label long"
FOUND = "anchor long, slot int, vec_id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells on a Hilbert curve, as byte strings that sort along it.

    ``cells`` has a row for each point with its cell number, below 2 ** bits, in every
    dimension. Cells that follow each other on the curve are neighbours.
    """
    x = cells.astype(np.uint32).T.copy()
    dims = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for d in range(dims):
            turned = (x[d] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[d]) & (q - 1)).astype(np.uint32)
            x[0] ^= np.where(turned, q - 1, swap).astype(np.uint32)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flips = np.zeros(x.shape[1], np.uint32)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where((x[-1] & q) != 0, q - 1, 0).astype(np.uint32)
    x ^= flips
    planes = [(x >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def write_blocks(rows: DataFrame, dims: int, folder: str) -> DataFrame:
    """Write candidates to Parquet files in ``folder``, in blocks of neighbours, and return their zone maps.

    ``rows`` has ``vec_id``, ``label_key``, ``curve`` and ``x`` of ``dims`` components. They are
    sorted by label and then along the Hilbert curve. A block is a row group; its zone map
    states the lowest and the highest value of each component and of the label.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        held = [b for b in [next(batches, None)] if b is not None]
        if not held:
            return
        path, zones = f"{folder}/{uuid.uuid4().hex}.parquet", []
        system, name = FileSystem.from_uri(path)
        schema = held[0].schema
        with system.open_output_stream(name) as sink, pq.ParquetWriter(sink, schema) as file:
            while held:
                batch = next(batches, None)
                held += [batch] if batch is not None else []
                if batch is not None and sum(b.num_rows for b in held) < BLOCK_ROWS:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                end = table.num_rows if batch is None else table.num_rows // BLOCK_ROWS * BLOCK_ROWS
                for k in range(0, end, BLOCK_ROWS):
                    block = table.slice(k, min(BLOCK_ROWS, end - k))
                    file.write_table(block, row_group_size=BLOCK_ROWS)
                    x, labels = _matrix(block["x"], dims), block["label_key"].to_numpy()
                    zones.append((path, len(zones), x.min(axis=0), x.max(axis=0), labels.min(), labels.max()))
                held = table.slice(end).to_batches()
        kinds = [pa.string(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*zones), kinds)],
                                         ["path", "block", "low", "high", "least_label", "most_label"])

    system, name = FileSystem.from_uri(folder)
    system.create_dir(name)
    dealt = rows.select("vec_id", "label_key", "x", "curve").repartitionByRange("label_key", "curve", "vec_id")
    dealt = dealt.sortWithinPartitions("label_key", "curve", "vec_id").drop("curve")
    return save(dealt.mapInArrow(write, ZONES), "zone-maps")


def best_of(slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each slot; of equal scores, the smallest vec_ids."""
    order = np.lexsort((vec_id, -score, slot))
    slot = slot[order]
    first = np.searchsorted(slot, slot)
    keep = order[np.arange(len(slot)) - first < most]
    return slot[np.arange(len(slot)) - first < most], score[keep], vec_id[keep]


class WindowSearch:
    """The best candidates of some anchors, each with windows of scores that a candidate may have.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows, called
    slots here. Candidates have the anchor's label or, without ``same_label``, any other.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.ids, self.labels, self.x, self.same_label, self.most = ids, labels, x, same_label, most
        self.floor, self.high = low.copy(), high
        self.best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def needed(self, low: np.ndarray, high: np.ndarray, least_label: np.ndarray, most_label: np.ndarray) -> np.ndarray:
        """Which anchors (rows) must read which blocks (columns), by the blocks' zone maps.

        Interval arithmetic bounds the scores of all rows of a block. An anchor skips it when no
        score in these bounds can enter any of its windows any more.
        """
        up, down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        highest, lowest = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        label = self.labels[:, None]
        possible = (least_label <= label) & (label <= most_label) if self.same_label else (least_label != label) | (most_label != label)
        inside = np.zeros(highest.shape, bool)
        for k in range(self.high.shape[1]):
            inside |= (highest >= self.floor[:, k:k + 1]) & (lowest <= self.high[:, k:k + 1])
        return possible & inside

    def read(self, anchors: np.ndarray, vec_id: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Compare a block's rows with the anchors that need it."""
        windows = self.high.shape[1]
        for at in np.split(anchors, range(TILE, len(anchors), TILE)):
            scores = self.x[at] @ x.T
            allowed = ((labels == self.labels[at, None]) == self.same_label) & (vec_id != self.ids[at, None])
            found = [self.best]
            for k in range(windows):
                i, j = np.nonzero(allowed & (scores >= self.floor[at, k:k + 1]) & (scores <= self.high[at, k:k + 1]))
                found.append(best_of(at[i] * windows + k, scores[i, j], vec_id[j], self.most))
            self.best = best_of(*(np.concatenate(c) for c in zip(*found)), self.most)
            # A full slot takes nothing below its last score any more.
            last = np.flatnonzero(np.bincount(self.best[0], minlength=self.floor.size) >= self.most)
            ends = np.searchsorted(self.best[0], last, "right") - 1
            self.floor.reshape(-1)[last] = self.best[1][ends]


def search(anchors: DataFrame, zones: DataFrame, dims: int, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best candidates in every window of every anchor: ``anchor``, ``slot``, ``vec_id``, ``score``.

    ``anchors`` has ``anchor`` (a number of its own), ``team``, ``vec_id``, ``label_key``, ``x``,
    and ``low`` and ``high``, the windows' ends. Every team of anchors meets the zone maps of
    every span of blocks once, and reads those blocks from storage that some anchor needs.
    """
    spans = max(1, -(-zones.count() // SPAN_BLOCKS))
    teams = anchors.agg(F.max("team")).first()[0] or 0
    left = anchors.withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))
    right = (zones.withColumn("span", F.pmod(F.xxhash64("path", "block"), F.lit(spans)).cast("int"))
             .withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(teams)))))

    def compare(team: pa.Table, blocks: pa.Table) -> pa.Table:
        found, number = (np.empty(0, np.int64),) * 3, team["anchor"].to_numpy()
        if team.num_rows and blocks.num_rows:
            windows = len(team["low"][0])
            run = WindowSearch(team["vec_id"].to_numpy(), team["label_key"].to_numpy(), _matrix(team["x"], dims),
                               _matrix(team["low"], windows), _matrix(team["high"], windows), same_label, most)
            zone = [_matrix(blocks["low"], dims), _matrix(blocks["high"], dims), blocks["least_label"].to_numpy(), blocks["most_label"].to_numpy()]
            wanted = run.needed(*zone).sum(axis=0)
            places = list(zip(blocks["path"].to_pylist(), blocks["block"].to_pylist()))
            # The blocks that most anchors need come first: what they find lets anchors skip others.
            for k in np.argsort(-wanted, kind="stable")[:np.count_nonzero(wanted)]:
                need = np.flatnonzero(run.needed(*(z[k:k + 1] for z in zone))[:, 0])
                if len(need):
                    system, name = FileSystem.from_uri(places[k][0])
                    with system.open_input_file(name) as source:
                        rows = pq.ParquetFile(source).read_row_group(places[k][1])
                    run.read(need, rows["vec_id"].to_numpy(), rows["label_key"].to_numpy(), _matrix(rows["x"], dims))
            found = run.best
        windows = len(team["low"][0]) if team.num_rows else 1
        return pa.table({"anchor": number[found[0] // windows], "slot": pa.array(found[0] % windows, pa.int32()),
                         "vec_id": found[2], "score": found[1].astype(np.int64)})

    parts = left.groupBy("team", "span").cogroup(right.groupBy("team", "span")).applyInArrow(compare, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("place", place).where(F.col("place") <= most)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label_key`` and the rounded components ``x`` of the rows that take part."""
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    x = F.transform("embedding", lambda c: F.floor(c * scale).cast("double"))
    return rows.where(whole & finite).select("vec_id", F.xxhash64("label").alias("label_key"), x.alias("x"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_pct: int = 30, most_pct: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window below.

    ``vectors`` and ``anchors``, which are some of them, have ``vec_id``, ``embedding`` and
    ``label``. Components are rounded down to a ``scale``-th, so that scores, the inner
    products of the rounded components, are whole numbers. An anchor's positives are the
    ``positives`` rows of its label with the highest scores; the negatives of a positive are
    the ``negatives`` highest scores of other labels from ``least_pct`` to ``most_pct`` per cent
    of the positive's. Of equal scores the smallest vec_id counts.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null vec_id, label, vector or component, or a component
    that isn't finite, take no part. Vectors shorter than the longest one end in zeros. Rows
    that repeat a vec_id each count, but not as partners of an anchor with that vec_id.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, scale)
    dims, reach = rows.agg(F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
    if not dims:
        dims, reach = 1, 0
    if dims * (reach or 0) ** 2 >= 2 ** 53:
        raise ValueError("scores of such large components aren't exact; choose a smaller scale")
    padded = F.slice(F.concat("x", F.array_repeat(F.lit(0.0), dims)), 1, dims)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.clip((_matrix(batch["x"], dims) / ((reach or 1) * 2 + 1) + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
                keys = pa.array([k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "curve"])

    schema = "vec_id long, label_key long, x array<double>, curve binary"
    zones = write_blocks(rows.withColumn("x", padded).mapInArrow(placed, schema), dims, new_path(spark, "vector-blocks"))
    chosen = usable_vectors(anchors, scale).withColumn("x", padded).mapInArrow(placed, schema)
    teams = max(1, -(-anchors.count() // GROUP_ANCHORS))
    # Neighbours on the curve need much the same blocks, so they form a team.
    chosen = chosen.repartitionByRange(teams, "label_key", "curve", "vec_id").drop("curve")
    chosen = save(chosen.withColumn("team", F.pmod(F.spark_partition_id(), F.lit(teams))).withColumn("anchor", F.monotonically_increasing_id()), "anchors")

    endless = [F.array(F.lit(sign * float("inf"))).alias(name) for name, sign in (("low", -1), ("high", 1))]
    nearest = search(chosen.select("*", *endless), zones, dims, True, positives)
    windows = save(nearest.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")), "positives")
    # Windows without a positive are empty.
    near = [F.get("near.score", F.lit(k)) for k in range(positives)]
    low = F.array(*(F.coalesce(F.ceil(s * least_pct / 100).cast("double"), F.lit(float("inf"))) for s in near))
    high = F.array(*(F.coalesce(F.floor(s * most_pct / 100).cast("double"), F.lit(-float("inf"))) for s in near))
    asking = chosen.join(windows, "anchor").select(chosen["*"], low.alias("low"), high.alias("high"))
    found = search(asking, zones, dims, False, negatives)
    named = windows.join(chosen.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    return found.join(named, "anchor").select(
        "anchor_id", F.get("near.vec_id", "slot").alias("positive_id"), F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.get("near.score", "slot").alias("positive_score"), F.col("score").alias("negative_score"))

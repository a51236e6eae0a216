"""Packing documents into training sequences: best fit, with sources spread evenly and no two equal texts in one."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

GROUP_ROWS = 50_000
PACKED = "doc_id long, piece int, piece_start long, length int, bin_id long, bin_start int"


class OpenBins:
    """Bins ordered by the room they have left, each with bitmaps of its sources and text clusters.

    A source has as many bits as a bin may hold of its pieces. Most searches that fail do so
    on the commonest source, whose bits are ``common``, so bins full of it are listed apart.
    """

    def __init__(self, capacity: int, common: int = 1):
        self.capacity = capacity
        self.common = common
        self.left: list[int] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.by_room: tuple[dict[int, list[int]], dict[int, list[int]]] = {}, {}
        self.rooms = [0, 0]

    def _has_all_common(self, b: int) -> bool:
        return self.sources[b] & self.common == self.common

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """The bin that takes a piece, and where in it: the fullest one with room, a free bit of its source and not its cluster, else a new one."""
        best = None
        for full in (0,) if source == self.common else (0, 1):
            room = length
            while ahead := self.rooms[full] >> room:
                room += (ahead & -ahead).bit_length() - 1
                if best is not None and room >= self.left[best]:
                    break
                fits = (b for b in reversed(self.by_room[full][room])
                        if (not source or source & ~self.sources[b]) and not self.clusters[b] & cluster)
                if (found := next(fits, None)) is not None:
                    best = found
                    break
                room += 1
        if best is None:
            best = len(self.left)
            self.left.append(self.capacity)
            self.sources.append(0)
            self.clusters.append(0)
        else:
            full, room = self._has_all_common(best), self.left[best]
            same = self.by_room[full][room]
            same.remove(best)
            if not same:
                self.rooms[full] ^= 1 << room
        start = self.capacity - self.left[best]
        free = source & ~self.sources[best]
        self.left[best] -= length
        self.sources[best] |= free & -free
        self.clusters[best] |= cluster
        full, room = self._has_all_common(best), self.left[best]
        self.by_room[full].setdefault(room, []).append(best)
        self.rooms[full] |= 1 << room
        return best, start


def pieces_per_bin(lengths: np.ndarray, sources: list, capacity: int) -> dict:
    """How many pieces of each source a bin may hold, the commonest source first.

    One, unless the source has more pieces than half the full bins; then twice what an even
    spread over full bins needs, since short pieces come last and find few bins with room.
    """
    full_bins = max(1, int(lengths.sum()) // capacity)
    counts = Counter(s for s in sources if s is not None).most_common()
    return {s: 1 if 2 * n <= full_bins else 2 * n // full_bins + 1 for s, n in counts}


def pack_pieces(lengths: np.ndarray, sources: list, clusters: list, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and start in it for each piece, the longest placed first."""
    source_bits, used = {None: 0}, 0
    for s, n in pieces_per_bin(lengths, sources, capacity).items():
        source_bits[s] = ((1 << n) - 1) << used
        used += n
    common = next((bits for s, bits in source_bits.items() if s is not None), 1)
    repeated = [c for c, n in Counter(c for c in clusters if c is not None).items() if n > 1]
    cluster_bit = {c: 1 << k for k, c in enumerate(repeated)}
    bins, out = OpenBins(capacity, common), np.zeros((len(lengths), 2), np.int64)
    for k in np.argsort(-lengths, kind="stable"):
        out[k] = bins.place(int(lengths[k]), source_bits[sources[k]], cluster_bit.get(clusters[k], 0))
    return out[:, 0], out[:, 1]


def pack(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Pack whole documents into bins of ``capacity`` UTF-8 bytes.

    A bin holds at most one piece of each cluster of equal texts, so that no sequence repeats
    itself, and at most one of each source. A source with so many pieces that this would leave
    bins half empty may have more, as ``pieces_per_bin`` tells. A document longer than a bin is cut into full pieces and a
    rest. Null and empty texts take no room but still keep to the rules; a null source
    conflicts with nothing. Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``piece_start`` (its first byte in the text), ``length``, ``bin_id`` and ``bin_start``.

    Documents are dealt by a hash into groups of some ten thousand, each packed by one task.
    Between groups nothing is exchanged, which costs at most a few unfilled bins for each.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("cluster"))
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("bytes") / capacity).cast("int") - 1))))
    groups = docs.count() // GROUP_ROWS + 1
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(groups)))

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("cluster", "ascending"), ("piece", "ascending")])
        piece = table["piece"].to_numpy().astype(np.int64)
        lengths = np.minimum(table["bytes"].to_numpy() - piece * capacity, capacity)
        bins, starts = pack_pieces(lengths, table["source"].to_pylist(), table["cluster"].to_pylist(), capacity)
        return pa.table({"doc_id": table["doc_id"], "piece": table["piece"], "piece_start": piece * capacity,
                         "length": lengths.astype(np.int32), "bin_id": bins * groups + table["packing_group"][0].as_py(), "bin_start": starts.astype(np.int32)})

    return dealt.groupBy("packing_group").applyInArrow(packed, PACKED)

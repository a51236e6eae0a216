"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ."""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from martlake.llm.linking import comparison_blocks, components, pairs_in_groups, spanning_forest, whole_groups
from martlake.llm.storage import save

SEED = 42
BYTES = 8
BLOCK_ROWS = 2048


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    ASCII letters are lowered and words are what ASCII white space separates. Each shingle of
    ``words`` words, repeats included, votes with its XXH64; a bit is set when more than half
    the votes set it. A text with fewer words is one shingle; a text without words is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[words - 1:].tolist())]
                     or [digest(joined, SEED)], np.uint64)
    count = np.zeros(64, np.int64)
    for k in range(0, len(votes), 8192):
        part = votes[k:k + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(votes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, bits long")


def position_sets(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``shared`` of the positions hold one of them."""
    open_cases = set(combinations(range(BYTES), shared))
    sets = []
    while open_cases:
        best = max(combinations(range(BYTES), size), key=lambda s: sum(set(s) <= set(c) for c in open_cases))
        sets.append(best)
        open_cases = {c for c in open_cases if not set(best) <= set(c)}
    return sets


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3, indexed_bytes: int = 4) -> DataFrame:
    """Documents whose fingerprints differ in at most ``most_bits`` bits, as connected components.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest
    doc_id reachable by links, the document's own included) for every row. Null and empty
    texts have fingerprint zero and are linked like any other; equal texts are always linked.

    Fingerprints are indexed by the bytes they hold at given positions. Two of them that differ
    in at most b bits share at least 8 - b of their 8 positional bytes, so each such pair meets
    in the list of some position set; there the shared bytes of each pair are counted, pairs
    below that minimum are dropped, and the others' bits are compared. ``indexed_bytes``
    positions make up a key: 4 keep lists short up to some billion different fingerprints,
    5 suit more. No more bits than 8 less ``indexed_bytes`` can be asked for.
    """
    least_shared = BYTES - most_bits
    if indexed_bytes > least_shared:
        raise ValueError(f"{most_bits} bits guarantee {least_shared} shared bytes, fewer than {indexed_bytes}")
    found = save(fingerprints(docs, words), "fingerprints")
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    keys = []
    for number, positions in enumerate(position_sets(least_shared, indexed_bytes)):
        mask = sum(0xFF << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(signed))))
    indexed = distinct.withColumn("list", F.explode(F.array(*keys)))

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["list", "part_low", "part_high"]):
            bits, ids = table["bits"].to_numpy().view(np.uint64), table["first_id"].to_numpy()
            a, b = np.empty(0, np.int64), np.empty(0, np.int64)
            for i, j in pairs_in_groups(group):
                i, j = _close(bits, i, j, least_shared, most_bits)
                a, b = np.concatenate([a, i]), np.concatenate([b, j])
                if len(a) > 8 * len(ids) + 100_000:
                    a, b = spanning_forest(a, b, len(ids))
            a, b = spanning_forest(a, b, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    links = comparison_blocks(indexed, "list", "bits", BLOCK_ROWS).mapInArrow(linked, "a long, b long")
    roots = components(links)
    classes = distinct.join(roots, distinct.first_id == roots.item, "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id"))
    return found.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _close(bits: np.ndarray, i: np.ndarray, j: np.ndarray, least_shared: int, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    differ = bits[i] ^ bits[j]
    shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    keep = shared >= least_shared
    keep[keep] = np.bitwise_count(differ[keep]) <= most_bits
    return i[keep], j[keep]


def drop_near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """The documents with one of each near-duplicate component, that of the smallest doc_id.

    All columns stay. Rows with a null doc_id stay too; rows that repeat a doc_id stay or go together.
    """
    found = near_duplicates(docs, words, most_bits)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("extra_doc_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra_doc_id"], "left_anti")

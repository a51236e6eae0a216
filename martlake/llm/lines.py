"""Fuzzy line deduplication: MinHash candidates, exact Jaccard checks, one line kept per component."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from martlake.llm.linking import comparison_blocks, components, whole_groups
from martlake.llm.storage import save

BLOCK_ROWS = 512
# Few enough for a core's cache.
CHUNK_CHARS = 1 << 17


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` (trimmed, lower case) and ``line_key``, its hash, for all lines but blank ones."""
    return (docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
            .select("doc_id", "line_no", _trimmed(F.lower("raw")).alias("line"))
            .where("line <> ''").withColumn("line_key", F.xxhash64("line")))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\f\u000b "))


def shingle_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` characters from each position on; ``length`` is a power of two."""
    rolled, base, step = codes.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while step < length:
        rolled = rolled[:-step] * np.uint64(base) + rolled[step:]
        base, step = base * base % 2**64, 2 * step
    rolled ^= rolled >> np.uint64(29)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(32)
    return rolled


def line_shingles(lines: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lines' character shingles in a row, and where each line's begin.

    A line shorter than a shingle is one shingle, filled up with zeros.
    """
    padded = [line if len(line) >= length else line.ljust(length, "\0") for line in lines]
    sizes = np.array([len(line) for line in padded])
    hashes = shingle_hashes(np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32), length)
    ends = np.cumsum(sizes)
    whole = np.ones(ends[-1], bool)
    for k in range(1, length):
        whole[ends - k] = False
    starts = np.cumsum(sizes - length + 1) - (sizes - length + 1)
    return hashes[whole[:len(hashes)]], starts


def minhash_bands(lines: list[str], length: int, bands: int, rows: int) -> np.ndarray:
    """A hash for each line and band; two lines of similarity s share a given band with probability s ** rows."""
    hashes, starts = line_shingles(lines, length)
    short = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    rng = np.random.default_rng(7)
    out = np.zeros((len(lines), bands), np.uint64)
    for band in range(bands):
        for _ in range(rows):
            flip, factor = rng.integers(2**32, dtype=np.uint32), rng.integers(2**31, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
            lowest = np.minimum.reduceat((short ^ flip) * factor, starts)
            out[:, band] = (out[:, band] + lowest + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15)
            out[:, band] ^= out[:, band] >> np.uint64(31)
    return out.view(np.int64)


def _chunks(lines: list[str]) -> Iterator[slice]:
    start = size = 0
    for k, line in enumerate(lines):
        size += len(line) + 8
        if size >= CHUNK_CHARS:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(lines):
        yield slice(start, len(lines))


def jaccard_links(lines: list[str], similarity: float, length: int) -> Iterator[tuple[int, int]]:
    """Links that join the same lines as all pairs of at least that similarity do.

    Each line is compared with the earlier ones, but not with a component that it has joined.
    """
    sets = []
    for part in _chunks(lines):
        hashes, starts = line_shingles(lines[part], length)
        sets += map(np.unique, np.split(hashes, starts[1:]))
    groups: list[list[int]] = []
    for k, own in enumerate(sets):
        joined, others = [k], []
        for group in groups:
            near = next((x for x in group if _similar(own, sets[x], similarity)), None)
            if near is None:
                others.append(group)
            else:
                yield near, k
                joined = group + joined
        groups = [*others, joined]


def _similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    if min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared >= similarity * (len(a) + len(b) - shared)


def line_components(docs: DataFrame, similarity: float = 0.8, length: int = 8, bands: int = 8, rows: int = 3) -> DataFrame:
    """Near-equal lines of all documents as components, of each of which one line is kept.

    Returns ``doc_id``, ``line_no``, ``component_id`` and ``kept`` for every line but blank
    ones. Lines are compared trimmed and in lower case; two are linked when the Jaccard
    similarity of their character shingles is at least ``similarity``. The kept line is the
    first by doc_id and line number. Null and empty texts have no lines. Lines that equal each
    other in doc_id and line number, as when a document is there twice, are kept or not together.

    MinHash bands find the pairs to check: at a similarity of 0.8 the defaults find 99.7 % of
    them, at 0.9 all but one in a million. Every pair found is checked on the whole lines.
    """
    lines = lines_of(docs)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch["line"].to_pylist(), batch["line_key"]
            for part in _chunks(texts):
                found = minhash_bands(texts[part], length, bands, rows)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), bands).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([keys.slice(part.start, part.stop - part.start), lists], ["line_key", "bands"])

    signatures = save(lines.select("line_key", "line").mapInArrow(signed, "line_key long, bands array<long>")
                      .dropDuplicates(["line_key"]), "line-signatures")
    banded = signatures.select("line_key", F.explode("bands").alias("band"))
    shared = banded.groupBy(F.hash("band").alias("short")).agg(F.count("*").alias("n")).where("n > 1").select("short")
    members = save(banded.join(shared, F.hash("band") == F.col("short"), "left_semi"), "line-candidates")
    # Similar lines share most bands: of the bands with the same lines, one is compared.
    alike = (members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor("line_key").alias("x"), F.bit_xor(F.xxhash64("line_key")).alias("y"))
             .where("n > 1").groupBy("n", "x", "y").agg(F.min("band").alias("band")).select("band"))
    members = save(members.join(alike, "band", "left_semi"), "line-candidates")
    texts = lines.select("line_key", "line").join(members.select("line_key").distinct(), "line_key", "left_semi").dropDuplicates(["line_key"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["band", "part_low", "part_high"]):
            edges = np.searchsorted(group, np.arange(group[-1] + 2))
            keys, found = table["line_key"].to_numpy(), []
            for start, end in zip(edges, edges[1:]):
                block = table["line"].slice(start, end - start).to_pylist()
                found += [(keys[start + i], keys[start + j]) for i, j in jaccard_links(block, similarity, length)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    blocks = comparison_blocks(members.join(texts, "line_key"), "band", "line_key", BLOCK_ROWS, counted=members)
    roots = components(blocks.select("band", "part_low", "part_high", "line_key", "line").mapInArrow(linked, "a long, b long"))
    placed = (lines.select("doc_id", "line_no", "line_key").join(roots, F.col("line_key") == roots["item"], "left")
              .select("doc_id", "line_no", F.coalesce("component", "line_key").alias("component_id")))
    placed = save(placed, "placed-lines")
    first = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return placed.join(first.drop("n"), "component_id", "left").select(
        "doc_id", "line_no", "component_id",
        (F.col("first").isNull() | F.col("first").eqNullSafe(F.struct("doc_id", "line_no"))).alias("kept"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without the lines that ``line_components`` doesn't keep.

    All rows, columns and blank lines stay; ``n_chars``, where there is one, is the new
    text's length. A document whose lines all stand elsewhere is left with an empty text.
    """
    # Longer than all of the documents' column names, so that none is the same.
    doc, lines = ("_" * max(map(len, docs.columns)) + name for name in ("gone_doc_id", "gone_lines"))
    gone = line_components(docs, similarity).where("not kept").groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("line_no").alias(lines))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains(lines, k)), "\n")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(kept)
    joined = docs.join(gone, docs["doc_id"] == gone[doc], "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)

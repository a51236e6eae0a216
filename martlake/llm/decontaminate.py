"""Benchmark decontamination: benchmark items that stand in documents, found by the q-gram lemma."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from martlake.llm.lines import shingle_hashes

GRAM = 8
# An item counts as quoted in part from this many characters on; parts begin every PART_STEP characters.
PART_CHARS = 64
PART_STEP = 8
BLOCK_CHARS = 8_000_000
TABLE_BITS = 22
MATCH = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def normal(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def _budget(chars: int, edit_share: float) -> int:
    return min(int(edit_share * chars), (chars - GRAM) // GRAM)


class ItemIndex:
    """The character q-grams of benchmark items, and the items' edit budgets."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, t) for i, t in ((i, normal(t)) for i, t in items) if len(t) >= GRAM]
        # A text of m characters within k edits shares at least m - q + 1 - k * q of its q-grams.
        self.budget = np.array([_budget(len(t), edit_share) for _, t in self.items], np.int64)
        self.needed = np.array([len(t) - GRAM + 1 - k * GRAM for (_, t), k in zip(self.items, self.budget)], np.int64)
        self.part_budget = _budget(PART_CHARS, edit_share)
        self.part_needed = PART_CHARS - GRAM + 1 - self.part_budget * GRAM
        grams = [shingle_hashes(_codes(t), GRAM) for _, t in self.items]
        hashes = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.there = np.zeros(1 << TABLE_BITS, bool)
        self.there[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in the item and diagonal of each q-gram that the text shares with an item.

        A diagonal is where an item would start in the text. Items with too few q-grams for a match are left out.
        """
        hashes = shingle_hashes(codes, GRAM)
        place = np.flatnonzero(self.there[hashes >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, hashes[place], "left")
        many = np.searchsorted(self.hashes, hashes[place], "right") - low
        k = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item, at = self.item[k], self.at[k]
        common = (np.bincount(item, minlength=len(self.items)) >= np.minimum(self.needed, self.part_needed))[item]
        return item[common], at[common], (np.repeat(place, many) - at)[common]

    def matches(self, text: str | None) -> list[dict]:
        """The items that stand in the text within their budget, and long parts of others, each place once, by start."""
        text = normal(text)
        if len(text) < GRAM or not self.items:
            return []
        item, at, diagonal = self.shared(codes := _codes(text))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for i, first, last in bands(item, diagonal, self.budget, self.needed):
            found = _place(self.items[i][1], text, codes, first, last, int(self.budget[i]))
            if found and ((i, found[1]) not in best or found[2] < best[i, found[1]][2]):
                best[i, found[1]] = found
        places = [(i, *found) for (i, _), found in best.items()]
        places += self._parts(text, codes, item, at, diagonal, places)
        out = [{"item_id": self.items[i][0], "start": start, "end": end, "edits": edits} for i, start, end, edits in places]
        return sorted(out, key=lambda m: (m["start"], m["item_id"]))

    def _parts(self, text: str, codes: np.ndarray, item: np.ndarray, at: np.ndarray, diagonal: np.ndarray,
               whole: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of the parts of items that stand outside the places of whole ones."""
        found: dict[int, set[tuple[int, int, int]]] = {}
        for i, first, last in bands(item, diagonal, np.full(len(self.items), self.part_budget), np.full(len(self.items), self.part_needed)):
            size = len(self.items[i][1])
            grams = np.sort(at[(item == i) & (diagonal >= first) & (diagonal <= last)])
            starts = np.unique(np.append(np.arange(0, size - PART_CHARS, PART_STEP), size - PART_CHARS)) if size > PART_CHARS else np.empty(0, int)
            count = np.searchsorted(grams, starts + PART_CHARS - GRAM, "right") - np.searchsorted(grams, starts, "left")
            for s in map(int, starts[count >= self.part_needed]):
                if any(w == i and start < last + s + PART_CHARS and first + s < end for w, start, end, _ in whole):
                    continue
                part = self.items[i][1][s:s + PART_CHARS]
                if place := _place(part, text, codes, first + s, last + s, self.part_budget):
                    found.setdefault(i, set()).add((place[0], place[1], s))
        return [(i, *place) for i, parts in found.items() for place in self._joined(i, sorted(parts), codes)]

    def _joined(self, i: int, parts: list[tuple[int, int, int]], codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of each run of parts that overlap in the text and follow each other in the item."""
        runs: list[list[tuple[int, int, int]]] = []
        for part in parts:
            if runs and part[0] < runs[-1][-1][1] and 0 <= part[2] - runs[-1][-1][2] < PART_CHARS:
                runs[-1].append(part)
            else:
                runs.append([part])
        for run in runs:
            begin, places = run[0][2], [start - s + run[0][2] for start, _, s in run]
            piece, budget = _codes(self.items[i][1][begin:run[-1][2] + PART_CHARS]), self.part_budget
            while not (place := banded_alignment(piece, codes, min(places), max(places), budget)):
                budget = 2 * budget + 1
            yield place


def bands(item: np.ndarray, diagonal: np.ndarray, budget: np.ndarray, needed: np.ndarray) -> list[tuple[int, int, int]]:
    """Item, first and last diagonal of the bands that hold as many shared q-grams as the item needs.

    A match within k edits strays over k diagonals at most, so bands of 2 k + 1 diagonals that
    begin every k + 1 ones hold it whole. Bands that adjoin are joined, and only the item's best
    place in them counts: in a long row of equal characters an item would stand at each of them.
    """
    common = np.bincount(item, minlength=len(needed)) >= needed
    item, diagonal = item[common[item]], diagonal[common[item]]
    if not len(item):
        return []
    # Item and band in one number; texts are far shorter than 2 ** 40 characters.
    band = (item << 41) + (diagonal + (1 << 40)) // (budget[item] + 1)
    both, counts = np.unique(np.concatenate([band, band - 1]), return_counts=True)
    both = both[counts >= needed[both >> 41]]
    begins = np.diff(both, prepend=-2) != 1
    low, high = both[begins], both[np.append(begins[1:], True)[:len(both)]]
    number = (1 << 41) - 1
    return [(i, a * (k + 1) - (1 << 40), (b + 2) * (k + 1) - 1 - (1 << 40))
            for i, a, b, k in zip((low >> 41).tolist(), (low & number).tolist(), (high & number).tolist(), budget[low >> 41].tolist())]


def _place(item: str, text: str, codes: np.ndarray, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the item's place in the text on diagonals first to last, if within the budget."""
    start = text.find(item, max(0, first), max(0, last) + len(item))
    return (start, start + len(item), 0) if start >= 0 else banded_alignment(_codes(item), codes, first, last, budget)


def banded_alignment(item: np.ndarray, text: np.ndarray, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the item's best place in the text on diagonals first to last, if within the budget."""
    first, width = first - budget, last - first + 1 + 2 * budget
    far = len(item) + len(text)
    diagonals = first + np.arange(width)
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    start = diagonals.copy()
    steps = np.arange(width)
    for row, char in enumerate(item, 1):
        column = diagonals + row
        inside = (column >= 1) & (column <= len(text))
        same = np.zeros(width, bool)
        same[inside] = text[column[inside] - 1] == char
        straight = np.where(inside, cost + ~same, far)
        dropped, dropped_start = np.append(cost[1:] + 1, far), np.append(start[1:], 0)
        start = np.where(dropped < straight, dropped_start, start)
        cost = np.where((column >= 0) & (column <= len(text)), np.minimum(straight, dropped), far)
        # Characters that only the text has: from the cheapest place to the left.
        level = cost - steps
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, steps, 0))
        cost, start = lowest + steps, start[source]
        cost[column > len(text)] = far
    k = int(np.argmin(cost))
    return (int(start[k]), int(diagonals[k]) + len(item), int(cost[k])) if cost[k] <= budget else None


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """All benchmark items, in blocks of some million characters."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def _matcher(index: ItemIndex) -> Callable[[Column], Column]:
    @F.pandas_udf(MATCH)
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series([index.matches(t) for t in texts])

    return matches


def _matches(benchmark: DataFrame, edit_share: float) -> Column:
    return F.concat(*(_matcher(ItemIndex(items, edit_share))(F.col("text").cast("string")) for items in _item_blocks(benchmark)))


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The documents with ``benchmark_matches``: the benchmark items that stand in their texts, whole or in part.

    A match is an item_id with its start and end in the text (lower case, single spaces) and
    its edits. An item matches where some part of the text is within ``edit_share`` edits for
    each of its characters. Elsewhere its parts of 64 characters match in the same way, so that
    an item still counts when some of its lines are missing; parts that overlap are one match.
    Null and empty texts match nothing, nor do items under 8 characters, which would match by
    chance. A column of that name is replaced.

    Each document's q-grams are looked up among those of the benchmark, which is taken in
    blocks of bounded size, each against all documents.
    """
    return docs.drop("benchmark_matches").withColumn("benchmark_matches", _matches(benchmark, edit_share))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """One row for each place of a benchmark item, or of a part of it, in a document: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``."""
    return with_benchmark_matches(docs.select("doc_id", "text"), benchmark, edit_share).select("doc_id", F.inline("benchmark_matches"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The documents in which no benchmark item stands, whole or in part, with all their columns."""
    return docs.where(F.size(_matches(benchmark, edit_share)) == 0)

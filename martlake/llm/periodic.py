"""Periodic runs: stretches in which a text repeats the same words over and over."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LEAST_WORDS = 12
SLICE = 1 << 16
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_grams(words: list, shortest: int) -> list[tuple[int, np.ndarray]]:
    """Numbers of the k-grams at every position, equal for equal k-grams, with k rising.

    k is each power of two below ``shortest``, then ``shortest``, and then doubles for as long
    as any k-gram occurs twice.
    """
    known: dict = {}
    grams = [(1, np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))]
    while True:
        size, numbers = grams[-1]
        longer = shortest if size < shortest < 2 * size else 2 * size
        ahead = longer - size
        if len(numbers) <= ahead:
            return grams
        pairs = numbers[:-ahead] * (len(words) + 1) + numbers[ahead:]
        different, numbers = np.unique(pairs, return_inverse=True)
        if len(different) == len(pairs):
            return grams
        grams.append((longer, numbers))


def same_words(grams: list[tuple[int, np.ndarray]], one: int, other: int) -> int:
    """How many words in a row are the same from the two positions on."""
    begin = other
    for size, numbers in reversed(grams):
        if other < len(numbers) and numbers[one] == numbers[other]:
            one, other = one + size, other + size
    return other - begin


def seeds(grams: tuple[int, np.ndarray], words: np.ndarray, least_lag: int, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal k-grams that begin a stretch of equal words, as first position and lag.

    Lags run from ``least_lag`` to below 2 * k. Of each pair, one position at least is not
    ``inside`` a run of a period up to k / 2: two k-grams inside such runs are preceded by the
    same word, so the stretch that holds them begins before. This keeps the number of pairs in
    proportion to the text even where one word fills it.
    """
    size, numbers = grams
    order = np.argsort(numbers, kind="stable")
    width = len(words) + 2 * size
    places = numbers[order] * width + order
    outside = np.flatnonzero(~inside)
    starts, lags = [], []
    for k in range(0, len(outside), SLICE):
        at = outside[k:k + SLICE]
        base = numbers[at] * width
        for low, high in ((at + least_lag, at + 2 * size), (np.maximum(at - 2 * size + 1, 0), np.maximum(at - least_lag + 1, 0))):
            left, right = np.searchsorted(places, base + low), np.searchsorted(places, base + high)
            count = right - left
            one = np.repeat(at, count)
            other = order[np.arange(count.sum()) + np.repeat(left - np.cumsum(count) + count, count)]
            one, other = np.minimum(one, other), np.maximum(one, other)
            begins = (one == 0) | (words[one - 1] != words[other - 1])
            starts.append(one[begins])
            lags.append((other - one)[begins])
    starts, lags = np.concatenate(starts), np.concatenate(lags)
    by_place = np.lexsort((lags, starts))
    return starts[by_place], lags[by_place]


def find_runs(words: list, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` words and two periods, as (start, length, period), by start and period.

    A run is a stretch of words that are equal one period apart, which no neighbouring word
    extends; its period is the smallest one. In a run of period q, the words that equal those
    q further on number at least q and at least ``least`` - q. k-grams of that guaranteed
    length are therefore sure to occur twice at lag q; they are indexed for one range of lags
    after another, with k doubling. Each such pair is extended along its lag, unless the table
    of how far each lag is covered shows that an earlier extension holds it.
    """
    if len(words) < least:
        return []
    shortest = (least + 1) // 2
    grams = word_grams(words, shortest)
    found: dict[tuple[int, int], int] = {}
    covered: dict[int, int] = {}
    for size, numbers in grams:
        if size < shortest:
            continue
        inside = np.zeros(len(numbers), bool)
        for (start, end), period in found.items():
            if 2 * period <= size < end - start:
                inside[start + 1:end - size + 1] = True
        starts, lags = seeds((size, numbers), grams[0][1], 1 if size == shortest else size, inside)
        for start, lag in zip(starts.tolist(), lags.tolist()):
            if start < covered.get(lag, 0):
                continue
            covered[lag] = start + same_words(grams, start, start + lag)
            end = covered[lag] + lag
            if end - start >= max(least, 2 * lag):
                found[start, end] = min(lag, found.get((start, end), lag))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words, with only the first period of every run."""
    if not runs:
        return words
    turns = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        turns[start + period] += 1
        turns[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(turns[:-1]) == 0)]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of repeated words in every text, and the text without the repeats.

    Returns ``doc_id``, ``runs`` (an array of ``start``, ``length`` and ``period`` in words,
    counted from 0) and ``collapsed`` (the remaining words, joined by one space) for every row,
    rows that repeat a doc_id included. Words are what ASCII white space separates. Null, empty
    and blank texts have no runs and an empty ``collapsed``.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                own = find_runs(words, least)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                texts.append(b" ".join(without_repeats(words, own)).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, RUNS), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        each, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per text on its runs, to compare results by: their number, the longest one, and checksums.

    Of runs of equal length the first counts. ``runs_sha256`` is that of every run's
    ``start,length,period`` and a line feed; ``collapsed_sha256`` that of the remaining words.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), F.col("longest.n").alias("length"),
        (-F.col("longest.p")).alias("period"), F.expr("1000 * longest.n div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Repeatable pseudo-random draws computed from hashes, not from a random stream.

``rand(seed)`` depends on how rows are partitioned; a hash of (seed, purpose,
row id) does not, so generated tables and samples are the same on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 2**53


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw in [0, 1) from the hash of the seed, a purpose label and row keys."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return (F.pmod(h, F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN)))


def uniform_int(seed: int, purpose: str, low: int, high: int, *keys: Column) -> Column:
    """An integer drawn uniformly from [low, high], both included."""
    return (F.floor(uniform(seed, purpose, *keys) * F.lit(high - low + 1)) + F.lit(low)).cast("int")


def weighted_choice(draw: Column, values: list, weights: list[float]) -> Column:
    """The value whose cumulative weight interval holds ``draw`` in [0, 1)."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        expr = (F.when(draw < F.lit(acc), F.lit(value)) if expr is None
                else expr.when(draw < F.lit(acc), F.lit(value)))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def pick(draw: Column, values: list) -> Column:
    """A value chosen uniformly from ``values``."""
    idx = (F.floor(draw * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)

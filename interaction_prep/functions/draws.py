"""Seeded, repeatable pseudo-random draws as native column expressions.

A draw is a function of a seed and of row values only, never of partitioning, task
order or run, so reruns and recomputations after a lost executor agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform_below(seed: int, bound: Column, *cols: Column | str) -> Column:
    """An integer in ``[0, bound)``, uniform up to a bias of ``bound / 2**64``."""
    return F.pmod(seeded_hash(seed, *cols), bound.cast("long")).cast("int")


def floyd_ranks(seed: int, key: Column, population: Column, count: Column) -> Column:
    """``count`` distinct ranks drawn uniformly from ``[0, population)``.

    Floyd's algorithm (Bentley and Floyd, "A Sample of Brilliance", CACM 1987): for
    ``j`` from ``population - count`` to ``population - 1`` draw ``t`` in ``[0, j]`` and
    keep ``t``, or ``j`` when ``t`` is already kept. Every subset of size ``count`` is
    equally likely, there are no retries, and the cost is ``count**2`` per row.
    """
    js = F.sequence(population - count, population - 1)
    empty = F.array().cast("array<int>")

    def step(acc: Column, j: Column) -> Column:
        t = uniform_below(seed, j + 1, key, j)
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(
            F.concat(acc, F.array(t))
        )

    return F.when(count > 0, F.aggregate(js, empty, step)).otherwise(empty)


def skip_sorted(rank: Column, sorted_excluded: Column) -> Column:
    """The ``rank``-th integer (from 0) that is not in the ascending array ``sorted_excluded``."""
    return F.aggregate(
        sorted_excluded, rank, lambda v, p: F.when(p <= v, v + 1).otherwise(v)
    )

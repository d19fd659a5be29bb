"""The best partners of every row by sums over shared items or other scores, in blocks of rows against rows.

Where a popular item links nearly everyone with everything, the sums of all pairs are far more
than the input. Here they only ever stand in the memory of a task: each block of seekers meets
each block of partners once, and only the best partners of a block leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
# Sums that a task holds at a time.
CELLS = 1 << 20


def best_of_blocks(
    seekers: DataFrame,
    partners: DataFrame,
    by: list[str],
    score: Callable[[dict[str, np.ndarray], pd.DataFrame, pd.DataFrame], np.ndarray],
    k: int,
    block: int = BLOCK_ROWS,
) -> DataFrame:
    """``(seeker, partner, score)``: per seeker the ``k`` best partners of every block, ties by smaller partner.

    For every name in ``by``, seekers have the array ``<name>`` of their items and partners the array
    ``<name>_links`` of the items that lead to them, both without repeats. ``<name>_share`` may give
    the weight of each link, else it is 1. ``score`` gets the summed
    weights of the shared items by name, one row per seeker and one column per partner, and the rows
    of both sides; with no name in ``by`` the rows are all it gets. It returns the scores, minus
    infinity for no partner. ``known`` lists the partners that a seeker must not get. Keys are unique
    and not null.
    """
    rows, cols = (max(1, -(-side.count() // block)) for side in (seekers, partners))

    def dealt(side: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        # The number of tasks is fixed, as the work of a block does not show in its bytes.
        return side.select("*", mine.alias(own), every.alias(other)).repartition(2 * rows * cols, "_rows", "_cols")

    def rank(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("partner", ignore_index=True)
        width = len(others)
        if own.empty or not width:
            return pd.DataFrame({"seeker": own["seeker"][:0], "partner": others["partner"][:0], "score": np.zeros(0)})
        place = {partner: at for at, partner in enumerate(others["partner"])}
        holders = {}
        for name in by:
            items = np.concatenate(others[f"{name}_links"].to_list()).astype(np.int64)
            shares = np.concatenate(others[f"{name}_share"].to_list()) if f"{name}_share" in others else np.ones(len(items))
            columns = np.repeat(np.arange(width), others[f"{name}_links"].map(len))
            order = np.argsort(items, kind="stable")
            found, starts = np.unique(items[order], return_index=True)
            cuts = starts[1:]
            holders[name] = dict(zip(found.tolist(), zip(np.split(columns[order], cuts), np.split(shares[order], cuts))))

        best = []
        for at in range(0, len(own), max(1, CELLS // width)):
            part = own.iloc[at : at + max(1, CELLS // width)]
            sums = {name: np.zeros((len(part), width)) for name in by}
            for name in by:
                for total, items in zip(sums[name], part[name]):
                    for columns, shares in filter(None, map(holders[name].get, items.tolist())):
                        total[columns] += shares
            scores = score(sums, part, others)
            for line, known in zip(scores, part["known"]):
                line[[place[partner] for partner in known if partner in place]] = -np.inf
            n = min(k, width)
            least = np.partition(scores, width - n, axis=1)[:, width - n, None]
            better, tied = scores > least, scores == least
            tied &= np.cumsum(tied, axis=1) <= n - better.sum(axis=1, keepdims=True)
            line, column = np.nonzero((better | tied) & (scores > -np.inf))
            best.append(
                pd.DataFrame(
                    {
                        "seeker": part["seeker"].to_numpy()[line],
                        "partner": others["partner"].to_numpy()[column],
                        "score": scores[line, column],
                    }
                )
            )
        return pd.concat(best)

    types = dict(seekers.dtypes)["seeker"], dict(partners.dtypes)["partner"]
    return (
        dealt(seekers, "seeker", "_rows", rows, "_cols", cols)
        .groupBy("_rows", "_cols")
        .cogroup(dealt(partners, "partner", "_cols", cols, "_rows", rows).groupBy("_rows", "_cols"))
        .applyInPandas(rank, "seeker {}, partner {}, score double".format(*types))
    )

"""Near duplicates among embedding vectors by cosine similarity.

Spherical k-means on a sample cuts the sphere into cells. Every vector belongs to the cell of its
nearest centre, and also visits those lower-numbered cells whose border it is close enough to for
a partner to lie on the other side, so each pair meets in exactly one cell and none is missed.
Inside a cell, its own vectors are compared with each other and with the visitors, in blocks, by
matrix products in double precision; a crowded cell simply has more pairs of blocks, which are
separate groups of work. In many dimensions a partner can lie beyond most borders: the work then
nears that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.simhash import smallest_linked
from interaction_prep.operators.graph_algorithms import connected_components
from interaction_prep.session import materialize


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit-length centres of ``cells`` groups of the unit vectors; starts from spread-out rows."""
    centres = unit[np.linspace(0, len(unit) - 1, cells).astype(int)]
    for _ in range(rounds):
        home = np.concatenate([(unit[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(unit), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_rows: int = 8192,
    sample_rows: int = 20000,
    block_rows: int = 4096,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for vectors linked at ``threshold`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``. Equal vectors are compared once and counted in
    full. A null or zero vector, one with a null or non-finite component, and one whose length is
    not the table's most common one, link with nothing. ``kept`` marks one vector per component,
    the one with the smallest id.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    width = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    width = width.orderBy(F.desc("count"), "n").first()
    sound = "size(embedding) = {} AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    usable = F.coalesce(F.expr(sound.format(width["n"] if width else 1)), F.lit(False))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("embedding")))
    distinct = materialize(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    total = distinct.count()
    sample = distinct.orderBy(F.hash("node"), "node").limit(sample_rows).select("embedding").toPandas()
    cells = max(1, min(-(-total // cell_rows), len(sample) // 8))
    centres = np.zeros((1, width["n"] if width else 1))
    if len(sample):
        unit = np.stack(sample["embedding"].to_list())
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        centres = spherical_kmeans(unit / np.linalg.norm(unit, axis=1, keepdims=True), cells)
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    # A unit vector further than this from a plane through the origin has no partner beyond it. The
    # margin covers rounding.
    reach = (np.sqrt(max(0.0, 1 - threshold**2)) if threshold > 0 else 1.0) + 1e-9

    def enter_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at : at + 4096]
                unit = np.stack(part["embedding"].to_list())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                near = unit @ centres.T
                home = near.argmax(axis=1)
                beyond = near.max(axis=1, keepdims=True) - near
                enters = (beyond <= reach * gaps[home] + 1e-9) & (np.arange(cells) < home[:, None])
                yield pd.DataFrame(
                    {
                        "home": home,
                        "visits": [np.flatnonzero(row) for row in enters],
                        "node": part["node"].to_numpy(),
                        "copies": part["copies"].to_numpy(),
                        "unit": [row.tobytes() for row in unit],
                    }
                )

    placed = materialize(
        distinct.select("node", "copies", "embedding").mapInPandas(
            enter_cells, "home long, visits array<long>, node long, copies long, unit binary"
        )
    )
    # A cell's own vectors fill its first blocks, visitors the ones after. Visitors only meet the
    # cell's own, since they meet each other elsewhere.
    members = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / block_rows).alias("own_blocks"))
    visitors = placed.select(F.explode("visits").alias("cell")).groupBy("cell")
    visitors = visitors.agg(F.ceil(F.count("*") / block_rows).alias("visitor_blocks"))
    blocks = materialize(members.join(visitors, "cell", "left").fillna(0, "visitor_blocks"))
    deal = lambda n: F.pmod(F.xxhash64("node", F.lit("block")), n)
    every = F.col("own_blocks") + F.col("visitor_blocks")
    entered = placed.select(F.explode(F.concat(F.array("home"), "visits")).alias("cell"), "home", "node", "copies", "unit")
    dealt = (
        entered.join(F.broadcast(blocks), "cell")
        .withColumn(
            "own",
            F.when(F.col("cell") == F.col("home"), deal(F.col("own_blocks"))).otherwise(
                F.col("own_blocks") + deal(F.col("visitor_blocks"))
            ),
        )
        .withColumn(
            "other",
            F.explode(F.sequence(F.lit(0), F.when(F.col("cell") == F.col("home"), every).otherwise(F.col("own_blocks")) - 1)),
        )
        .select(
            "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "own", "node", "copies", "unit",
        )
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        group = group.sort_values("own", kind="stable")
        unit = np.frombuffer(b"".join(group["unit"])).reshape(len(group), -1)
        copies = group["copies"].to_numpy()
        split = len(group) if low == high else int((group["own"] == low).sum())
        right = 0 if low == high else split
        links, a_all, b_all = np.zeros(len(group), dtype=np.int64), [], []
        for at in range(0, split, 512):
            end = min(split, at + 512)
            a, b = np.nonzero(unit[at:end] @ unit[right:].T >= threshold)
            a, b = a + at, b + right
            if low == high:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, copies[b], len(group)).astype(np.int64)
            links += np.bincount(b, copies[a], len(group)).astype(np.int64)
            # A spanning set of the links found so far is enough for the components.
            root = smallest_linked(len(group), np.concatenate([*a_all, a]), np.concatenate([*b_all, b]))
            moved = np.flatnonzero(root != np.arange(len(group)))
            a_all, b_all = [moved], [root[moved]]
        label = np.arange(len(group))
        if a_all:
            label[a_all[0]] = b_all[0]
        node = group["node"].to_numpy()
        found = links > 0
        return pd.DataFrame({"src": node[found], "dst": node[label[found]], "links": links[found]})

    found = materialize(
        dealt.groupBy("cell", "low", "high").applyInPandas(compare, "src long, dst long, links long")
    )
    nodes = distinct.select("node", "first_id", "copies")
    named = connected_components(nodes.select("node"), found.select("src", "dst"))
    named = nodes.join(named, "node").join(
        found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links")), "node", "left"
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(
        named.join(smallest, "component").select(
            "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        )
    )
    return (
        rows.select("vec_id", "node")
        .join(named, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )

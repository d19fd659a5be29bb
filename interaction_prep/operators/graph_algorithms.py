"""Iterative graph algorithms over edge tables: connected components, PageRank, label
propagation, random walks, and the k-core of a bipartite interaction graph.

A step is a join of edge rows with the current node state and an aggregate per node.
Where a step reads the previous state only once, several steps chain into one job;
between jobs the state is checkpointed, so lineage stays short and a lost executor costs
at most those steps. Only one small summary per check (a change count, a residual or a
size) reaches the driver, and no node's neighbour list is ever held in one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.functions.draws import uniform_below
from interaction_prep.session import materialize

CHECKPOINT_EVERY = 5


def both_directions(edges: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Undirected edges as ``(src, dst)`` rows listed from both ends."""
    e = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with the smallest node of each component as its label.

    Large-star and small-star steps in turn: each links every node to the smallest node it can
    see, first among its larger neighbours, then among its smaller ones. Long paths fold up in a
    few steps, and the loop ends when a step changes no link, so every component is complete.
    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``, listed from one or both
    ends. A node without edges is its own component.
    """
    links = materialize(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    state = None
    while (new := _link_state(links)) != state:
        state = new
        ends = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        seen = ends.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = (
            ends.where("low > high")
            .join(seen, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots, "high")
        links = materialize(
            small.select("high", F.col("root").alias("low"))
            .unionByName(small.where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low")))
            .distinct()
        )
    return nodes.join(links, nodes["node"] == links["high"], "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _link_state(links: DataFrame):
    """A count and checksum that change whenever the set of links does."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    steps_per_check: int = 10,
) -> DataFrame:
    """``(node, rank)``: PageRank over an undirected, unweighted graph.

    r(v) = (1 - d) / N + d * (sum over neighbours u of r(u) / deg(u) + D / N), where D is
    the rank held by the nodes without edges. Those nodes have no neighbours, so at the
    fixed point they all hold the same rank x = ((1 - d) / N) / (1 - d * n0 / N) for n0
    of them, and D = n0 * x is a constant.

    Each step joins the weighted edge table (``src``, ``dst``, ``1 / deg(src)``) with the
    current ranks and sums per destination: the previous ranks are read once, so
    ``steps_per_check`` steps chain into one job, and no node's neighbour list is ever
    held in one value. Iteration stops once the largest relative change of a step falls
    below ``tolerance``; the remaining error is then below ``tolerance * d / (1 - d)``.
    ``edges`` lists every edge from both ends as ``(src, dst)``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    pairs = edges.select("src", "dst").distinct()
    degrees = pairs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    weighted = materialize(
        pairs.join(degrees.withColumnRenamed("node", "src"), "src").select(
            "src", "dst", (1.0 / F.col("deg")).alias("w")
        )
    )
    linked = degrees.select("node")
    isolated_nodes = nodes.select("node").join(linked, "node", "left_anti")
    isolated = isolated_nodes.count()
    teleport = (1.0 - damping) / n
    isolated_rank = teleport / (1.0 - damping * isolated / n)
    constant = teleport + damping * isolated * isolated_rank / n

    def step(ranks: DataFrame) -> DataFrame:
        return (
            weighted.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(constant) + F.lit(damping) * F.sum(F.col("rank") * F.col("w"))).alias("rank"))
        )

    ranks = materialize(linked.select("node", F.lit(1.0 / n).alias("rank")))
    while True:
        current = ranks
        for _ in range(steps_per_check - 1):
            current = step(current)
        before = materialize(current)
        after = materialize(step(before))
        delta = (
            after.join(before.withColumnRenamed("rank", "_prev"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("_prev")))
            .first()[0]
        )
        ranks = after
        if delta is None or delta < tolerance:
            break
    ranks = ranks.unionByName(isolated_nodes.select("node", F.lit(isolated_rank).alias("rank")))
    # The iterates converge to a distribution; one division removes the residual drift of
    # the total left by stopping early.
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def label_propagation(nodes: DataFrame, edges: DataFrame, seed: int = settings.DEFAULT_SEED) -> DataFrame:
    """``(node, community)`` by label propagation, run until no node wants another label.

    Every node starts with its own label and adopts the one most frequent among its neighbours; it
    keeps its label when that is among the most frequent, else ties go to the smaller label. In
    each round a seeded half of the nodes moves, so neighbours do not swap labels for ever.
    Isolated nodes keep their own.
    """
    pairs = materialize(edges.where("src <> dst").select("src", "dst").distinct())
    linked = pairs.select(F.col("src").alias("node")).distinct()
    isolated = nodes.select("node").join(linked, "node", "left_anti")
    labels = materialize(linked.select("node", F.col("node").alias("label")))
    turn, unsettled = 0, True
    while unsettled:
        votes = (
            pairs.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"), F.col("label").alias("_offer"))
            .agg(F.count(F.lit(1)).alias("_votes"))
        )
        own = F.col("_offer") == F.col("label")
        best = (
            votes.join(labels, "node")
            .groupBy("node", "label")
            .agg(F.max(F.struct("_votes", own.alias("_own"), (-F.col("_offer")).alias("_neg"))).alias("_best"))
        )
        moves = F.pmod(F.xxhash64("node", F.lit(seed), F.lit(turn)), F.lit(2)) == 0
        offer = -F.col("_best._neg")
        state = materialize(
            best.select("node", "label", offer.alias("_offer"), moves.alias("_moves"))
        )
        unsettled = not state.where("_offer <> label").isEmpty()
        labels = state.select("node", F.expr("IF(_moves, _offer, label)").alias("label"))
        turn += 1
    return labels.unionByName(isolated.select("node", F.col("node").alias("label"))).select(
        "node", F.col("label").alias("community")
    )


def _positioned(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Degrees ``(_at, _deg)`` and neighbour rows ``(_at, _pos, _next)`` of an adjacency.

    A walk step looks up one neighbour row by (node, position); a hub's neighbour list is
    spread over many rows and keys instead of being copied into every walk that reaches it.
    """
    degrees = adjacency.select(F.col("node").alias("_at"), F.size("neighbors").alias("_deg")).where(
        F.col("_deg") > 0
    )
    rows = adjacency.select(F.col("node").alias("_at"), F.posexplode("neighbors").alias("_pos", "_next"))
    return degrees, rows


def _step(walks: DataFrame, degrees: DataFrame, rows: DataFrame, seed: int, salt: int) -> DataFrame:
    """Move every walk to a neighbour picked by a hash of seed, walk and step; a walk at a
    node without neighbours gets a NULL next node."""
    picked = walks.join(degrees, "_at", "left").withColumn(
        "_pos", uniform_below(seed, F.col("_deg"), F.col("walk_id"), F.lit(salt))
    )
    return picked.join(rows, ["_at", "_pos"], "left").drop("_deg", "_pos")


def _walk_starts(nodes: DataFrame, walks_per_node: int) -> DataFrame:
    return nodes.select(
        F.col("node").alias("start_node"),
        F.explode(F.sequence(F.lit(0), F.lit(walks_per_node - 1))).alias("_w"),
    ).select(
        F.concat_ws(":", F.col("start_node").cast("string"), F.col("_w").cast("string")).alias("walk_id"),
        "start_node",
        F.col("start_node").alias("_at"),
        F.array(F.col("start_node")).alias("path"),
    )


def _extend(walks: DataFrame) -> DataFrame:
    """Append the next node to the path and move there; stopped walks stay put."""
    return walks.select(
        "walk_id",
        "start_node",
        F.coalesce("_next", "_at").alias("_at"),
        F.when(F.col("_next").isNotNull(), F.concat("path", F.array("_next"))).otherwise(F.col("path")).alias("path"),
    )


def random_walks(
    adjacency: DataFrame,
    length: int = 10,
    walks_per_node: int = 2,
    seed: int = settings.DEFAULT_SEED,
) -> DataFrame:
    """``(walk_id, start_node, path)``: seeded uniform random walks over ``(node, neighbors)``.

    Every node with neighbours starts ``walks_per_node`` walks of up to ``length`` nodes;
    each step moves to a neighbour chosen by a hash of the seed, walk and step, so walks
    are repeatable. A walk that reaches a node without neighbours stops there.
    """
    adjacency = materialize(adjacency.select("node", "neighbors"))
    degrees, rows = _positioned(adjacency)
    walks = materialize(_walk_starts(adjacency.where(F.size("neighbors") > 0), walks_per_node))
    for step in range(1, length):
        walks = _extend(_step(walks, degrees, rows, seed, step))
        if step % CHECKPOINT_EVERY == 0:
            walks = materialize(walks)
    return walks.select("walk_id", "start_node", "path")


def bipartite_walks(
    edges: DataFrame,
    left: str,
    right: str,
    length: int = 10,
    walks_per_node: int = 2,
    seed: int = settings.DEFAULT_SEED,
) -> DataFrame:
    """Random walks between ``left`` nodes through shared ``right`` nodes.

    Each step moves from a left node to a random right neighbour and on to a random left
    neighbour of that, so a walk over customers passes through products they reviewed.
    The cost is linear in the edges: the left-left graph, quadratic in a popular right
    node's degree, is never built. Paths hold the left nodes only.
    """
    e = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).distinct()
    # A left node picks among right neighbours that have someone else to go on to.
    sizes = e.groupBy("_r").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    shared = e.join(sizes, "_r")
    out = Window.partitionBy("_l").orderBy("_r")
    back = Window.partitionBy("_r").orderBy("_l")
    hops = materialize(
        shared.withColumns(
            {"_out": F.row_number().over(out) - 1, "_place": F.row_number().over(back) - 1}
        )
    )
    degrees = materialize(hops.groupBy(F.col("_l").alias("_at")).agg(F.count(F.lit(1)).alias("_deg")))
    leave = hops.select(F.col("_l").alias("_at"), F.col("_out").alias("_pos"), "_r", "_size", "_place")
    enter = hops.select("_r", F.col("_place").alias("_to"), F.col("_l").alias("_next"))
    walks = materialize(_walk_starts(e.select(F.col("_l").alias("node")).distinct(), walks_per_node))
    for step in range(1, length):
        chosen = uniform_below(seed, F.col("_deg"), F.col("walk_id"), F.lit(2 * step))
        other = uniform_below(seed, F.col("_size") - 1, F.col("walk_id"), F.lit(2 * step + 1))
        walks = _extend(
            walks.join(degrees, "_at", "left")
            .withColumn("_pos", chosen)
            .join(leave, ["_at", "_pos"], "left")
            .withColumn("_to", other + (other >= F.col("_place")).cast("int"))
            .join(enter, ["_r", "_to"], "left")
        )
        if step % CHECKPOINT_EVERY == 0:
            walks = materialize(walks)
    return walks.select("walk_id", "start_node", "path")


def k_core(pairs: DataFrame, k_left: int, k_right: int, left: str, right: str) -> DataFrame:
    """The largest subset of distinct ``(left, right)`` pairs in which every left key has
    at least ``k_left`` partners and every right key at least ``k_right``.

    Each round removes the pairs whose keys fall short and is checkpointed; rounds stop
    when one removes nothing. The result is unique because pruning only ever removes
    pairs that no valid subset can keep.
    """
    current = materialize(pairs.select(left, right).distinct())
    size = current.count()
    while size > 0:
        ok_left = current.groupBy(left).agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") >= k_left
        ).select(left)
        ok_right = current.groupBy(right).agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") >= k_right
        ).select(right)
        kept = materialize(current.join(ok_left, left, "left_semi").join(ok_right, right, "left_semi"))
        new_size = kept.count()
        current = kept
        if new_size == size:
            break
        size = new_size
    return current.select(left, right)

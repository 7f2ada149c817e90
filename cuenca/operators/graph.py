"""Iterative graph operators on DataFrames.

Both operators keep the node and edge tables distributed and iterate with
joins and aggregations; every few rounds the current state is written as a
Parquet table in the session's shared folder and read back, so the plan and
lineage stay short, a lost executor recomputes at most those few rounds, and
size estimates restart from the real file sizes each time (checkpoints would
carry estimates forward and compound them through the loop's joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.sources.workspace import materialize

# Folder (below the shared work folder) holding the state written between rounds.
STATE = "graph_state"


def _any(df: DataFrame, condition) -> bool:
    """True when some row meets ``condition`` (reads at most one matching row)."""
    return df.where(condition).limit(1).count() > 0


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 10_000) -> DataFrame:
    """Label each node with the smallest node of its component; add the component size.

    Links have no direction; a link from a node to itself still makes it a node.
    Each round lowers every label to the smallest label among its neighbours,
    then follows label pointers (a node takes its label's label) until no label
    changes, which halves the remaining distance per step, so even long chains
    settle in few rounds. Every step is written to the shared folder and carries
    the label it started from, so each convergence test is a filter on that small
    table rather than a join. Rounds continue until nothing changes; exceeding
    ``max_rounds`` raises instead of returning unsettled labels. Returns
    ``node, component, size``.
    """
    pairs = links.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    edges = materialize(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), STATE, "edges")
    labels = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed("a", "node")
    labels = materialize(labels, STATE, "labels")
    for _ in range(max_rounds):
        neighbour_min = (
            edges.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
        )
        current = materialize(
            labels.join(neighbour_min, labels.node == neighbour_min.a, "left").select(
                "node",
                F.least("label", F.coalesce("nl", "label")).alias("label"),
                F.col("label").alias("round_start"),
            ),
            STATE,
            "labels",
        )
        while True:
            targets = current.select(F.col("node").alias("j_node"), F.col("label").alias("j_label"))
            jumped = materialize(
                current.join(targets, F.col("label") == F.col("j_node"), "left").select(
                    "node",
                    F.least("label", F.coalesce("j_label", "label")).alias("label"),
                    F.col("label").alias("before"),
                    "round_start",
                ),
                STATE,
                "labels",
            )
            current = jumped.drop("before")
            if not _any(jumped, F.col("label") != F.col("before")):
                break
        labels = current.drop("round_start")
        if not _any(current, F.col("label") != F.col("round_start")):
            break
    else:
        raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 500,
    rounds_per_checkpoint: int = 10,
) -> DataFrame:
    """PageRank where each edge carries a weight; returns ``node, rank`` summing to 1.

    The ranks solve ``r(v) = (1-d)/N + d * (sum over u->v of r(u) * w(u,v) / W(u) + D/N)``
    with ``W(u)`` the weight leaving ``u`` and ``D`` the rank held by nodes
    without out-edges. Because the dangling term adds the same amount to every
    node, the solution is proportional to that of ``s = (1-d)/N + d * M s``
    (without the term); rounds iterate the latter, which needs no global sum per
    round, and the result is scaled to sum 1 at the end. Each round is one join
    and one aggregation; every ``rounds_per_checkpoint`` rounds the ranks are
    checkpointed and the L1 change since the previous checkpoint is tested
    against ``tol``.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t"), F.col(weight).cast("double").alias("w"))
    nodes = materialize(e.select(F.col("s").alias("node")).union(e.select(F.col("t").alias("node"))).distinct(), STATE, "nodes")
    n_nodes = nodes.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_weight = e.groupBy("s").agg(F.sum("w").alias("w_out"))
    transition = materialize(
        e.join(out_weight, "s").select("s", "t", (F.col("w") / F.col("w_out")).alias("p")), STATE, "transition"
    )
    base = F.lit((1.0 - damping) / n_nodes)

    def step(r: DataFrame) -> DataFrame:
        flow = transition.join(r.select(F.col("node").alias("s"), "rank"), "s").groupBy("t").agg(
            F.sum(F.col("rank") * F.col("p")).alias("flow")
        )
        return nodes.join(flow, nodes.node == flow.t, "left").select(
            "node", (base + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("rank")
        )

    ranks = materialize(nodes.select("node", F.lit(1.0 / n_nodes).alias("rank")), STATE, "ranks")
    done = 0
    while done < max_iter:
        current = ranks
        for _ in range(rounds_per_checkpoint):
            current = step(current)
        current = materialize(current, STATE, "ranks")
        done += rounds_per_checkpoint
        change = (
            current.alias("c").join(ranks.alias("p"), "node")
            .agg(F.sum(F.abs(F.col("c.rank") - F.col("p.rank"))))
            .first()[0]
        )
        ranks = current
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} rounds")
    total = ranks.select(F.sum("rank")).scalar()
    return ranks.select("node", (F.col("rank") / total).alias("rank"))


def shortest_distances(edges: DataFrame, src: str = "src", dst: str = "dst", length: str = "length", max_rounds: int = 10_000) -> DataFrame:
    """Length of the shortest directed way between every two different nodes that are connected.

    Lengths are positive. Each round extends the distances that the last round improved by one
    edge and keeps the smallest per pair, so the number of rounds is that of the edges on the longest of the
    shortest ways. The result has a row per connected pair: suited to networks whose nodes,
    unlike the rows behind them, are few. Returns ``src, dst, length``.
    """
    steps = edges.where(F.col(src) != F.col(dst)).groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.min(length).alias("length"))
    steps = materialize(steps, STATE, "steps")
    onward = steps.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("length").alias("more"))
    known = steps.withColumn("improved", F.lit(True))
    for _ in range(max_rounds):
        longer = known.where("improved").join(onward, "dst").where("src <> end").select("src", F.col("end").alias("dst"), (F.col("length") + F.col("more")).alias("length"))
        best = known.select("src", "dst", "length", F.col("length").alias("before")).unionByName(longer.withColumn("before", F.lit(None).cast("double")))
        best = best.groupBy("src", "dst").agg(F.min("length").alias("length"), F.min("before").alias("before"))
        improved = F.col("before").isNull() | (F.col("length") < F.col("before"))
        known = materialize(best.select("src", "dst", "length", improved.alias("improved")), STATE, "distances")
        if not _any(known, F.col("improved")):
            return known.drop("improved")
    raise RuntimeError(f"shortest ways did not settle within {max_rounds} rounds")

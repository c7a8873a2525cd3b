"""Graph algorithms as iterated DataFrame joins and aggregations.

Each round is a distributed join plus a grouped aggregation; the Python
loop only decides when to stop, from one small aggregate per round. Lineage
is cut with ``checkpoint()`` into the shared checkpoint folder
(``spark.checkpoint.dir``), so a lost executor recomputes at most a few
rounds and plans stay small.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.session import checkpoint_root


def _cut(df: DataFrame, round_no: int, every: int = 1) -> DataFrame:
    """Checkpoint ``df`` (eagerly) every ``every`` rounds; round 0 always.

    A round that reads the previous result twice doubles the plan, so such
    loops cut every round or two; a round that reads it once grows the plan
    by one step and can go longer between cuts.
    """
    if round_no % every == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def shuffled_join(left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """Join by shuffling both sides, however small one of them is.

    A broadcast passes through the driver. One is cheap, but a loop would send
    the driver a side of the size of its graph in every round.
    """
    return left.join(right.hint("merge"), on, how)


def connected_components(members: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """Components of a bipartite graph between nodes and the values that link them.

    ``members`` has one row per (node, link value). Nodes sharing a link
    value are connected, transitively. Linking through the values rather than
    emitting node pairs keeps the graph linear in the input even when one
    value is shared by a large share of nodes. Returns (node, component),
    the component being the smallest node id in it.

    Each round propagates the smallest label node -> link -> node, then
    jumps pointers (a node takes the label of its label's node), which
    shortens long chains geometrically.
    """
    edges = members.select(F.col(node).alias("n"), F.col(link).alias("v")).where(
        F.col("n").isNotNull() & F.col("v").isNotNull()
    ).distinct()
    edges = _cut(edges, 0)
    labels = members.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct().withColumn(
        "label", F.col("n")
    )
    for round_no in count(1):  # labels only ever fall, so this ends
        by_value = shuffled_join(edges, labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        via_values = shuffled_join(edges, by_value, "v").groupBy("n").agg(F.min("vl").alias("nl"))
        step = shuffled_join(labels, via_values, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        parent = step.select(F.col("n").alias("pn"), F.col("label").alias("pl"))
        jumped = shuffled_join(step, parent, step["label"] == parent["pn"], "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label")
        )
        jumped = _cut(jumped, round_no, 1)
        changed = shuffled_join(jumped, labels.withColumnRenamed("label", "old"), "n").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


#: A node is crowded when it holds more than this share of all rows, so at most a thousand are.
CROWDED_SHARE = 1000
#: Fewer rows than this fit any task and are never split.
LEAST_CROWDED = 5_000


def crowded_size(total: int) -> int:
    """Rows above which a key is crowded, of ``total`` rows."""
    return max(LEAST_CROWDED, total // CROWDED_SHARE)


def join_per_key(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """Join one row per ``key`` to many, without gathering a crowded key in one task.

    ``values`` has a column ``size``, the rows of its key, and ``total`` is the
    number of all rows. Keys with over a thousandth of them are fewer than a
    thousand, so their values are broadcast and their rows stay where they are.
    """
    limit = crowded_size(total)
    names = [c for c in values.columns if c not in (key, "size")]
    if total <= limit:
        return rows.join(values.drop("size"), key)
    crowded = values.where(F.col("size") > limit).drop("size")
    known = rows.join(F.broadcast(crowded.select(F.col(key).alias("_crowded"), F.struct(*names).alias("_value"))), F.col(key) == F.col("_crowded"), "left")
    here = known.where("_crowded is not null").select(*rows.columns, *[F.col(f"_value.{n}").alias(n) for n in names])
    there = known.where("_crowded is null").select(*rows.columns).join(values.where(F.col("size") <= limit).drop("size"), key)
    return here.unionByName(there)


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of a graph of plain links, by star contraction.

    Each round hangs every node's larger neighbours on the smallest node it
    knows, then does the same for its smaller ones. Links never outgrow the
    input, and after a few rounds each group is a star around its smallest
    node: then no node with a smaller neighbour has another one, and the loop
    ends. Rows with a NULL end are ignored. Returns (node, group), one row per
    linked node, from a checkpoint; a node linked only with itself is a group
    of its own.
    """
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = _cut(pairs.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), 0)
    while True:
        ends = edges.selectExpr("inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))")
        nodes = _cut(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count(F.lit(1)).alias("size")), 0)
        total, busiest, loose = nodes.agg(F.sum("size"), F.max("size"), F.count_if(F.expr("least < node AND size > 1"))).first()
        if not loose:
            return nodes.select("node", F.col("least").alias("group"))
        # No step gives a node more rows than it has ends, so without a crowded node plain joins do.
        spread = total if busiest > crowded_size(total) else 0
        hung = join_per_key(edges.select(F.col("low").alias("node"), "high"), nodes, "node", spread)
        large = _cut(hung.select("high", F.col("least").alias("low")), 0)
        smallest = large.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("size"))
        moved = join_per_key(large, smallest, "high", spread)
        edges = _cut(moved.selectExpr("inline(array(struct(high, least AS low), struct(if(low > least, low, high) AS high, least AS low)))").distinct(), 0)


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
    + dangling mass / N), where the dangling mass is the rank of nodes
    without out-edges, a number computed from the previous ranks. Plans are
    cut in every round: each task reports on all steps of its plan to the
    driver, which adds up over a hundred rounds. Stops when the L1 change of
    a round is below ``tol`` (checked every ``check_every`` rounds).
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("ow"))
    e = _cut(shuffled_join(e, out_w, "s").select("s", "t", (F.col("w") / F.col("ow")).alias("p")), 0)
    nodes = e.select(F.col("s").alias("n")).union(e.select(F.col("t").alias("n"))).distinct()
    has_out = out_w.select(F.col("s").alias("n"), F.lit(True).alias("has_out"))
    nodes = _cut(shuffled_join(nodes, has_out, "n", "left"), 0)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select(F.col("n").alias("node"), F.lit(0.0).alias("rank"))
    # Both are kept dealt and sorted by node, so a round shuffles only the shares it hands on.
    parts = int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = e.repartition(parts, "s").sortWithinPartitions("s").persist()
    nodes = nodes.repartition(parts, "n").sortWithinPartitions("n").persist()
    base = (1.0 - damping) / n_nodes
    ranks = nodes.select("n", "has_out", F.lit(1.0 / n_nodes).alias("r"))
    for round_no in range(1, max_rounds + 1):
        dangling = ranks.where(F.col("has_out").isNull()).agg(F.sum("r")).first()[0] or 0.0
        contrib = shuffled_join(e, ranks.select(F.col("n").alias("s"), "r"), "s").groupBy(F.col("t").alias("n")).agg(
            F.sum(F.col("r") * F.col("p")).alias("c")
        )
        new = shuffled_join(nodes, contrib, "n", "left").select(
            "n", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n_nodes))).alias("r"),
        )
        new = _cut(new, round_no)
        done = False
        if round_no % check_every == 0:
            delta = shuffled_join(new, ranks.select("n", F.col("r").alias("old")), "n").agg(
                F.sum(F.abs(F.col("r") - F.col("old")))
            ).first()[0] or 0.0
            done = delta < tol
        ranks = new
        if done:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    e.unpersist()
    nodes.unpersist()
    return ranks.select(F.col("n").alias("node"), F.col("r").alias("rank"))


def follow_pointers(pointers: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Root and depth of every node in a forest of parent pointers, by pointer doubling.

    ``pointers`` has one row per node with its parent, or NULL for a root; a
    parent that is not a node is treated as NULL. Each round a node jumps to
    its ancestor's ancestor, so a chain of length L needs log2(L) rounds.
    After ceil(log2(N)) + 1 rounds every chain that ends in a root has
    reached it; nodes still pointing at a non-root lie on or lead into a
    cycle and get NULL root and depth. Returns (node, root, depth).
    """
    p = pointers.select(F.col(node).alias("n"), F.col(parent).alias("par")).where(F.col("n").isNotNull())
    known = p.select(F.col("n").alias("k"))
    state = shuffled_join(p, known, p["par"] == known["k"], "left").select(
        "n",
        F.when(F.col("k").isNotNull(), F.col("par")).otherwise(F.col("n")).alias("anc"),
        F.when(F.col("k").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
    )
    state = _cut(state, 0)
    roots = _cut(state.where(F.col("dist") == 0).select(F.col("n").alias("r")), 0)
    n_nodes = state.count()
    rounds = math.ceil(math.log2(max(n_nodes, 2))) + 1
    for round_no in range(1, rounds + 1):
        up = state.select(F.col("n").alias("a"), F.col("anc").alias("a_anc"), F.col("dist").alias("a_dist"))
        state = shuffled_join(state, up, state["anc"] == up["a"], "left").select(
            "n",
            F.coalesce(F.col("a_anc"), F.col("anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("a_dist"), F.lit(0))).alias("dist"),
        )
        state = _cut(state, round_no, 2)
        pending = shuffled_join(state, roots, state["anc"] == roots["r"], "left_anti").limit(1).count()
        if pending == 0:
            break
    return shuffled_join(state, roots, state["anc"] == roots["r"], "left").select(
        F.col("n").alias(node),
        F.col("r").alias("root"),
        F.when(F.col("r").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    )

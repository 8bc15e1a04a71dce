"""Graph algorithms over an edge list (``src``, ``dst``).

Every loop runs to convergence, with no depth limit. Each iteration contracts the graph or adds
shortcut edges, so a long path needs far fewer iterations than it has edges. Each iteration is
checkpointed to the shared directory. High-degree nodes only pass through aggregates that support
partial aggregation and joins that adaptive query execution can split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loadtally.operators.skew import lookup_join
from loadtally.sources.workspace import checkpoint_and_measure

# Shortcuts never give a node more edges than the square of this, unless it had more to begin with.
_NARROW_THRESHOLD = 8
_REACHABILITY_SKETCH_SIZE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every bigint node connected to another, ignoring edge direction.

    ``component`` is the id of a node in the component. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every node merges into the neighbour with the lowest hash until no edges remain.
    """
    src, dst = col("src"), col("dst")
    contractions = []
    while True:
        undirected = edges.filter(src != dst).select(
            least(src, dst), greatest(src, dst)
        )
        edges, num_edges = checkpoint_and_measure(
            undirected.toDF("src", "dst").distinct()
        )
        if not num_edges:
            break
        # Reseeding breaks up long paths. Reusing a seed for a few iterations lets a hub absorb all its leaves.
        seed = len(contractions) // 3
        min_endpoint = when(
            _hash_rank(src, seed) < _hash_rank(dst, seed), src
        ).otherwise(dst)
        representatives = (
            edges.select(
                explode(array(src, dst)).alias("node"), min_endpoint.alias("leader")
            )
            .groupBy("node")
            .agg(min_by("leader", _hash_rank(col("leader"), seed)).alias("component"))
        )
        contractions.append(representatives)
        edges = (
            _join_endpoint_labels(edges, representatives)
            .select("src_label", "dst_label")
            .toDF("src", "dst")
        )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        resolved = lookup_join(
            representatives, components.toDF("component", "final"), ["component"]
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (``src``, ``dst``, ``hops``) for the shortest path between each reachable pair of distinct nodes.

    Uses path doubling: once all paths of up to ``max_hops`` are known, any path up to twice as long
    is a path of exactly ``max_hops`` followed by a known one.
    """
    not_self_loop = col("src") != col("dst")
    paths, frontier_size = checkpoint_and_measure(
        edges.filter(not_self_loop).distinct().withColumn("hops", lit(1))
    )
    max_hops = 1
    while frontier_size:
        prefixes = paths.filter(col("hops") == max_hops).select(
            "src", col("dst").alias("via")
        )
        suffixes = paths.select(
            col("src").alias("via"), "dst", (col("hops") + max_hops).alias("hops")
        )
        extended = prefixes.join(suffixes, "via").filter(not_self_loop).drop("via")
        shortest = (
            paths.unionByName(extended)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
        paths, frontier_size = checkpoint_and_measure(
            shortest, count_if(col("hops") == max_hops)
        )
    return paths


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``length``): the maximum total ``length`` of any path ending at each node.

    An edge with a null ``src`` sets its node's initial offset. Nodes on or downstream of a cycle have
    no longest path and are excluded.

    A node is resolved and removed from the graph once its offset is its only incoming edge. Each
    iteration replaces edges with shortcuts from the predecessors of their source (pointer jumping). This
    applies where the source has one predecessor, which halves every linear chain, and between nodes of
    low in-degree, which lets a branching subgraph advance a dozen or more levels per iteration.
    """
    length = col("length")
    has_src = col("src").isNotNull()
    zero_offsets = edges.select(
        explode(array("src", "dst")).alias("dst"), lit(0).alias("length")
    )
    # Iterate with floating-point lengths, because they grow exponentially on a cycle.
    candidates = edges.unionByName(zero_offsets, allowMissingColumns=True).filter(
        col("dst").isNotNull()
    )
    candidates = candidates.withColumn("length", length.cast("double"))
    # A node's offset sorts first. One edge beyond the threshold is enough to detect a high in-degree.
    edge_rank = row_number().over(Window.partitionBy("dst").orderBy("src"))
    in_degree = size("ways") - 1
    can_shortcut = has_src & (
        (in_degree <= 1) | (greatest(in_degree, col("rivals")) <= _NARROW_THRESHOLD)
    )
    shortcuts = transform(
        "ways",
        lambda edge: _build_edge_struct(
            edge["src"], col("dst"), edge["length"] + length, True
        ),
    )
    rewired = when(can_shortcut, shortcuts).otherwise(
        array(_build_edge_struct(col("src"), col("dst"), length, True))
    )
    # Keep a resolved node with outgoing edges for one more iteration, as new shortcuts may start from it.
    offset_edge = _build_edge_struct(
        lit(None), col("src"), col("ways")[0]["length"], False
    )
    next_edges = when(in_degree == 0, concat(rewired, array(offset_edge))).otherwise(
        rewired
    )

    snapshots = []
    prev_num_active = None
    candidates = candidates.withColumn("was_open", lit(True))
    metrics = array(count("src"), count_if(col("was_open") & ~has_src))
    while True:
        longest = candidates.groupBy("dst", "src").agg(
            *(F.max(name).alias(name) for name in ("length", "was_open"))
        )
        edges, (num_edges, num_active) = checkpoint_and_measure(longest, metrics)
        snapshots.append(edges.withColumn("pass", lit(len(snapshots))))
        if not num_edges or num_active == prev_num_active:
            break
        prev_num_active = num_active
        in_edges = edges.withColumn("turn", edge_rank).filter(
            col("turn") <= _NARROW_THRESHOLD + 2
        )
        in_edges = in_edges.groupBy("dst").agg(
            collect_list(struct("src", "length")).alias("ways")
        )
        pending = lookup_join(
            edges, in_edges.select("dst", in_degree.alias("rivals")), ["dst"]
        ).filter("rivals > 0")
        candidates = lookup_join(
            pending, in_edges.withColumnRenamed("dst", "src"), ["src"]
        ).select(inline(next_edges))

    states = reduce(DataFrame.union, snapshots).groupBy("dst", "pass")
    node_stats = states.agg(count("src").alias("links"), F.max(length).alias("length"))
    return (
        node_stats.filter("links = 0")
        .select(col("dst").alias("node"), length.cast("bigint"))
        .distinct()
    )


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges that lie on a cycle.

    Each node is labelled with its few lowest-ranked ancestors and descendants. Both endpoints of a
    cycle edge have the same label, so other edges are dropped. If the two lists share a node, the
    edge is on a cycle through that node. Unresolved edges go on to the next iteration.
    """
    src, dst = col("src"), col("dst")
    pending, num_pending = checkpoint_and_measure(
        edges.select(src, dst).distinct(), count_if(src != dst)
    )
    cycle_edges = pending.filter(src == dst)
    while num_pending:
        candidates = _join_endpoint_labels(
            pending.filter(src != dst),
            _compute_reachability_labels(pending, seed=num_pending),
        )
        is_on_cycle = arrays_overlap(
            "src_label.ancestors", "src_label.descendants"
        ).alias("closed")
        candidates = candidates.filter("src_label = dst_label").select(
            src, dst, is_on_cycle
        )
        candidates, num_pending = checkpoint_and_measure(
            candidates, count_if(~col("closed"))
        )
        cycle_edges = cycle_edges.union(candidates.filter("closed").select(src, dst))
        pending = candidates.filter("NOT closed").select(src, dst)
    return cycle_edges


def _build_edge_struct(
    src: Column, dst: Column, length: Column, was_active: bool
) -> Column:
    return struct(
        src.alias("src"),
        dst.alias("dst"),
        length.alias("length"),
        lit(was_active).alias("was_open"),
    )


def _compute_reachability_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with bottom-k sketches of its ``ancestors`` and ``descendants``, including itself."""
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    rank = _hash_rank(col("src"), seed)
    position = dense_rank().over(
        Window.partitionBy("forward", "dst").orderBy(rank, "src")
    )
    # Sketches only grow or gain lower ranks, so the count or rank sum changes whenever any sketch does.
    checksum_expr = struct(count("*"), F.sum(rank.cast("decimal(20, 0)")))
    candidates = arcs.withColumn("src", explode(array("src", "dst")))
    prev_checksum = None
    while True:
        bottom_k = (
            candidates.withColumn("place", position)
            .filter(col("place") <= _REACHABILITY_SKETCH_SIZE)
            .drop("place")
            .distinct()
        )
        sketches, checksum = checkpoint_and_measure(
            bottom_k, checksum_expr.cast("string")
        )
        if checksum == prev_checksum:
            break
        # Propagate sketches to each node from its neighbours and from the nodes in its own sketch.
        propagated = lookup_join(
            arcs.union(sketches),
            sketches.toDF("forward", "relative", "src"),
            ["forward", "src"],
            "inner",
        )
        candidates = sketches.union(propagated.select("forward", "relative", "dst"))
        prev_checksum = checksum
    ancestors = sort_array(collect_list(when(col("forward"), col("src")))).alias(
        "ancestors"
    )
    descendants = sort_array(collect_list(when(~col("forward"), col("src")))).alias(
        "descendants"
    )
    return sketches.groupBy("dst").agg(struct(ancestors, descendants).alias("label"))


def _hash_rank(node: Column, seed: int) -> Column:
    """Return a deterministic pseudo-random node rank, so that recomputed tasks produce the same result."""
    return xxhash64(lit(seed), node)


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of (node, label)."""
    labelled = lookup_join(edges, labels.toDF("src", "src_label"), ["src"])
    return lookup_join(labelled, labels.toDF("dst", "dst_label"), ["dst"])

"""Iterative graph algorithms over an edge DataFrame with ``source`` and ``target`` columns.

Each algorithm iterates until convergence. Every iteration shortens the remaining paths by a factor,
so a path of n edges takes about log n iterations. Each one ends in a `Snapshot`, which truncates
the lineage, survives executor loss and provides the count used to check convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_all
from evenkeel.operators.skew import lookup_join, many_to_many_join
from evenkeel.sources.scratch import Snapshot

# Path lengths around a cycle double on every iteration until they saturate at this value.
_INFINITE_DEPTH = 2**31 - 1


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each ``source``, every other ``target`` it reaches and the shortest ``distance``.

    Most nodes in a hierarchy are leaves with no incoming edges, so the closure is computed over
    the other nodes only. A final join prepends each direct edge to those paths.
    """
    source = F.col("source")
    target = F.col("target")
    distance = F.col("distance")
    direct_edges = Snapshot(edges.filter(source != target).distinct()).rows
    inner_nodes = Snapshot(direct_edges.select(target.alias("source")).distinct()).rows
    inner_paths = _closure_by_doubling(
        lookup_join(direct_edges, inner_nodes, ["source"], "semi")
    )
    prefixes = direct_edges.withColumnRenamed("target", "via")
    suffixes = inner_paths.withColumnRenamed("source", "via")
    extended = many_to_many_join(prefixes, suffixes, ["via"]).select(
        source, target, distance + 1
    )
    paths = direct_edges.select(source, target, F.lit(1).alias("distance")).union(
        extended
    )
    min_distance = F.min(distance).alias("distance")
    return paths.filter(source != target).groupBy(source, target).agg(min_distance)


def _closure_by_doubling(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of deduplicated edges with no self-loops.

    Once all distances up to n are known, any longer shortest path of up to 2n edges is a path of
    exactly n edges followed by a known path, so only paths of exactly n edges are extended.
    """
    source, target = F.col("source"), F.col("target")
    frontier = Snapshot(
        edges.withColumn("distance", F.lit(1)), longest=F.max("distance")
    )
    closure, hops = frontier.rows, 1
    while frontier.totals["longest"] == hops:
        prefixes = frontier.rows.filter(F.col("distance") == hops).select(
            source, target.alias("via")
        )
        suffixes = closure.withColumnRenamed("source", "via")
        extended = (
            many_to_many_join(prefixes, suffixes, ["via"])
            .filter(source != target)
            .groupBy(source, target)
            .agg((F.min("distance") + hops).alias("distance"))
        )
        new_paths = extended.join(closure, ["source", "target"], "anti")
        frontier = Snapshot(new_paths, longest=F.max("distance"))
        closure = closure.unionByName(frontier.rows)
        hops = 2 * hops
    return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``source``) to the smallest node in its connected component (``target``).

    Edges are treated as undirected, and the smallest nodes get no row of their own. Each iteration
    contracts neighbouring nodes and drops the resulting self-loops (Bögeholz et al., "In-database
    connected component analysis", 2020). Fully contracted components drop out and the others shrink
    by a factor, until no edges remain. Node ids may be of any orderable Spark type.
    """
    state = Snapshot(_to_undirected(edges))
    mappings = []
    while state.count:
        with state as previous:
            mapping = Snapshot(
                _contract_neighbours(previous.rows, step=len(mappings))
            ).rows
            relabelled = _relabel_endpoint(
                previous.rows, "source", mapping, probe=previous.rows
            )
            state = Snapshot(
                _to_undirected(
                    _relabel_endpoint(
                        relabelled, "target", mapping, probe=previous.rows
                    )
                )
            )
        mappings.append(mapping)
    components = mappings.pop() if mappings else state.rows
    for mapping in reversed(mappings):
        resolved = Snapshot(
            _relabel_endpoint(mapping, "target", components, probe=mapping)
        ).rows
        components = components.unionByName(resolved)
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = "source", "target"
    oriented = edges.select(F.greatest(*endpoints), F.least(*endpoints)).toDF(
        *endpoints
    )
    return oriented.filter(F.col("source") != F.col("target")).distinct()


def _contract_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map nodes that share a leader to the smallest node among them.

    A node's leader is the lowest-ranked of itself and its neighbours. The first iteration ranks by
    node id, which collapses typical star graphs in one pass. Each later iteration uses a new
    pseudorandom ranking, so that no ordering of the ids can keep a path long.
    """
    endpoints = "source", "target"
    ranks = (
        F.struct(
            (F.xxhash64(F.lit(step), endpoint) if step else F.lit(0)),
            F.col(endpoint).alias("node"),
        )
        for endpoint in endpoints
    )
    candidates = edges.select(F.explode(F.array(*endpoints)), F.least(*ranks)).toDF(
        "source", "leader"
    )
    leaders = candidates.groupBy("source").agg(F.min("leader").alias("leader"))
    min_nodes = leaders.groupBy("leader").agg(F.min("source").alias("target"))
    mapping = lookup_join(leaders, min_nodes, ["leader"], probe=candidates).drop(
        "leader"
    )
    return mapping.filter(F.col("source") != F.col("target"))


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, mapping: DataFrame, probe: DataFrame
) -> DataFrame:
    """Relabel one endpoint of each edge using ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        edges, mapping.toDF(endpoint, "merged"), [endpoint], "left", probe=probe
    )
    return joined.withColumn(endpoint, F.coalesce("merged", endpoint)).select(
        "source", "target"
    )


def dependency_depths(edges: DataFrame, max_new_edges: int = 64) -> DataFrame:
    """Return each node (``source``) with the length of the longest path from it (``depth``).

    Node ids must be strings. The depth is null for a node that reaches a cycle. Each iteration
    bypasses the nodes from `_select_bypass_nodes` and prunes nodes with no incoming edges left.
    Once the graph stops shrinking, depths are propagated back to the pruned nodes in reverse order.
    ``max_new_edges`` limits the edges added by bypassing one node; a node over the limit is
    deferred until its neighbours have been removed.
    """
    # A row with a target is an unresolved weighted edge. A row without one is a path found so far.
    endpoints = F.explode(F.array("source", "target")).alias("source")
    nodes = edges.select(endpoints, F.lit(0).alias("length"))
    states = [
        _with_degrees(
            union_all([nodes, edges.withColumn("length", F.lit(1))]).distinct()
        )
    ]
    while states[-1].totals["awaited_ends"]:
        inner_nodes = states[-1].rows.filter("entering > 0")
        bypass_rows = _select_bypass_nodes(inner_nodes, max_new_edges, len(states))
        states.append(_with_degrees(_bypass_nodes(inner_nodes, bypass_rows)))
    length = (
        F.when(F.col("leaving") > 0, _INFINITE_DEPTH)
        .otherwise(F.col("length"))
        .alias("length")
    )
    depths = (
        states.pop()
        .rows.filter(F.col("target").isNull())
        .select("source", "target", length)
    )
    for state in reversed(states):
        with state:
            pruned_depths = Snapshot(
                _bypass_nodes(state.rows.filter("entering = 0"), depths)
            )
        depths = depths.union(pruned_depths.rows)
    return depths.select(
        "source", F.nullif("length", F.lit(_INFINITE_DEPTH)).alias("depth")
    )


def _with_degrees(state: DataFrame) -> Snapshot:
    """Add the in-degree (``entering``) and out-degree (``leaving``) of each row's source node."""
    with Snapshot(state) as snapshot:
        endpoints = snapshot.rows.select(
            "target", F.posexplode(F.array("source", "target"))
        )
        degrees = endpoints.groupBy(F.col("col").alias("source")).agg(
            *(
                F.count(F.when(F.col("pos") == position, F.col("target"))).alias(name)
                for position, name in enumerate(["leaving", "entering"])
            )
        )
        referenced_sink_count = F.count_if(
            (F.col("leaving") == 0) & (F.col("entering") > 0)
        )
        return Snapshot(
            lookup_join(snapshot.rows, degrees, ["source"]),
            awaited_ends=referenced_sink_count,
        )


def _select_bypass_nodes(state: DataFrame, max_new_edges: int, step: int) -> DataFrame:
    """Return the rows of the nodes to bypass in this iteration.

    Selects all nodes with out-degree at most one, plus an independent set of the others: those that
    add fewer edges when bypassed than any neighbour. Ties are broken by a new hash each iteration.
    """
    new_edge_count = (F.col("entering") - 1) * (F.col("leaving") - 1)
    rank = F.struct(new_edge_count, F.xxhash64(F.lit(step), "source")).alias("rank")
    ranks = state.filter(F.col("target").isNull()).select(
        F.col("source").alias("target"), rank
    )
    edges = state.filter(F.col("target").isNotNull()).select(
        "source", "target", rank.alias("own")
    )
    costlier_node = F.when(F.col("own") < F.col("rank"), F.col("target")).otherwise(
        F.col("source")
    )
    excluded = (
        lookup_join(edges, ranks, ["target"])
        .select(costlier_node.alias("source"))
        .distinct()
    )
    branching = state.filter((F.col("leaving") > 1) & (new_edge_count <= max_new_edges))
    independent_set = lookup_join(branching, excluded, ["source"], "anti")
    return state.filter("leaving <= 1").unionByName(independent_set)


def _bypass_nodes(state: DataFrame, bypass_rows: DataFrame) -> DataFrame:
    """Replace each edge into a node of ``bypass_rows`` with that node's rows, adding the lengths."""
    next_hops = bypass_rows.select("source", F.struct("target", "length")).toDF(
        "target", "step"
    )
    joined = lookup_join(state, next_hops, ["target"], "left")
    target = F.when(F.col("step").isNull(), F.col("target")).otherwise(
        F.col("step.target")
    )
    length = F.coalesce(
        F.try_add("length", F.coalesce("step.length", F.lit(0))), F.lit(_INFINITE_DEPTH)
    )
    return joined.groupBy("source", target.alias("target")).agg(
        F.max(length).alias("length")
    )

"""Graph algorithms implemented as iterative joins.

Intermediate results are materialized to shared storage. This truncates lineage, tolerates
executor loss, and gives both sides of a join a known size, so it can be broadcast or else salted
to handle skew from hubs and giant components.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from latchwork.operators.union import union_all
from latchwork.plans.broadcast import is_broadcastable
from latchwork.plans.hot_keys import HotKeys, skew_join
from latchwork.plans.scratch import materialize

_EDGE_COLUMNS = ("node", "neighbour")
_PAGERANK_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``node``, ``neighbour``) with a ``component``.

    Each iteration contracts every node into the lowest-ranked node of its neighbourhood, until no
    edges remain. Nodes are ranked by hash, which keeps the number of iterations roughly
    logarithmic in component size, even for a long chain of ascending IDs.
    """
    label_maps = []
    while not label_maps or not edges.isEmpty():
        min_node = F.min(least(_with_hash_rank("node"), _with_hash_rank("neighbour")))[
            "id"
        ].alias("component")
        label_maps.append(
            materialize(
                _symmetrize_edges(edges).groupBy("node").agg(min_node), "merges"
            )
        )
        edges = materialize(_contract_edges(edges, label_maps[-1]), "edges")
    return reduce(_propagate_labels, reversed(label_maps))


def shared_hub_distances(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes that share a hub are neighbours.

    ``links`` has distinct (``node``, ``hub``) and ``origins`` distinct ``node``. Returns each
    reachable ``node`` with ``hops`` and the smallest ``origin`` at that distance. The search
    traverses the bipartite graph directly, so node pairs that share a hub are never generated.
    """
    links = materialize(links, "links")
    hot_nodes = HotKeys(links, ["node"])
    hot_hubs = HotKeys(links, ["hub"])
    min_origin = F.min("origin").alias("origin")
    frontiers = [materialize(origins.withColumn("origin", col("node")), "level")]
    while not frontiers[-1].isEmpty():
        frontier_links = hot_nodes.join(links, frontiers[-1], "inner", spread_by="hub")
        hubs = frontier_links.groupBy("hub").agg(min_origin)
        neighbours = hot_hubs.join(links, hubs, "inner", spread_by="node").groupBy(
            "node"
        )
        # In an undirected graph, any visited neighbour must be in one of the last two frontiers.
        unvisited = neighbours.agg(min_origin).join(
            union_all(frontiers[-2:]), "node", "left_anti"
        )
        frontiers.append(materialize(unvisited, "level"))
    return union_all(
        frontier.withColumn("hops", lit(hops))
        for hops, frontier in enumerate(frontiers)
    )


def personalized_pagerank(
    edges: DataFrame, sources: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on distinct undirected edges (``node``, ``neighbour``), restarting at ``sources``.

    Returns each ``node`` with its ``score``. Scores sum to 1, or are all 0 if no source is in
    the graph.
    """
    nodes, edges = _index_graph(materialize(edges, "edges"), sources)
    initial_score = when(
        col("is_source"), 1 / max(nodes.filter("is_source").count(), 1)
    ).otherwise(0.0)
    scores = nodes.select("node", initial_score.alias("score"), "degree")
    restart_scores = scores.withColumn("score", (1 - damping) * col("score"))
    hot_nodes = HotKeys(edges, ["node"])
    for iteration in range(iterations):
        if iteration and iteration % _PAGERANK_CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
        contribution = (damping * col("score") / col("degree")).alias("score")
        contributions = scores.filter(col("score") > 0).select("node", contribution)
        messages = hot_nodes.join(edges, contributions, "inner", spread_by="neighbour")
        scores = (
            messages.select(col("neighbour").alias("node"), "score")
            .unionByName(restart_scores, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("score").alias("score"), F.max("degree").alias("degree"))
        )
    return scores.join(nodes, "node").select(col("name").alias("node"), "score")


def _index_graph(edges: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and symmetrized edges with integer IDs, which are cheaper to shuffle."""
    source_flags = sources.select("node", lit(True).alias("is_source")).distinct()
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))
    named_nodes = degrees.join(source_flags, "node", "left").withColumnRenamed(
        "node", "name"
    )
    nodes = materialize(
        named_nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    return nodes, _symmetrize_edges(
        materialize(_relabel_edges(edges, nodes.select("name", "node")), "edges")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_hash_rank(name: str) -> Column:
    return struct(xxhash64(name).alias("rank"), col(name).alias("id"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge. ``labels`` has two columns: old ID, then new ID."""
    relabelled = edges.withColumn("edge", xxhash64(*_EDGE_COLUMNS))
    for endpoint in _EDGE_COLUMNS:
        lookup = labels.toDF(endpoint, "new")
        if is_broadcastable(lookup):
            joined = relabelled.join(broadcast(lookup), endpoint)
        else:
            joined = HotKeys(edges, [endpoint]).join(
                relabelled, lookup, "inner", spread_by="edge"
            )
        relabelled = joined.drop(endpoint).withColumnRenamed("new", endpoint)
    return relabelled.drop("edge")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the edges of the contracted graph, without self-loops or duplicates."""
    return (
        _relabel_edges(edges, labels)
        .filter(col("node") != col("neighbour"))
        .select(
            least(*_EDGE_COLUMNS).alias("node"),
            greatest(*_EDGE_COLUMNS).alias("neighbour"),
        )
        .distinct()
    )


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate the component labels of a later iteration to the nodes of the previous one."""
    final_labels = later.toDF("component", "final")
    joined = skew_join(earlier, final_labels, ["component"], "left", spread_by="node")
    resolved_labels = joined.select(
        "node", coalesce("final", "component").alias("component")
    )
    return materialize(resolved_labels, "labels")

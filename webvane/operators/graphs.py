"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, which keeps plans short and limits recomputation
after an executor loss to part of one iteration. High-degree nodes are salted or split into chunks.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup
from webvane.runtime import alternating_stage, checkpoint, checkpoint_with_metrics

LINKS_PER_CHUNK = 1000
ORDERED_CONTRACTIONS = 3


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve one (node, target) row per node to (node, end, hops) using pointer jumping.

    A path ends at a node that points to itself or has no row. If it enters a cycle, `end` and `hops`
    are null. Each iteration replaces a target with its own target, halving the remaining distance,
    so a chain of n hops takes log2(n) iterations.
    """
    pointers = checkpoint(pointers)
    is_self_loop = F.col("node") == F.col("target")
    paths = Lookup.of_stored(
        pointers.filter(~is_self_loop).select(
            "node", "target", F.lit(1).cast("long"), F.lit(False)
        )
    ).named("node", "target", "hops", "ended")

    # Each iteration resolves at least the unresolved path closest to its end. If none is resolved,
    # all remaining paths lead into cycles.
    num_unresolved = paths.row_count
    prev_unresolved = None
    materialize = alternating_stage(pointers.sparkSession)
    while num_unresolved not in (0, prev_unresolved):
        successors = paths.named("target", "next_target", "next_hops", "next_ended")
        extended_paths = successors.join(paths.rows, "target", "left").select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        progress = Observation()
        extended_paths = extended_paths.observe(
            progress, F.count_if(~F.col("ended")).alias("unfinished")
        )
        paths = Lookup.of(extended_paths, keep=materialize)
        num_unresolved, prev_unresolved = progress.get["unfinished"], num_unresolved

    self_loops = pointers.filter(is_self_loop).withColumns(
        {"hops": F.lit(0), "ended": F.lit(True)}
    )
    return paths.rows.unionByName(self_loops).select(
        "node",
        F.when(F.col("ended"), F.col("target")).alias("end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the undirected (one, other) edges.

    An isolated node is given as a self-loop. Each component is labelled with one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): the graph shrinks by a constant factor per iteration regardless of diameter,
    then labels are propagated back through the levels. The first iterations use the natural node
    order, which contracts a star centred on its smallest node in one step.
    """
    levels = []
    materialize = alternating_stage(edges.sparkSession)
    while True:
        edges = materialize(edges)
        leaders = _select_leaders(edges, level=len(levels))
        if not leaders.row_count:
            break
        levels.append(leaders)
        edges = _contract_edges(edges, leaders)

    components = (levels.pop() if levels else leaders).named("node", "component")
    for level in reversed(levels):
        components = Lookup.of(
            components.named("leader", "component")
            .join(level.rows, "leader", "left")
            .select("node", F.coalesce("component", "leader").alias("component"))
        )
    return components.rows


def _select_leaders(edges: DataFrame, level: int) -> Lookup:
    """Return (node, leader), choosing the smallest sort key among each node and its neighbours."""
    endpoints = ("one", "other")
    is_random = level >= ORDERED_CONTRACTIONS
    sort_keys = (
        F.xxhash64(F.lit(level), endpoint) if is_random else F.lit(0)
        for endpoint in endpoints
    )
    keyed_endpoints = (
        F.struct(key, F.col(endpoint).alias("leader"))
        for key, endpoint in zip(sort_keys, endpoints)
    )
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"),
        F.least(*keyed_endpoints).alias("lowest"),
    )
    return Lookup.of(
        aggregate_by(candidates, ["node"], leader=F.min("lowest")["leader"])
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Merge nodes that share a leader and return the distinct remaining edges."""
    with_leaders = leaders.named("one", "a").join(edges, "one")
    with_leaders = leaders.named("other", "b").join(
        with_leaders, "other", keys_from=edges
    )
    return (
        with_leaders.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other"))
        .distinct()
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank (node, in_links, score) from distinct (node) rows and (source, target) links.

    Duplicate links, self-loops and links with unknown endpoints are ignored. Dangling nodes
    distribute their score across all nodes, so the scores always sum to 1.
    """
    node_ids = Lookup.of(
        nodes.select("node", F.monotonically_increasing_id().alias("id"))
    )
    edges = checkpoint(links.filter(F.col("source") != F.col("target")).distinct())
    for endpoint in ("target", "source"):
        edges = checkpoint(
            node_ids.named(endpoint, f"{endpoint}_id")
            .join(edges, endpoint)
            .drop(endpoint)
        )
    out_degrees = Lookup.of(
        edges.groupBy("source_id").agg(F.count("*").alias("degree"))
    )

    node_count = max(node_ids.row_count, 1)
    dangling_mass_expr = F.coalesce(
        F.sum(F.when(F.col("degree").isNull(), F.col("score"))), F.lit(0.0)
    )
    initial_scores = node_ids.rows.join(
        out_degrees.named("id", "degree").rows, "id", "left"
    ).select("id", "degree", F.lit(1 / node_count).alias("score"))
    scores, dangling_mass = checkpoint_with_metrics(initial_scores, dangling_mass_expr)
    adjacency = _build_adjacency_chunks(out_degrees.join(edges, "source_id")).persist()
    try:
        for _ in range(iterations):
            base_score = (1 - damping + damping * dangling_mass) / node_count
            updated_scores = _propagate_scores(scores, adjacency, base_score, damping)
            scores, dangling_mass = checkpoint_with_metrics(
                updated_scores, dangling_mass_expr
            )
    finally:
        adjacency.unpersist()

    in_degrees = edges.groupBy(F.col("target_id").alias("id")).count()
    return (
        node_ids.rows.join(scores, "id")
        .join(in_degrees, "id", "left")
        .select("node", F.coalesce("count", F.lit(0)).alias("in_links"), "score")
    )


def _chunk_count() -> Column:
    return F.ceil(F.col("degree") / LINKS_PER_CHUNK)


def _build_adjacency_chunks(links: DataFrame) -> DataFrame:
    """Return (id, chunk, targets), partitioned and sorted to avoid reshuffling each iteration."""
    chunk = F.pmod(F.xxhash64("target_id"), _chunk_count())
    chunks = checkpoint(
        links.groupBy(F.col("source_id").alias("id"), chunk.alias("chunk")).agg(
            F.collect_list("target_id").alias("targets")
        )
    )
    # Spark does not treat a single partition as hash-partitioned.
    num_partitions = max(chunks.rdd.getNumPartitions(), 2)
    return chunks.repartition(num_partitions, "id", "chunk").sortWithinPartitions(
        "id", "chunk"
    )


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, base_score: float, damping: float
) -> DataFrame:
    outgoing_contribs = scores.filter(F.col("degree").isNotNull()).select(
        "id",
        F.explode(F.sequence(F.lit(0), _chunk_count() - 1)).alias("chunk"),
        (F.col("score") / F.col("degree")).alias("share"),
    )
    incoming_contribs = adjacency.join(
        outgoing_contribs.hint("merge"), ["id", "chunk"]
    ).select(F.explode("targets").alias("id"), "share")
    return (
        scores.select("id", "degree", F.lit(0.0).alias("share"))
        .unionByName(incoming_contribs, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("degree").alias("degree"),
            (base_score + damping * F.sum("share")).alias("score"),
        )
    )

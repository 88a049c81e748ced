"""Connected components and PageRank for undirected graphs stored as edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import fits_broadcast, lookup
from tillsight.storage import materialize, materialize_with_metrics, drop_scratch_tables


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit the first two columns as (`node`, `other`) in both directions, keeping the rest."""
    src, dst, *attrs = edges.columns
    return edges.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, other)", *attrs
    )


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its `component`, the smallest reachable node.

    Each iteration contracts every node into the first node of its neighbourhood under a new random
    ordering. This shrinks the graph by a constant factor, so even long paths take O(log n)
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(symmetrize_edges(undirected_edges).select("node", "other"))
    mappings, edges_remaining = [], True
    while edges_remaining:
        seed = len(mappings)
        leader = F.expr(f"""min(least(
            struct(xxhash64({seed}, node) AS draw, node AS id),
            struct(xxhash64({seed}, other) AS draw, other AS id))).id AS leader""")
        mappings.append(materialize(edges.groupBy("node").agg(leader)))
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1], edges
        )
        contracted, edges_remaining = materialize_with_metrics(
            relabeled.filter("node != other").distinct(), "count(*)"
        )
        drop_scratch_tables(edges)
        edges = contracted

    leaders = mappings[0]
    tables_to_drop = [edges, leaders]
    for mapping in mappings[1:]:
        leaders = _relabel_nodes(leaders, "leader", mapping)
        tables_to_drop.append(mapping)
        # Mappings shrink with each iteration, and those that are broadcast can share one stage.
        if mapping is mappings[-1] or not fits_broadcast(mapping):
            leaders = materialize(leaders)
            drop_scratch_tables(*tables_to_drop)
            tables_to_drop = [leaders]
    components = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(leaders, components, "leader").select("node", "component")


def page_rank(
    nodes: DataFrame,
    undirected_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`) and PageRank `score`.

    `undirected_edges` lists each pair of nodes once, with a `weight`. The scores sum to 1, with an
    L1 error of at most `tolerance`. Because the graph is undirected, the linear system is
    symmetric, and the conjugate gradient method needs far fewer passes than power iteration.
    """
    edges = symmetrize_edges(undirected_edges)
    degrees = edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes, num_nodes, num_isolated = materialize_with_metrics(
        nodes.select("node").join(degrees, "node", "left"),
        "count(*)",
        "count_if(strength IS NULL)",
    )
    # Isolated nodes are only reached by teleporting, so the per-node probability is known up front.
    teleport_prob = (1 - damping) / ((num_nodes - damping * num_isolated) or 1)

    state = nodes.filter("strength IS NOT NULL").selectExpr(
        "*",
        "0D AS score",
        f"{teleport_prob}D AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    alpha = 1.0
    prev_norm = float("inf")
    prev_state = state
    while True:
        state, error, norm, curvature = materialize_with_metrics(
            _with_residual_matvec(state, edges, damping),
            "coalesce(sum(abs(residual)), 0)",
            "sum(residual * residual / strength)",
            "sum(residual * image / strength)",
        )
        drop_scratch_tables(prev_state)
        prev_state = state
        if error <= tolerance * (1 - damping):
            break
        beta = norm / prev_norm
        alpha = norm / (curvature - beta * norm / alpha)
        prev_norm = norm
        state = state.selectExpr(
            *nodes.columns,
            f"score + {alpha}D * (residual + {beta}D * direction) AS score",
            f"residual - {alpha}D * (image + {beta}D * direction_image) AS residual",
            f"residual + {beta}D * direction AS direction",
            f"image + {beta}D * direction_image AS direction_image",
        )
    isolated_nodes = nodes.filter("strength IS NULL").selectExpr(
        "node", "0L", f"{teleport_prob}D"
    )
    return state.select("node", "neighbours", "score").union(isolated_nodes)


def _with_residual_matvec(
    state: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Add `image`: each node's residual minus its damped inflow from one random walk step."""
    inflow = (
        lookup(edges, state.selectExpr("node", "residual / strength AS flow"), "node")
        .groupBy(F.expr("other AS node"))
        .agg(F.expr("sum(flow * weight) AS inflow"))
    )
    matvec_expr = f"residual - {damping}D * inflow AS image"
    return state.join(inflow, "node").selectExpr(*state.columns, matvec_expr)


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    renamed = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = lookup(df, renamed, column, "left", skewed_like)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")

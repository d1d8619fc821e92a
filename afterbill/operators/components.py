"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by undirected edges ``(a, b)`` with the smallest node in its ``component``.

    Each iteration merges every node into the node with the smallest hash in its neighbourhood, until no
    edges remain. On average, a new hash seed shrinks every component (including chains) by a constant
    factor, so the number of iterations is logarithmic. Each seed is used for two iterations, enough to
    fully contract a star. High-degree nodes are handled with aggregations and splittable joins, never
    as adjacency lists.
    """
    edges = _normalize_edges(edges)
    merge_steps = []
    while not edges.isEmpty():
        merge_steps.append(_merge_step(edges, seed=len(merge_steps) // 2))
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges,
                merge_steps[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = joined.drop(endpoint).withColumnRenamed("root", endpoint)
        edges = _normalize_edges(edges)

    roots = merge_steps.pop() if merge_steps else edges.toDF("node", "root")
    for step in reversed(merge_steps):
        resolved = lookup_join(step, roots.toDF("root", "final_root"), ["root"])
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final_root, root) AS root")
        )
    component_ids = roots.groupBy("root").agg(*named_exprs(component="min(node)"))
    return lookup_join(roots, component_ids, ["root"], "inner").select(
        "node", "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_step(edges: DataFrame, seed: int) -> DataFrame:
    candidate_roots = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS root",
    )
    return materialize(
        candidate_roots.groupBy("node").agg(
            *named_exprs(root=f"min(struct(xxhash64({seed}, root), root)).root")
        )
    )

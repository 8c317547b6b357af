"""Find the endpoints of non-branching chains by pointer jumping, in O(log n) iterations for length n.

A graph is a table of directed *arcs*. Each arc has a unique ID (`arc`), a source (`node`), a destination
(`other`) and a `length`. `back` is the ID of the reverse arc.
"""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.operators.skew import salted_join
from idloom.sources.workspace import AppendOnlyScratchTable, materialize_with_count


def build_numbered_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Assign a unique `edge` ID to each of the distinct `pairs`, and return the edges and their count.

    The added `id_node` and `entity_node` columns are prefixed so that their values cannot collide.
    """
    node_expressions = {
        "id_node": "concat('i', id)",
        "entity_node": "concat('e', entity)",
    }
    return materialize_with_count(
        with_sql_columns(
            pairs, edge="monotonically_increasing_id()", **node_expressions
        )
    )


def to_directed_arcs(edges: DataFrame) -> DataFrame:
    """Expand each numbered edge into two opposite arcs. Arcs that start at an ID node have even `arc` values."""
    forward_sql = "struct(id_node AS node, 2 * edge AS arc, entity_node AS other, 2 * edge + 1 AS back)"
    reverse_sql = "struct(entity_node AS node, 2 * edge + 1 AS arc, id_node AS other, 2 * edge AS back)"
    return edges.selectExpr(
        "*", f"inline(array({forward_sql}, {reverse_sql}))", "1L AS length"
    )


def compute_degrees(arcs: DataFrame, *group_columns: str) -> DataFrame:
    """Compute each node's `degree` and `exits`, the XOR of its outgoing arc IDs.

    For a degree-2 node, XORing `exits` with either arc ID yields the other.
    """
    return aggregate(
        arcs, ["node", *group_columns], degree="count(*)", exits="bit_xor(arc)"
    )


def compress_chains(
    arcs: DataFrame, interior_nodes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Extend each arc until its destination is not in `interior_nodes`, degree-2 rows from `compute_degrees`.

    An arc in a cycle of interior nodes has no endpoint, so its `other` is null. `lowest` is the
    minimum arc ID along the path.
    """
    arcs_with_exits = salted_join(
        arcs, interior_nodes.selectExpr("node AS other", "exits"), ["other"], "left"
    )
    fixed_columns = "node", "arc", *passthrough_columns
    initial_paths = arcs_with_exits.selectExpr(
        *fixed_columns,
        "other",
        "back",
        "length",
        "arc AS lowest",
        "exits ^ back AS onward",
    )
    paths = AppendOnlyScratchTable(initial_paths, "onward")
    while paths.n_latest:
        active_paths = paths.latest.filter("onward IS NOT NULL")
        successors = union_by_name(
            active_paths, paths.read().filter("onward IS NULL")
        ).selectExpr("arc AS onward", "struct(*) AS ahead")
        # Detect cycles: two segments can share a minimum arc ID only if they overlap.
        joined_paths = with_sql_columns(
            active_paths.join(successors, "onward"), ring="lowest = ahead.lowest"
        )
        paths.add(
            joined_paths.selectExpr(
                *fixed_columns,
                "if(ring, NULL, ahead.other) AS other",
                "ahead.back",
                "length + ahead.length AS length",
                "least(lowest, ahead.lowest) AS lowest",
                "if(ring, NULL, ahead.onward) AS onward",
            )
        )
    return paths.read().filter("onward IS NULL").drop("onward")

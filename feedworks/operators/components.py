"""Connected components of records linked, directly or transitively, by a shared value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize, materialize_with_count


def group_linked_members(pairs: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Return each distinct member with its ``group_id`` (the smallest member) and ``group_size``.

    Members that share a non-null ``link_col`` value belong to the same group. Each is connected
    only to the smallest member with that value, so n members produce n - 1 edges, not all pairs.
    """
    node_links = materialize(
        pairs.select(member_col, link_col).toDF("node", "link").distinct()
    )
    shared_links = (
        node_links.dropna()
        .groupBy("link")
        .agg(F.min("node").alias("other"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = lookup_join(node_links, shared_links, ["link"], "inner").where(
        "node != other"
    )
    labels = label_connected_components(materialize(edges.select("node", "other")))
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = node_links.select("node").distinct()
    return members.join(lookup_join(labels, groups, ["label"]), "node", "left").select(
        col("node").alias(member_col),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def label_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in the edges (``node``, ``other``).

    Each round contracts every node into the neighbour with the smallest hash, itself included. This
    shrinks any graph by a constant factor, so even a path needs only a logarithmic number of
    rounds (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions").
    """
    neighbours = edges.selectExpr(
        "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
    )
    leader = min_by("other", struct(xxhash64("other", lit(depth)), "other"))
    leaders = materialize(neighbours.groupBy("node").agg(leader.alias("leader")))
    contracted_edges, edge_count = materialize_with_count(
        edges.join(leaders.toDF("node", "one_end"), "node")
        .join(leaders.toDF("other", "other_end"), "other")
        .where("one_end != other_end")
        .selectExpr(
            "greatest(one_end, other_end) AS node", "least(one_end, other_end) AS other"
        )
        .distinct()
    )
    if not edge_count:
        return leaders.toDF("node", "label")
    leader_labels = label_connected_components(contracted_edges, depth + 1).toDF(
        "leader", "label"
    )
    node_labels = lookup_join(leaders, leader_labels, ["leader"])
    return node_labels.select("node", coalesce("label", "leader").alias("label"))

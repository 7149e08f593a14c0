"""Connected groups of a graph given as links, without ever holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.session import cut_lineage


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node reachable from it: ``(node, root)``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both only take
    a minimum per node and join it back, so a node with very many links is
    combined map-side and its join partition can be split. Each round is written
    to the checkpoint folder. Nodes without a link to another node are left out.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")) \
        .where("u > v").distinct()
    edges, seen = cut_lineage(edges), None
    while True:
        size, mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if (size, mark) == seen or not size:
            break
        seen = (size, mark)
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")) \
            .select("e.*").where("u > v").distinct()
        edges = cut_lineage(edges)
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())

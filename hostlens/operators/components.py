"""Connected components of an edge table, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.plans.sizing import run_folder, save_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, component for every node of ``edges`` (its first two columns, of one orderable type).

    The component is its smallest node. Each round first links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones,
    until every node points straight at its component. Rounds use grouped
    minima and joins, so a node with very many edges is spread over tasks. Each
    round's links are saved in the shared checkpoint folder. Edges with a null
    end are ignored; a node that only meets itself is its own component.
    """
    a, b = edges.columns[:2]
    folder = run_folder(edges.sparkSession, "components")
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    links = save_and_reload(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    nodes = links.where("a = b").select(F.col("a").alias("node"))
    links, before, step = links.where("a > b"), None, 0
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()) != before:
        before, step = now, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = save_and_reload(links.where("a > b").distinct(), f"{folder}/{step}-large")
        near = _to_smallest(links)
        links = near.select("a", F.col("least").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = save_and_reload(links.where("a > b").distinct(), f"{folder}/{step}-small")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).distinct().unionByName(nodes.join(found, "node", "left_anti")).distinct()
    return found.unionByName(roots.select("node", F.col("node").alias("component")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of a and its neighbours b, as ``least``."""
    smallest = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    joined = links.join(smallest, F.col("a") == F.col("of"))
    return joined.select("a", "b", F.least("a", "least").alias("least"))

"""Shared-hosting clusters: connected components of the domain-address graph.

Nodes are distinct domains and addresses; each distinct (domain, address)
pair is an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.components import connected_components
from hostlens.plans.sizing import save_and_reload


def hosting_clusters(pairs: DataFrame, work_dir: str) -> DataFrame:
    """Per distinct domain: its cluster (smallest domain of its component)
    and the numbers of domains and addresses in that cluster."""
    # The slash, which no domain has, tells addresses from domains.
    edges = pairs.select("domain", F.concat(F.lit("/"), "ip").alias("address"))
    nodes = save_and_reload(connected_components(edges), f"{work_dir}/nodes")
    is_ip = F.col("node").startswith("/")
    clusters = nodes.groupBy("component").agg(
        F.min(F.when(~is_ip, F.col("node"))).alias("cluster"),
        F.count_if(~is_ip).alias("cluster_domains"),
        F.count_if(is_ip).alias("cluster_ips"),
    )
    found = nodes.where(~is_ip).join(clusters, "component")
    return found.select(F.col("node").alias("domain"), "cluster", "cluster_domains", "cluster_ips")

"""Distributed connected components that do not require the graph to fit in a single task."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import salt, materialize
from metricloom.llm.kernels.graphs import contract

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest id in its component as ``root``.

    The input is a materialized edge list with two id columns. Each task contracts its edges into
    stars. A node in several stars has conflicting roots: its children are reassigned to the
    smallest, and its own edges are shuffled to one task to be merged in the next iteration. Paths
    shrink geometrically until no conflicts remain. Edges are partitioned by child, so even a root
    with a third of all nodes causes no skew.
    """
    num_partitions = max(ceil(edges_df.count() / edges_per_task), 1)
    partitioned_df = edges_df.toDF("node", "root").repartition(
        num_partitions, "node", "root"
    )
    contract_to_stars = partial(contract, limit=8 * edges_per_task)
    while True:
        stars_df = materialize(
            partitioned_df.mapInArrow(contract_to_stars, "node bigint, root bigint"),
            "stars",
        )
        roots_df = stars_df.groupBy("node").agg(
            F.min("root").alias("best"), F.max("root").alias("worst")
        )
        conflicts_df = materialize(
            roots_df.filter("best < worst").selectExpr("node AS root", "best"), "torn"
        )
        if conflicts_df.isEmpty():
            return roots_df.selectExpr("node", "best AS root")
        # Half of all nodes may have conflicts, so replicate each only to the salts its children use.
        salted_df = stars_df.withColumn("salt", salt("node"))
        root_updates_df = (
            salted_df.select("root", "salt").distinct().join(conflicts_df, "root")
        )
        joined_df = salted_df.join(root_updates_df, ["root", "salt"], "left")
        compressed_df = joined_df.selectExpr("node", "coalesce(best, root) AS root")
        partitioned_df = compressed_df.repartition(
            num_partitions, "node"
        ).sortWithinPartitions("node")

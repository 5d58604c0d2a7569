"""Connected components of large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_work_folder


def _lowest(edges: DataFrame) -> DataFrame:
    """Add to each edge (u, v) the lowest of u and all its neighbours."""
    low = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(low, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links (src, dst).

    Each round hangs all larger neighbours of a node under its lowest one, then all smaller
    ones, which shortens paths by about half. Every round is written below the session's
    shared folder, so a lost executor costs one round. Links from a node to itself and
    repeated links change nothing.
    """
    spark = links.sparkSession
    folder = new_work_folder(spark, "components")
    edges = links.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    before = None
    for turn in range(1_000_000):
        if turn:
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
            small = _lowest(large)
            edges = (
                small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                .unionByName(small.select("u", F.col("low").alias("v")))
                .where("u <> v")
                .distinct()
            )
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )

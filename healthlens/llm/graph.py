"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every linked node with the smallest node it can reach.

    `links` has two columns of one orderable type, one row per link in any
    direction; repeated links, loops and links with a null end are harmless.
    Returns (node, component) for the nodes that have a link to another node.

    Each round points the larger neighbours of every node at the smallest node
    around it (the large-star step), then does the same for the smaller
    neighbours, until nothing moves: about log(n) rounds.  The minimum per node
    is a partial aggregate, so a hub costs no more than its links.  A round
    ends with a checkpoint, which keeps the plan short and survives lost
    executors.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = checkpointed(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    )
    state = _state(stars)
    while state[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("near"))
        )
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select(
            "node", F.least("node", "least").alias("least")
        )
        large = both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("star")
        )
        stars = checkpointed(small.select("star.*").where("high <> low").distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("low", "high").cast("long"))).first()
    return tuple(row)

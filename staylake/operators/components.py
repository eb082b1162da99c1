"""Connected components of items linked through shared keys or by edges.

Components are taken transitively, and each is named by its smallest member.
Every round links all neighbours of a node to the smallest of them, first for
the larger neighbours and then for the smaller ones, so chains of links fold up
instead of passing a label on by one link a round: the number of rounds grows
with the logarithm of the longest chain, and no round count can stop the job.

A key shared by millions of items costs one row per item, never a quadratic
number of edges, and the smallest neighbour of a hub comes from an aggregation
with map-side combining.  Each round's links are written to the shared checkpoint
folder, so a lost executor never replays earlier rounds, and its shuffle files are
removed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import removing_shuffles, work_dir


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Connect nodes to the smallest node around one of their neighbours.

    ``links`` holds (_u, _v) with _u > _v.  For the larger neighbours of a node the
    smallest node may be any neighbour; for the smaller ones it is among themselves.
    """
    if larger:
        both = links.union(links.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
    else:
        both = links
    least = both.groupBy("_u").agg(F.least(F.min("_v"), F.col("_u")).alias("_m")).withColumnRenamed("_u", "_n")
    moved = both.join(least, F.col("_u") == F.col("_n"))
    if larger:
        moved = moved.where("_v > _u").select(F.col("_v").alias("_u"), F.col("_m").alias("_v"))
    else:
        moved = moved.select(F.explode(F.array("_u", "_v")).alias("_u"), F.col("_m").alias("_v")).where("_u > _v")
    return moved


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``component`` is the smallest node reachable over the links.
    """
    work_dir(links.sparkSession)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("_u", "_v"))).first())

    with removing_shuffles(links.sparkSession):
        pairs = links.select(F.greatest(a, b).alias("_u"), F.least(a, b).alias("_v")).where("_u > _v").distinct().checkpoint()
        before, now = None, state(pairs)
        while now != before:
            pairs = _relink(_relink(pairs, larger=True), larger=False).distinct().checkpoint()
            before, now = now, state(pairs)
    # Now every node points straight at the smallest one of its component.
    return pairs.select(F.col("_u").alias("node"), F.col("_v").alias("component")).union(
        pairs.select("_v", "_v").distinct())


def connected_components(members: DataFrame, item: str, key: str) -> DataFrame:
    """``(item, component)``: the smallest item id reachable through shared keys.

    ``members`` holds (item, key) pairs; an item with no key should appear with a
    NULL key and forms a component alone.
    """
    work_dir(members.sparkSession)
    pairs = members.select(F.col(item).alias("_i"), F.col(key).alias("_k")).distinct().checkpoint()
    keyed = pairs.where(F.col("_k").isNotNull())
    # All items of a key are linked to its smallest one.
    links = keyed.join(keyed.groupBy("_k").agg(F.min("_i").alias("_first")), "_k")
    found = components_of_links(links, "_i", "_first")
    return (pairs.select("_i").distinct().join(found, F.col("_i") == F.col("node"), "left")
            .select(F.col("_i").alias(item), F.coalesce("component", "_i").alias("component")))

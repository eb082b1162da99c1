"""Listing groups linked by a shared host or identical coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.components import connected_components
from staylake.sources.raw import read_raw


def shared_property_groups_of(listings: DataFrame) -> DataFrame:
    """``(listing_id, group_id, group_size)``: connected groups of listings.

    Two listings are linked when they have the same non-NULL host id, or both
    coordinates non-NULL and exactly equal.  group_id is the smallest listing id
    in the group; a listing without links is a group of one.
    """
    host_key = F.struct(F.lit(1).alias("kind"), F.col("host_id").alias("a"),
                        F.lit(None).cast("double").alias("b"), F.lit(None).cast("double").alias("c"))
    coord_key = F.struct(F.lit(2).alias("kind"), F.lit(None).cast("bigint").alias("a"),
                         F.col("latitude").alias("b"), F.col("longitude").alias("c"))
    keys = F.array(
        F.when(F.col("host_id").isNotNull(), host_key),
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), coord_key))
    members = listings.select(F.col("id"), F.explode(keys).alias("key"))
    groups = connected_components(members, "id", "key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("listing_id"), F.col("component").alias("group_id"), "group_size")


def shared_property_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operators and multi-unit buildings: listings linked by host or exact coordinates."""
    return shared_property_groups_of(read_raw(spark, source_dir, "listings"))

"""Trace faults up the asset hierarchy to what set them off.

A fault is a consequence if an asset upstream faulted shortly before it.  Each fault asks
every faulting asset above it for its first fault since the start of the window.  Time is
cut into stretches as long as the window, so an answer lies in the stretch where the
window starts or is the first fault of the next one: a task holds one asset's faults and
questions of one stretch, however many faults it has in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.hierarchy import downstream_closure
from gridlake.operators.skew import salted_join


def fault_root_causes(assets: DataFrame, events: DataFrame, window: int) -> DataFrame:
    """For each fault with one upstream in the ``window`` seconds before it: the farthest such asset.

    Returns the fault's id, asset_id and timestamp, the root_asset_id, the fewest links up
    to it (hops), and root_fault_at, its first fault within the window.  Faults at both
    ends of the window count; an asset on a cycle isn't upstream of itself.
    """
    span = window * 1_000_000
    stretch = F.floor(F.col("at") / F.lit(max(span, 1)))
    faults = events.where(F.col("event_type") == "Fault").select("id", "asset_id", "timestamp", F.unix_micros("timestamp").alias("_time"))
    causes = faults.select(F.col("asset_id").alias("above"), F.col("_time").alias("at")).distinct().withColumn("stretch", stretch)
    faulting = causes.select("above").distinct()
    pairs = downstream_closure(assets).where("asset_id <> impacted_asset_id").select(
        F.col("asset_id").alias("above"), F.col("impacted_asset_id").alias("asset_id"), F.col("distance").alias("hops")
    )
    asked = salted_join(faults, pairs.join(faulting, "above", "left_semi"), ["asset_id"], salt_by=["id"])
    asked = asked.withColumn("at", F.col("_time") - span).withColumn("stretch", stretch)
    both = asked.withColumn("cause", F.lit(None).cast("long")).unionByName(causes.withColumn("cause", F.col("at")), allowMissingColumns=True)
    later = Window.partitionBy("above", "stretch").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    answered = both.withColumn("first", F.min("cause").over(later)).where("cause is null")
    following = causes.groupBy("above", (F.col("stretch") - 1).alias("stretch")).agg(F.min("at").alias("next"))
    found = answered.join(following, ["above", "stretch"], "left").withColumn("first", F.coalesce("first", "next"))
    farthest = F.max(F.struct("hops", "above", "first")).alias("root")
    return found.where(F.col("first") <= F.col("_time")).groupBy("id", "asset_id", "timestamp").agg(farthest).select(
        "id", "asset_id", "timestamp", F.col("root.above").alias("root_asset_id"), F.col("root.hops").alias("hops"),
        F.timestamp_micros("root.first").alias("root_fault_at"),
    )

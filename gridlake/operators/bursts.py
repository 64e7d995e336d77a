"""Bursts: many faults of one asset within a short time.

A cluster is a set of at least ``min_faults`` faults of an asset whose first and last
are at most ``window`` seconds apart; clusters that share a fault form one burst.

An asset's time line is cut into slices that are searched apart, each with the faults
up to one window beside it, so an asset with very many faults spreads over tasks.
What each slice found is summed up to a few rows, which are then joined across slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = 86_400  # seconds, or the window if that is longer
MICROS = 1_000_000


def fault_bursts(events: DataFrame, min_faults: int = 5, window: int = 3600) -> DataFrame:
    """One row per burst of an asset: its first and last fault, their number and how many are severe."""
    if min_faults < 1 or window < 0:
        raise ValueError("a burst needs at least one fault and a window of no less than 0 seconds")
    reach, width = window * MICROS, max(SLICE, window) * MICROS
    at = F.unix_micros("timestamp")
    faults = events.where(F.col("event_type") == "Fault").select("asset_id", "id", at.alias("at"), (F.col("severity") == "High").alias("high"))

    def slice_of(instant):
        return ((instant - F.pmod(instant, F.lit(width))) / width).cast("long")

    spread = faults.withColumn("slice", F.explode(F.sequence(slice_of(F.col("at") - reach), slice_of(F.col("at") + reach))))
    order = Window.partitionBy("asset_id", "slice").orderBy("at", "id")
    # A fault opens a cluster if the faults that complete it follow within the window.
    opens = F.lead("at", min_faults - 1).over(order) - F.col("at") <= reach
    marked = spread.withColumn("opens", F.coalesce(opens, F.lit(False)))
    if min_faults > 1:
        before = F.coalesce(F.max("opens").over(order.rowsBetween(1 - min_faults, -1)), F.lit(False))
    else:
        before = F.coalesce(F.col("at") - F.lag("at").over(order) <= reach, F.lit(False))
    marked = marked.withColumn("joined", before).withColumn("own", slice_of(F.col("at")) == F.col("slice"))
    first = F.col("own") & F.col("opens") & ~F.col("joined")
    parts = (
        marked.withColumn("part", F.count_if(first).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("own") & (F.col("opens") | F.col("joined")))
        .groupBy("asset_id", "slice", "part")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("faults"), F.count_if("high").alias("severe"))
    )
    # Part 0 of a slice goes on with the burst that the slice before it left open.
    along = Window.partitionBy("asset_id").orderBy("slice", "part")
    return (
        parts.withColumn("burst", F.count_if(F.col("part") > 0).over(along))
        .groupBy("asset_id", "burst")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("faults").alias("fault_count"), F.sum("severe").alias("high_severity_count"))
        .select(
            "asset_id", F.timestamp_micros("start").alias("burst_start"), F.timestamp_micros("end").alias("burst_end"),
            "fault_count", "high_severity_count",
        )
    )

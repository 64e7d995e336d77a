"""Fault statistics over the silver events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.timeutil import utc_day
from gridlake.operators import analytics, bursts, causes, metrics
from gridlake.operators.skew import salted_join
from gridlake.plans import base


def daily_faults(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.daily_faults(base.events(spark, topics_dir))


def site_daily_faults(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Faults per site and UTC day, each event placed at its asset's current site."""
    faults = base.events(spark, topics_dir).where(F.col("event_type") == "Fault")
    assets = base.dimension(spark, topics_dir, "assets").select("asset_id", "site_id")
    placed = salted_join(faults.select("id", "asset_id", "severity", "timestamp"), assets, ["asset_id"], salt_by=["id"])
    return metrics.fault_counts(placed, ["site_id"], utc_day("timestamp").alias("day"))


def frequent_fault_assets(
    spark: SparkSession, topics_dir: str, as_of: str | dt.date = "2025-03-03", threshold: int = 10,
) -> DataFrame:
    return analytics.frequent_fault_assets(
        daily_faults(spark, topics_dir), base.dimension(spark, topics_dir, "assets"), as_of, threshold
    )


def event_burst_detection(spark: SparkSession, topics_dir: str, min_faults: int = 5, window: int = 3600) -> DataFrame:
    """Bursts of faults of single assets, in the buildings and at the central plants."""
    events = base.events(spark, topics_dir).unionByName(base.silver_table(spark, topics_dir, "plant_events"))
    return bursts.fault_bursts(events, min_faults, window)


def fault_root_causes(spark: SparkSession, topics_dir: str, window: int = 1800) -> DataFrame:
    """Faults that followed one further up, and the farthest asset that faulted, in the buildings and at the plants."""
    networks = {"events": "assets", "plant_events": "plant_assets"}
    first, second = (
        causes.fault_root_causes(base.dimension(spark, topics_dir, assets), base.silver_table(spark, topics_dir, events), window)
        .select(F.lit(events).alias("entity"), "*")
        for events, assets in networks.items()
    )
    return first.unionByName(second)

"""Monitoring queries: late arrivals and approximate statistics for large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import analytics
from gridlake.plans import base


def late_arrivals(spark: SparkSession, topics_dir: str, threshold: int = 3600) -> DataFrame:
    return analytics.late_arrivals(base.readings(spark, topics_dir), base.events(spark, topics_dir), threshold)


def approx_lateness_quantiles(spark: SparkSession, topics_dir: str, accuracy: int = 10_000) -> DataFrame:
    return analytics.lateness_quantiles(base.readings(spark, topics_dir), base.events(spark, topics_dir), accuracy)


def approx_reporting_assets(spark: SparkSession, topics_dir: str, rsd: float = 0.01) -> DataFrame:
    return analytics.reporting_assets(base.readings(spark, topics_dir), rsd)


def sensor_reporting_gaps(spark: SparkSession, topics_dir: str, min_gap_hours: int = 6) -> DataFrame:
    """Per sensor, stretches of more than ``min_gap_hours`` without a reading: devices that drop
    out intermittently show up here before they fall silent for good."""
    return analytics.reporting_gaps(base.readings(spark, topics_dir), min_gap_hours)

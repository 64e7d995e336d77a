"""Energy, environment and utilization queries over the silver readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake import entities as E
from gridlake.operators import analytics, history, metrics, quality, restatements
from gridlake.plans import base


def hourly_energy(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.hourly_energy(base.readings(spark, topics_dir))


def hourly_environment(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.hourly_environment(base.readings(spark, topics_dir))


def daily_utilization(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.daily_utilization(base.readings(spark, topics_dir))


def daily_site_energy(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Daily site energy, summed exactly from the readings (equal to rolling up hourly energy)."""
    return metrics.daily_site_energy(base.readings(spark, topics_dir), "timestamp", "power_consumption")


def site_timezone_daily_energy(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Daily site energy with days cut in each site's own time zone."""
    return metrics.local_daily_energy(base.readings(spark, topics_dir), base.dimension(spark, topics_dir, "sites"))


def site_energy_baseline(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.site_energy_baseline(daily_site_energy(spark, topics_dir))


def site_daily_rollup(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.site_daily_rollup(base.readings(spark, topics_dir))


def building_hourly_utilization(spark: SparkSession, topics_dir: str) -> DataFrame:
    return metrics.building_hourly_utilization(base.readings(spark, topics_dir)).orderBy("building_id", "hour")


def hourly_energy_row_dedup(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Hourly energy over every distinct clean version of a reading, no latest-per-id
    step: corrections add to earlier values, as a plain de-duplicating batch does."""
    clean = base.gated(spark, topics_dir, "iot_telemetry").where("reason IS NULL")
    return metrics.hourly_energy(quality.distinct_tuples(clean, E.TELEMETRY.field_names))


def top_energy_assets(spark: SparkSession, topics_dir: str, k: int = 10) -> DataFrame:
    """Top-k assets by all-time energy, summed exactly from the readings (equal to summing hourly energy)."""
    return analytics.top_energy_assets(
        base.readings(spark, topics_dir), base.dimension(spark, topics_dir, "assets"), k, power_col="power_consumption"
    )


def site_avg_daily_energy(spark: SparkSession, topics_dir: str) -> DataFrame:
    return analytics.site_avg_daily_energy(daily_site_energy(spark, topics_dir), base.dimension(spark, topics_dir, "sites"))


def abnormal_site_energy(spark: SparkSession, topics_dir: str, k: float = 2.0) -> DataFrame:
    daily = daily_site_energy(spark, topics_dir)
    baseline = metrics.site_energy_baseline(daily)
    return analytics.abnormal_site_energy(daily, baseline, base.dimension(spark, topics_dir, "sites"), k)


def telemetry_outliers(spark: SparkSession, topics_dir: str, threshold: float = 3.0) -> DataFrame:
    return analytics.telemetry_outliers(base.readings(spark, topics_dir), threshold)


def energy_by_type_as_was(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Daily energy by asset type and manufacturer, as each asset was when it was read."""
    versions = history.versions(base.gated(spark, topics_dir, "assets"), E.ASSETS)
    return history.energy_by_type(base.readings(spark, topics_dir), versions)


def site_energy_restatements(spark: SparkSession, topics_dir: str, grace: int = 86_400) -> DataFrame:
    """What late readings and corrections changed in each site's daily energy."""
    clean = base.gated(spark, topics_dir, "iot_telemetry").where("reason IS NULL AND id IS NOT NULL")
    return restatements.site_energy_restatements(clean, grace)

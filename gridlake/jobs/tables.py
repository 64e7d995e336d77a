"""Jobs that bring one table of a lake up to date straight from its topic, and return it as written.

Each replaces its own table and leaves the entity's other tables as they are.  Without a
lake root they write to a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import entities as E
from gridlake.functions.timeutil import load_date_text, utc_day
from gridlake.jobs import batch as B
from gridlake.jobs.merge import merge
from gridlake.operators import silver
from gridlake.plans import base, energy, faults
from gridlake.session import scratch_folder
from gridlake.sources.lake import Lake
from gridlake.sources.versions import Version


def _version(spark: SparkSession, lake_root: str | None, entity: str) -> Version:
    return Version(spark, Lake(lake_root or scratch_folder(spark, "tables")), entity)


def _write_gold(spark: SparkSession, rows: DataFrame, table: str, lake_root: str | None) -> DataFrame:
    """Write a gold table partitioned by event date."""
    version = _version(spark, lake_root, B.gold_entity(table))
    day = utc_day("hour") if "hour" in rows.columns else "day"
    version.write(rows.withColumn("load_date", load_date_text(day)), f"gold/{table}", "load_date")
    version.publish()
    return B.gold_of(version, table).drop("load_date")


def hourly_energy(spark: SparkSession, topics_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the energy of each asset and hour."""
    return _write_gold(spark, energy.hourly_energy(spark, topics_dir), "fact_hourly_energy", lake_root)


def hourly_environment(spark: SparkSession, topics_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the average conditions of each asset and hour."""
    return _write_gold(spark, energy.hourly_environment(spark, topics_dir), "fact_hourly_environment", lake_root)


def daily_utilization(spark: SparkSession, topics_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the share of running readings of each asset and day."""
    return _write_gold(spark, energy.daily_utilization(spark, topics_dir), "fact_daily_utilization", lake_root)


def daily_faults(spark: SparkSession, topics_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the faults of each asset and day."""
    return _write_gold(spark, faults.daily_faults(spark, topics_dir), "fact_daily_faults", lake_root)


def _write_quarantine(spark: SparkSession, topics_dir: str, name: str, lake_root: str | None, run_date: str | dt.date) -> DataFrame:
    version, label = _version(spark, lake_root, name), B.run_label(run_date)
    version.write(B.rejects(base.gated(spark, topics_dir, name), label), f"quarantine/{name}", "load_date", only=[label])
    version.publish()
    return B.quarantine_of(version, label).drop("load_date")


def quality_quarantine_telemetry(spark: SparkSession, topics_dir: str, lake_root: str | None = None, run_date=B.DEFAULT_RUN_DATE) -> DataFrame:
    """Write the reading messages without a clean version to the run's quarantine, with raw bytes and one reason."""
    return _write_quarantine(spark, topics_dir, "iot_telemetry", lake_root, run_date)


def quality_quarantine_events(spark: SparkSession, topics_dir: str, lake_root: str | None = None, run_date=B.DEFAULT_RUN_DATE) -> DataFrame:
    """Write the event messages without a clean version to the run's quarantine, with raw bytes and one reason."""
    return _write_quarantine(spark, topics_dir, "events", lake_root, run_date)


def keyed_upsert_assets(
    spark: SparkSession, topics_dir: str, cutoff: str | dt.datetime = "2025-02-01T00:00:00Z", lake_root: str | None = None,
) -> DataFrame:
    """Merge the asset changes before ``cutoff``, then those from it on, into the lake's asset table.

    The table is created if it is absent, and merging the same changes again alters nothing.
    """
    version = _version(spark, lake_root, E.ASSETS.name)
    early = F.col("broker_time") < F.to_timestamp(F.lit(cutoff if isinstance(cutoff, str) else cutoff.isoformat()))
    gated = base.gated(spark, topics_dir, E.ASSETS.name)
    for part in (gated.where(early), gated.where(~early)):
        if merge(version, part, E.ASSETS):
            version.publish()
    return B.silver_of(version).select(*silver.silver_columns(E.ASSETS))

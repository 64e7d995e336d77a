"""Bring rejected readings back into the lake once their measures can be read.

For some hours the source sent measures as encoded decimals, and the gate rejected those
readings.  The repair decodes them from bronze, gates them again, merges the clean ones
into silver and gold, and takes their messages out of quarantine.  All of it shows at
once, so a repair that stops halfway changes nothing and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import entities as E
from gridlake.jobs import batch as B
from gridlake.jobs.merge import merge
from gridlake.operators import quality, silver
from gridlake.operators.encoded import with_plain_measures
from gridlake.session import cut_lineage, scratch_folder
from gridlake.sources.lake import Lake
from gridlake.sources.versions import Version

MESSAGE = ["partition", "offset"]


def repair_readings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Repair the quarantined readings of a lake; returns the silver rows that came from repaired messages.

    A repaired message competes with the versions in silver by its place in the topic, so it
    never replaces a later one.  Messages that still lack a value stay in quarantine.  A second
    repair finds nothing left to do.
    """
    ent, version = E.TELEMETRY, Version(spark, lake, E.TELEMETRY.name)
    held = B.quarantine_of(version)
    unreadable = held.where(F.col("reason") == "bad_value").select(*MESSAGE)
    # Each run of a batch job can hold the same message.
    bronze = with_plain_measures(B.bronze_of(version).drop("load_date")).join(unreadable, MESSAGE, "left_semi").dropDuplicates(MESSAGE)
    repaired = cut_lineage(quality.gate(bronze, ent).where(F.col("reason").isNull()))
    messages = repaired.select(*MESSAGE)
    if merge(version, repaired, ent):
        # Runs, one for each date, whose quarantine held a repaired message.
        runs = [r[0] for r in held.join(messages, MESSAGE, "left_semi").select("load_date").distinct().collect()]
        left = held.where(F.col("load_date").isin(runs)).join(messages, MESSAGE, "left_anti").select(*held.columns)
        version.write(left, f"quarantine/{ent.name}", "load_date", only=runs)
        version.publish()
    chosen = messages.toDF(*silver.SOURCE_COLUMNS)
    return B.silver_of(version).join(chosen, silver.SOURCE_COLUMNS, "left_semi").select(*silver.silver_columns(ent))


def repair_encoded_readings(spark: SparkSession, topics_dir: str, lake_root: str | None = None, run_date=B.DEFAULT_RUN_DATE) -> DataFrame:
    """Run the readings' batch jobs, then repair what they rejected; returns the silver rows repaired."""
    lake = Lake(lake_root or scratch_folder(spark, "repair"))
    B.run_pipeline(spark, topics_dir, lake, run_date, (E.TELEMETRY.name,))
    return repair_readings(spark, lake)

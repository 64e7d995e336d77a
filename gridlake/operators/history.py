"""Every version of a dimension row with the period in which it was valid.

The history follows the messages of a business key in their order.  A clean row
that differs from the one before opens a version, a delete closes it, and what
repeats the current state, like a redelivered message, changes nothing.  A version
holds from ``valid_from`` up to but not including ``valid_to``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.entities import Entity
from gridlake.functions.exact import exact_sum
from gridlake.functions.timeutil import utc_day
from gridlake.operators.latest import MESSAGE_ORDER
from gridlake.operators.skew import salted_join


def versions(gated: DataFrame, ent: Entity) -> DataFrame:
    """The versions of a dimension from its gated messages, numbered from 1 per business key.

    The windows only compare a row with its neighbours, so a key with many messages
    is read in order and never held in memory.
    """
    deleted = F.get_json_object(F.col("value").cast("string"), f"$.before.{ent.business_key}")
    changes = gated.where("reason IS NULL OR reason = 'delete'").select(
        F.when(F.col("op") == "d", deleted).otherwise(F.col(ent.business_key)).alias("_key"),
        F.when(F.col("op") != "d", F.struct(*ent.field_names)).alias("_row"),
        *MESSAGE_ORDER,
    ).where("_key IS NOT NULL")
    order = Window.partitionBy("_key").orderBy(*MESSAGE_ORDER)
    changed = changes.withColumn("_before", F.lag("_row").over(order)).where(~F.col("_row").eqNullSafe(F.col("_before")))
    numbered = changed.select(
        "_row",
        F.count("_row").over(order).cast("int").alias("version"),
        F.col("broker_time").alias("valid_from"),
        F.lead("broker_time").over(order).alias("valid_to"),
    )
    return numbered.where("_row IS NOT NULL").select("version", "valid_from", "valid_to", "_row.*")


def periods(history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Periods in which ``columns`` stayed the same, without gaps: ``_from`` (NULL: ever) up to ``_to`` (NULL: open).

    The first period reaches back before the first version, and a deleted row's last
    state goes on, so each instant has exactly one period of every known key.
    """
    order = Window.partitionBy(key).orderBy("version")
    state = F.struct(*columns)
    changed = history.select(key, "version", "valid_from", *columns, F.lag(state).over(order).alias("_before")).where(
        (F.col("version") == 1) | ~state.eqNullSafe(F.col("_before"))
    )
    return changed.select(
        key, *columns, F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"), F.lead("valid_from").over(order).alias("_to")
    )


def energy_by_type(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Energy per UTC day and the type and manufacturer that each reading's asset had at the time."""
    kinds = ["asset_type", "manufacturer"]
    rows = readings.select("id", "asset_id", "timestamp", "power_consumption")
    placed = salted_join(rows, periods(history, "asset_id", kinds), ["asset_id"], how="left", salt_by=["id"]).where(
        "(_from IS NULL OR timestamp >= _from) AND (_to IS NULL OR timestamp < _to)"
    )
    return placed.groupBy(utc_day("timestamp").alias("day"), *kinds).agg(
        exact_sum("power_consumption").alias("energy"), F.count(F.lit(1)).alias("readings")
    )

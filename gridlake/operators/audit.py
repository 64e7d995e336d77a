"""Audits of the source's declared constraints over the rows it holds.

The source enforced NOT NULL, UNIQUE and CHECK rules but not its foreign keys,
and the change history can break all of them once versions, deletes and
re-inserts are replayed.  Audits run on the *held* rows: per primary key the
typed image of its latest r, c or u message, deletes not applied.

Uniqueness is checked with grouped counts (partial aggregation, skew-safe)
and foreign keys with anti-joins against the distinct target keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import entities as E


def not_null_violations(held: DataFrame, ent: E.Entity) -> DataFrame:
    """(entity, key_id, column_name) for each NOT NULL column whose typed value is NULL."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ent.not_null]))
    return held.select(F.lit(ent.name).alias("entity"), "key_id", F.explode(broken).alias("column_name"))


def duplicate_business_keys(held: DataFrame, ent: E.Entity) -> DataFrame:
    """Business keys held by two or more primary keys."""
    bk = ent.business_key
    return (
        held.where(F.col(bk).isNotNull())
        .groupBy(F.col(bk).alias("business_key"))
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.min("key_id").alias("min_key_id"),
            F.max("key_id").alias("max_key_id"),
        )
        .where(F.col("holders") >= 2)
        .select(F.lit(ent.name).alias("entity"), "business_key", "holders", "min_key_id", "max_key_id")
    )


READING_NATURAL_KEY = ["site_id", "building_id", "asset_id", "sensor_id", "timestamp"]


def duplicate_reading_keys(held_readings: DataFrame) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in READING_NATURAL_KEY])
    return (
        held_readings.where(present)
        .groupBy(*READING_NATURAL_KEY)
        .agg(F.count(F.lit(1)).alias("readings"), F.min("key_id").alias("min_key_id"), F.max("key_id").alias("max_key_id"))
        .where(F.col("readings") >= 2)
    )


def dangling_references(held: dict[str, DataFrame]) -> DataFrame:
    """(entity, key_id, column_name, value) for references that match no held target.

    The distinct referenced values (far fewer than rows: readings repeat a
    few thousand asset and sensor ids) are checked against the targets first;
    only the rows holding a dangling value are then joined back.
    """
    parts = []
    for name, rows in held.items():
        ent = E.entity(name)
        for column, target_name, target_col in ent.foreign_keys:
            if target_name not in held:
                continue
            targets = held[target_name].where(F.col(target_col).isNotNull()).select(
                F.col(target_col).alias("value")
            ).distinct()
            refs = rows.where(F.col(column).isNotNull()).select("key_id", F.col(column).alias("value"))
            dangling = refs.select("value").distinct().join(targets, "value", "left_anti")
            parts.append(refs.join(dangling, "value", "inner").select(
                F.lit(name).alias("entity"), "key_id", F.lit(column).alias("column_name"), "value"
            ))
    return reduce(DataFrame.unionByName, parts).select("entity", "key_id", "column_name", "value")


def check_violations(held_events: DataFrame) -> DataFrame:
    """Event type or severity outside the declared values, case-sensitively."""
    rules = [("event_type", E.EVENT_TYPES), ("severity", E.SEVERITIES)]
    broken = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, allowed in rules
    ]))
    return held_events.select("key_id", F.explode(broken).alias("_v")).select(
        "key_id", "_v.column_name", "_v.value"
    )


def invalid_timestamps(typed: DataFrame, entity_name: str, max_age_days: int = 365) -> DataFrame:
    """Messages whose event time is unreadable, after ingestion, or implausibly old.

    ``typed`` is a typed image frame with ``_text_timestamp`` and ``key_id``.
    """
    ts, ing = F.col("timestamp"), F.col("ingested_at")
    both = ts.isNotNull() & ing.isNotNull()
    age = dt.timedelta(days=max_age_days)
    rules = [
        ("unparsable", F.col("_text_timestamp").isNotNull() & ts.isNull()),
        ("future", both & (ts > ing)),
        ("stale", both & (ts < ing - F.lit(age))),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return typed.select(
        F.lit(entity_name).alias("entity"), "partition", "offset", F.explode(broken).alias("rule"), "key_id"
    )


"""Constraint audits over the rows the source holds, and reading consistency checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridlake import entities as E
from gridlake.operators import analytics, audit, changes
from gridlake.operators.changes import key_id
from gridlake.plans import base


def audit_not_null(spark: SparkSession, topics_dir: str) -> DataFrame:
    parts = [audit.not_null_violations(base.held_typed(spark, topics_dir, n), E.entity(n)) for n in E.ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def audit_unique_keys(spark: SparkSession, topics_dir: str) -> DataFrame:
    parts = [
        audit.duplicate_business_keys(base.held_typed(spark, topics_dir, n), E.entity(n))
        for n, ent in E.ENTITIES.items() if ent.business_key
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_reading_natural_key(spark: SparkSession, topics_dir: str) -> DataFrame:
    return audit.duplicate_reading_keys(base.held_typed(spark, topics_dir, "iot_telemetry"))


def audit_foreign_keys(spark: SparkSession, topics_dir: str) -> DataFrame:
    held = {n: base.held_typed(spark, topics_dir, n) for n in E.ENTITIES}
    return audit.dangling_references(held)


def audit_check_values(spark: SparkSession, topics_dir: str) -> DataFrame:
    return audit.check_violations(base.held_typed(spark, topics_dir, "events"))


def invalid_timestamps(spark: SparkSession, topics_dir: str, max_age_days: int = 365) -> DataFrame:
    parts = []
    for name in E.FACTS:
        ent = E.entity(name)
        typed = changes.type_images(base.decoded(spark, topics_dir, name), ent).withColumn("key_id", key_id("key"))
        parts.append(audit.invalid_timestamps(typed, name, max_age_days))
    return reduce(DataFrame.unionByName, parts)


def reading_consistency(spark: SparkSession, topics_dir: str) -> DataFrame:
    return analytics.reading_consistency(
        base.readings(spark, topics_dir),
        base.dimension(spark, topics_dir, "assets"),
        base.dimension(spark, topics_dir, "sensors"),
        base.dimension(spark, topics_dir, "buildings"),
        base.dimension(spark, topics_dir, "sites"),
    )

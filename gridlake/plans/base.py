"""Shared building blocks for queries that start from a folder of change topics.

Each function takes a session and the folder holding the six topic tables
(``cdc_sites`` ... ``cdc_events``) and returns a lazy DataFrame; nothing runs
until a query's result is used.  Queries compose these so every number is
derived from the whole topics by the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake import entities as E
from gridlake.functions import parsing
from gridlake.operators import changes, quality, silver
from gridlake.sources.topics import read_topic


def messages(spark: SparkSession, topics_dir: str, name: str) -> DataFrame:
    return read_topic(spark, topics_dir, E.entity(name))


def decoded(spark: SparkSession, topics_dir: str, name: str) -> DataFrame:
    ent = E.entity(name)
    return changes.decode(read_topic(spark, topics_dir, ent), ent)


def gated(spark: SparkSession, topics_dir: str, name: str) -> DataFrame:
    ent = E.entity(name)
    return quality.gate(decoded(spark, topics_dir, name), ent)


def silver_table(spark: SparkSession, topics_dir: str, name: str, with_time: bool = False) -> DataFrame:
    ent = E.entity(name)
    return silver.silver_table(gated(spark, topics_dir, name), ent, with_time)


def readings(spark: SparkSession, topics_dir: str) -> DataFrame:
    """The silver readings: latest clean version per id."""
    return silver_table(spark, topics_dir, "iot_telemetry")


def events(spark: SparkSession, topics_dir: str) -> DataFrame:
    """The silver events: latest clean version per id."""
    return silver_table(spark, topics_dir, "events")


def dimension(spark: SparkSession, topics_dir: str, name: str) -> DataFrame:
    """A current dimension table: latest version per business key."""
    ent = E.entity(name)
    if ent.model != E.DIMENSION:
        raise ValueError(f"{name} is not a dimension")
    return silver_table(spark, topics_dir, name)


def held_typed(spark: SparkSession, topics_dir: str, name: str) -> DataFrame:
    """Typed rows the source holds per primary key, deletes not applied."""
    ent = E.entity(name)
    held = silver.held_rows(decoded(spark, topics_dir, name), ent)
    return held.select(
        "key_id",
        *[parsing.typed(kind, col).alias(col) for col, kind in ent.fields],
        *[held[col].alias(f"_text_{col}") for col in ent.field_names],
    )

"""Silver tables: the current clean version of every reading, event and dimension row.

Facts are keyed on ``id`` and dimensions on their business key.  The winner
per key is the clean version from the latest message (broker time, partition,
offset); a newer message that fails the gate leaves the older version in
place, and deletes remove nothing.  The chosen message is recorded as
``source_partition`` and ``source_offset`` (and ``source_time``, kept only
where a later merge has to compare versions) so a replay can never undo a
newer value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.entities import Entity
from gridlake.operators.latest import MESSAGE_ORDER, latest_per_key
from gridlake.functions.parsing import to_bigint
from gridlake.operators.changes import IMAGE_OPS, key_id

SOURCE_COLUMNS = ["source_partition", "source_offset"]
ORDER_COLUMNS = ["source_time", "source_partition", "source_offset"]


def silver_columns(ent: Entity, with_time: bool = False) -> list[str]:
    return ent.field_names + SOURCE_COLUMNS + (["source_time"] if with_time else [])


def as_versions(clean: DataFrame, ent: Entity) -> DataFrame:
    """Clean gated rows as versions carrying their source message position."""
    return clean.select(
        *ent.field_names,
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("broker_time").alias("source_time"),
    )


def latest_versions(versions: DataFrame, ent: Entity, with_time: bool = False) -> DataFrame:
    """One row per merge key: the version from the latest message."""
    cols = silver_columns(ent, with_time=True)
    out = latest_per_key(versions, [ent.merge_key], ORDER_COLUMNS, cols)
    return out.select(*silver_columns(ent, with_time))


def silver_table(gated: DataFrame, ent: Entity, with_time: bool = False) -> DataFrame:
    """The silver table of an entity from its gated messages."""
    clean = gated.where(F.col("reason").isNull())
    return latest_versions(as_versions(clean, ent), ent, with_time)


def last_change_is_delete(decoded: DataFrame) -> DataFrame:
    """Ids whose latest valid message (op r, c, u or d) is a delete.

    A delete's id is read from its before-image, any other message's from its
    after-image; tombstones and malformed messages do not count.
    """
    valid = decoded.where(F.col("op").isNotNull()).select(
        F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("id")).alias("_id_text"),
        "op", *MESSAGE_ORDER,
    )
    with_id = valid.select(to_bigint("_id_text").alias("id"), "op", *MESSAGE_ORDER)
    last = latest_per_key(with_id, ["id"], MESSAGE_ORDER, ["id", "op"])
    return last.where(F.col("op") == "d").select("id")


def held_rows(decoded: DataFrame, ent: Entity) -> DataFrame:
    """The row a source table holds per primary key, deletes not applied.

    For each ``key_id`` (the id in the message key) the decoded image of its
    latest r, c or u message.  Typing is left to the caller.
    """
    images = decoded.where(F.col("op").isin(*IMAGE_OPS)).withColumn("key_id", key_id("key"))
    cols = ["key_id"] + ent.field_names
    return latest_per_key(images, ["key_id"], MESSAGE_ORDER, cols)

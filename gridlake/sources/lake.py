"""The lake: bronze, silver, quarantine and gold tables under one root folder.

Layout (every table is Parquet; the root must be shared storage)::

    bronze/<entity>/load_date=yyyyMMdd      decoded messages of a run
    quarantine/<entity>/load_date=yyyyMMdd  rejects of a run
    silver/<fact>/load_date=yyyyMMdd        readings and events by event date
    silver/<dimension>                      one current table per dimension
    places/<fact>/block=N                   the event date of each reading and event
    gold/fact_*/load_date=yyyyMMdd          aggregates by event date
    gold/dim_*                              published dimensions
    versions/<entity>/version=N             which folders of the tables above are current
    stream/bronze/<entity>/batches=G/batch_id=N      stream bronze by micro-batch
    stream/quarantine/<entity>/batches=G/batch_id=N  stream rejects by micro-batch
    stream/merged/<table>/<entity>/level=N  the same rows in few files, once merged
    offsets/<entity>                        where a live tail started
    checkpoints/<entity>                    streaming checkpoints
    live_tail/                              messages after a tail's start, laid out like a lake

Tables listed up to ``gold`` are read and written through
``gridlake.sources.versions``; below each partition they have a folder for every
write, ``written=...``.  Batch and streaming share them, so either can maintain them
(one writer per entity at a time).  The stream's own tables are replaced partition
by partition.  Readers always pass a schema, so partition values stay text and empty
tables read as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def stream_bronze(self, entity: str) -> str:
        return self.path("stream", "bronze", entity)

    def stream_quarantine(self, entity: str) -> str:
        return self.path("stream", "quarantine", entity)

    def offsets(self, entity: str) -> str:
        return self.path("offsets", entity)

    def checkpoint(self, entity: str) -> str:
        return self.path("checkpoints", entity)


def with_partition_column(schema: T.StructType, column: str, kind: T.DataType | None = None) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(column, kind or T.StringType())])


def overwrite_partition(df: DataFrame, table: str, column: str, value: str | int) -> None:
    """Replace one partition of a table with ``df`` (without the partition column)."""
    df.drop(column).write.mode("overwrite").parquet(f"{table}/{column}={value}")


def overwrite_table(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Replace a whole table; a partitioned one is rebalanced on its partition column.

    Partitions that ``df`` no longer has go too, whatever overwrite mode the session sets.
    """
    if partition_by:
        (
            df.hint("rebalance", partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(partition_by)
            .parquet(table)
        )
    else:
        df.write.mode("overwrite").parquet(table)


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a lake table with its schema; a table never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register lake tables as temporary views so they can be queried with Spark SQL.

    Pass only the columns a query needs (``df.select(...)``) and the scan reads
    only those; returns the view names.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)

"""Versions of the lake's tables: new files, then one small manifest that names the current ones.

Tables that change together form a group, one for each entity: its bronze, quarantine,
silver and gold tables, and the offsets consumed from its topic.  A change writes new
folders beside the current ones and names them in a manifest, a single file.  Until that
file is there, readers see the old version of all the group's tables, and from then on
the new one.  A change that stops earlier leaves folders that nobody reads, so it can
simply be made again.  Earlier versions stay readable.

A group has one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.sources.lake import Lake, read_table

MANIFEST = T.StructType([T.StructField(name, T.StringType()) for name in ("table", "part", "written")])
CONSUMED = "consumed"  # the table name under which a manifest keeps offsets


class Version:
    """A group's tables as they are, with the changes made through it since.

    Manifests have a row for each partition, so their size follows the calendar and the
    number of runs, not the number of rows.
    """

    def __init__(self, spark: SparkSession, lake: Lake, group: str, number: int | None = None):
        self.spark, self.lake, self.group = spark, lake, group
        self._manifests = lake.path("versions", group)
        self.number = self._latest() if number is None else number
        self.consumed: dict[int, int] = {}
        self._folders: dict[str, dict[str, list[str]]] = {}
        self._new: dict[str, list[tuple[str, str]]] = {}
        if self.number:
            for table, part, written in read_table(spark, f"{self._manifests}/version={self.number}", MANIFEST).collect():
                if table == CONSUMED:
                    self.consumed[int(part)] = int(written)
                else:
                    self._folders.setdefault(table, {}).setdefault(part, []).append(written)

    def _latest(self) -> int:
        files = read_table(self.spark, self._manifests, MANIFEST).inputFiles()
        return max((int(re.search(r"version=(\d+)", f)[1]) for f in files), default=0)

    def has(self, table: str) -> bool:
        return table in self._folders

    def writes(self, table: str, part: str) -> int:
        """How many writes the current rows of a partition come from."""
        return len(self._folders.get(table, {}).get(part, []))

    def forget(self, table: str) -> None:
        """Leave a table out of the next version."""
        self._folders.pop(table, None)

    def write(self, rows: DataFrame, table: str, column: str | None = None, only: Collection[str] | None = None, append: bool = False) -> None:
        """Replace a table with ``rows``, partitioned by ``column``; it shows once the version is published.

        With ``only``, the partitions of these values are replaced, and those left
        without rows go; other partitions stay.  With ``append``, all current rows stay.
        """
        path, folder = self.lake.path(table), f"c{uuid.uuid4().hex}"
        if column is None:
            rows.write.parquet(f"{path}/written={folder}")
            values = [""]
        else:
            # Adaptive execution gathers each value's rows into few files and splits a heavy value.
            dealt = rows.hint("rebalance", column).withColumn("written", F.lit(folder))
            dealt.write.mode("append").partitionBy(column, "written").parquet(path)
            files = read_table(self.spark, f"{path}/{column}=*/written={folder}", rows.schema).inputFiles()
            values = sorted({re.search(f"/{column}=([^/]*)/", f)[1] for f in files})
        held = self._folders.get(table, {})
        kept = dict(held) if append else {} if only is None else {v: f for v, f in held.items() if v not in set(only)}
        for value in values:
            kept[value] = [*kept.get(value, []), folder]
        self._folders[table] = kept
        self._new[table] = [(value, folder) for value in values]

    def write_part(self, rows: DataFrame, table: str, column: str, value: str) -> None:
        """Replace one partition with ``rows``, which lack its column, as they are dealt: nothing is shuffled."""
        folder = f"c{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.lake.path(table)}/{column}={value}/written={folder}")
        self._folders[table] = {**self._folders.get(table, {}), value: [folder]}
        self._new[table] = [(value, folder)]

    def _read(self, table: str, schema: T.StructType, column: str | None, folders: list[tuple[str, str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        path = self.lake.path(table)
        places = [f"{path}/{column}={value}/written={folder}" if column else f"{path}/written={folder}" for value, folder in folders]
        return self.spark.read.option("basePath", path).schema(schema).parquet(*places).select(*schema.fieldNames())

    def read(self, table: str, schema: T.StructType, column: str | None = None, only: Collection[str] | None = None) -> DataFrame:
        """A table's rows, of the partitions in ``only`` if given; no other folder is listed."""
        wanted = None if only is None else set(only)
        held = self._folders.get(table, {})
        return self._read(table, schema, column, [(v, f) for v, fs in held.items() if wanted is None or v in wanted for f in fs])

    def read_new(self, table: str, schema: T.StructType, column: str | None = None) -> DataFrame:
        """The rows last written to a table through this object."""
        return self._read(table, schema, column, self._new.get(table, []))

    def publish(self) -> None:
        """Make all changes visible at once."""
        rows = [(table, value, folder) for table, parts in self._folders.items() for value, folders in parts.items() for folder in folders]
        rows += [(CONSUMED, str(partition), str(offset)) for partition, offset in self.consumed.items()]
        manifest = self.spark.createDataFrame(rows or [("", "", "")], MANIFEST).coalesce(1)
        manifest.write.mode("append").parquet(f"{self._manifests}/version={self.number + 1}")
        self.number += 1

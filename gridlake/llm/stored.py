"""Tables written once to shared storage and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.session import scratch_folder


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a new Parquet table under the session's shared folder.

    What led to them runs once, and a lost executor doesn't run it again.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

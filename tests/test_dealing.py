"""Work is dealt over all tasks, and big tables are not stored or moved more often than needed."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.jobs import batch as B
from gridlake.sources.lake import Lake
from gridlake.sources.topics import MESSAGE_SCHEMA, read_topic
from gridlake.sources.versions import Version
from tests.topics import CHANGELOG, write_topic


def test_messages_of_one_row_group_are_dealt_to_all_cores(spark, scratch):
    messages = spark.range(20_000).selectExpr(
        "cast(id AS string) AS key", "sha2(cast(id AS string), 256) AS value", "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp",
    )
    path = f"{scratch}/cdc_telemetry.parquet"
    messages.select(*(F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA)).coalesce(1).write.parquet(path)
    size = sum(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))
    settings = {"spark.sql.files.maxPartitionBytes": str(size // 5), "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert spark.read.parquet(path).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        dealt = read_topic(spark, scratch, "iot_telemetry").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in dealt) == 20_000
    assert max(r["count"] for r in dealt) < 10_000


def test_batch_jobs_store_no_rows_for_later(spark, scratch, monkeypatch):
    write_topic(spark, scratch, "iot_telemetry", CHANGELOG)
    lake = Lake(f"{scratch}/lake")

    def fail(*_):
        raise AssertionError("rows were stored")

    monkeypatch.setattr(type(spark.range(1)), "persist", fail)
    B.run_pipeline(spark, scratch, lake, entities=("iot_telemetry",))
    bronze, silver = B.read_bronze(spark, lake, "iot_telemetry"), B.read_silver(spark, lake, "iot_telemetry")
    assert bronze.count() == len(CHANGELOG) and not silver.isEmpty()


def test_a_part_is_replaced_as_its_rows_are_dealt(spark, scratch):
    version = Version(spark, Lake(scratch), "iot_telemetry")
    for first, value in ((0, "a"), (10, "b"), (20, "a")):
        version.write_part(spark.range(first, first + 10, numPartitions=3), "bronze/t", "load_date", value)
    assert len(glob.glob(f"{scratch}/bronze/t/load_date=b/*/*.parquet")) == 3
    version.publish()
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("load_date", T.StringType())])
    rows = Version(spark, Lake(scratch), "iot_telemetry").read("bronze/t", schema, "load_date").collect()
    assert sorted(map(tuple, rows)) == [*((n, "b") for n in range(10, 20)), *((n, "a") for n in range(20, 30))]

"""Batch jobs: source to bronze, bronze to silver and quarantine, silver to gold.

Each stage reads the previous stage's tables from the lake, so the stages can
run as separate processes.  A run is named by its run date (``load_date`` is
its yyyyMMdd text):

* bronze and quarantine keep one partition per run and a run replaces only
  its own partition, so a rerun with the same date changes nothing else;
* every stage publishes what it wrote at once, so a failed one changes nothing;
* silver and gold are recomputed in full from the run's bronze, which holds
  the whole topic, and replaced whole; facts are partitioned by event date.

The gate's two writes (clean rows to silver, rejects to quarantine) each read the
run's bronze: that takes less time than storing every gated row for both, and no memory.
The write to quarantine types only messages that don't look clean at once.  The split is a
predicate, not a set difference, so it costs no extra shuffle.  Query functions that are given no
lake root write to a fresh folder under the session's shared checkpoint
directory and return the table they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import entities as E
from gridlake.functions.timeutil import day_start, load_date_text, utc_day
from gridlake.operators import changes, history, metrics, quality, silver
from gridlake.session import scratch_folder
from gridlake.sources import lake as L
from gridlake.sources.topics import read_topic
from gridlake.sources.versions import Version

DEFAULT_RUN_DATE = "2025-03-31"
FACT_GOLD = ("fact_hourly_energy", "fact_hourly_environment", "fact_daily_utilization", "fact_daily_faults")


def run_label(run_date: str | dt.date) -> str:
    """The yyyyMMdd partition value of a run date."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return d.strftime("%Y%m%d")


# ---------------------------------------------------------------- schemas

def bronze_schema(ent: E.Entity) -> T.StructType:
    return T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("broker_time", T.TimestampType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("op", T.StringType()),
            T.StructField("before_id", T.StringType()),
        ]
        + [T.StructField(name, T.StringType()) for name in ent.field_names]
    )


_TYPES = {
    E.TEXT: T.StringType(), E.BIGINT: T.LongType(), E.INT: T.IntegerType(),
    E.DOUBLE: T.DoubleType(), E.TIMESTAMP: T.TimestampType(), E.DATE: T.DateType(),
}


def silver_schema(ent: E.Entity, with_time: bool = False) -> T.StructType:
    fields = [T.StructField(name, _TYPES[kind]) for name, kind in ent.fields]
    fields += [T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType())]
    if with_time:
        fields.append(T.StructField("source_time", T.TimestampType()))
    return T.StructType(fields)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

_GRAIN = [T.StructField(c, T.StringType()) for c in ("site_id", "building_id", "asset_id")]
GOLD_SCHEMAS = {
    "fact_hourly_energy": T.StructType(_GRAIN + [
        T.StructField("hour", T.TimestampType()), T.StructField("total_power_consumption", T.DoubleType())]),
    "fact_hourly_environment": T.StructType(_GRAIN + [T.StructField("hour", T.TimestampType())] + [
        T.StructField(c, T.DoubleType()) for c in ("avg_temperature", "avg_humidity", "avg_pressure", "avg_vibration")]),
    "fact_daily_utilization": T.StructType(_GRAIN + [
        T.StructField("day", T.DateType()), T.StructField("running_readings", T.LongType()),
        T.StructField("total_readings", T.LongType()), T.StructField("utilization_pct", T.DoubleType())]),
    "fact_daily_faults": T.StructType([
        T.StructField("asset_id", T.StringType()), T.StructField("day", T.DateType())] + [
        T.StructField(c, T.LongType()) for c in
        ("fault_count", "high_severity_count", "medium_severity_count", "low_severity_count")]),
}


def _with_load_date(schema: T.StructType) -> T.StructType:
    return L.with_partition_column(schema, "load_date")


# ---------------------------------------------------------------- readers

def gold_entity(table: str) -> str:
    """The entity whose tables a gold table changes with."""
    return "events" if table == "fact_daily_faults" else "iot_telemetry" if table in GOLD_SCHEMAS else table.removeprefix("dim_")


def bronze_of(version: Version, load_date: str | None = None) -> DataFrame:
    schema = _with_load_date(bronze_schema(E.entity(version.group)))
    return version.read(f"bronze/{version.group}", schema, "load_date", load_date and [load_date])


def silver_of(version: Version, dates: list[str] | None = None) -> DataFrame:
    ent = E.entity(version.group)
    schema = silver_schema(ent, with_time=True)
    if ent.model == E.FACT:
        return version.read(f"silver/{ent.name}", _with_load_date(schema), "load_date", dates)
    return version.read(f"silver/{ent.name}", schema)


def quarantine_of(version: Version, load_date: str | None = None) -> DataFrame:
    return version.read(f"quarantine/{version.group}", _with_load_date(QUARANTINE_SCHEMA), "load_date", load_date and [load_date])


def gold_of(version: Version, table: str) -> DataFrame:
    if table in GOLD_SCHEMAS:
        return version.read(f"gold/{table}", _with_load_date(GOLD_SCHEMAS[table]), "load_date")
    return version.read(f"gold/{table}", silver_schema(E.entity(version.group)))


def read_bronze(spark: SparkSession, lake: L.Lake, name: str, load_date: str | None = None) -> DataFrame:
    return bronze_of(Version(spark, lake, name), load_date)


def read_quarantine(spark: SparkSession, lake: L.Lake, name: str, load_date: str | None = None) -> DataFrame:
    return quarantine_of(Version(spark, lake, name), load_date)


def read_silver(spark: SparkSession, lake: L.Lake, name: str) -> DataFrame:
    return silver_of(Version(spark, lake, name))


def read_gold(spark: SparkSession, lake: L.Lake, table: str) -> DataFrame:
    return gold_of(Version(spark, lake, gold_entity(table)), table)


# ---------------------------------------------------------------- stages

def in_parallel(tasks: list) -> None:
    """Run independent Spark jobs of one stage concurrently; re-raise the first failure.

    Spark schedules jobs submitted from several driver threads side by side,
    so small tables of one stage do not wait for each other.
    """
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()



def extract_to_bronze(spark: SparkSession, topics_dir: str, lake: L.Lake, name: str, run_date=DEFAULT_RUN_DATE) -> None:
    """Read a topic in full, decode it and replace the run's bronze partition."""
    ent = E.entity(name)
    label, version = run_label(run_date), Version(spark, lake, name)
    decoded = changes.decode(read_topic(spark, topics_dir, ent), ent)
    version.write_part(decoded, f"bronze/{name}", "load_date", label)
    version.publish()


def places_table(ent: E.Entity) -> str:
    """The table that says on which event date each id lies; it is rebuilt after silver is rewritten."""
    return f"places/{ent.name}"


def silver_with_event_date(table: DataFrame, ent: E.Entity) -> DataFrame:
    return table.withColumn("load_date", load_date_text(utc_day(ent.event_time)))


def gate_to_silver(spark: SparkSession, lake: L.Lake, name: str, run_date=DEFAULT_RUN_DATE) -> None:
    """Gate the run's bronze: clean versions to silver, rejects to the run's quarantine."""
    ent = E.entity(name)
    label, version = run_label(run_date), Version(spark, lake, name)
    bronze = bronze_of(version, label).drop("load_date")
    table = silver.silver_table(quality.gate(bronze, ent), ent, with_time=True)
    if ent.model == E.FACT:
        write_silver = partial(version.write, silver_with_event_date(table, ent), f"silver/{name}", "load_date")
    else:
        write_silver = partial(version.write, table, f"silver/{name}")
    in_parallel([write_silver, partial(version.write, rejects(quality.rejected(bronze, ent), label), f"quarantine/{name}", "load_date", only=[label])])
    version.forget(places_table(ent))
    version.publish()


def extract_and_gate(spark: SparkSession, topics_dir: str, lake: L.Lake, name: str, run_date=DEFAULT_RUN_DATE) -> None:
    """The first two stages of one entity; entities don't wait for each other."""
    extract_to_bronze(spark, topics_dir, lake, name, run_date)
    gate_to_silver(spark, lake, name, run_date)


def rejects(gated: DataFrame, label: str) -> DataFrame:
    """Rejected messages as quarantine rows of a run."""
    return gated.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames(), F.lit(label).alias("load_date"))


def write_dimension(version: Version) -> None:
    """Copy a silver dimension to gold unchanged."""
    ent = E.entity(version.group)
    version.write(silver_of(version).select(*silver.silver_columns(ent)), f"gold/dim_{ent.name}")


def publish_dimension(spark: SparkSession, lake: L.Lake, name: str) -> None:
    """Publish a dimension's gold table; only the four dimensions are accepted."""
    if E.entity(name).model != E.DIMENSION:
        raise ValueError(f"{name} is not a dimension; gold dimensions are {E.DIMENSIONS}")
    version = Version(spark, lake, name)
    write_dimension(version)
    version.publish()


def telemetry_gold(readings: DataFrame) -> dict[str, DataFrame]:
    """The three telemetry gold tables with their event-date partition column."""
    return {
        "fact_hourly_energy": metrics.hourly_energy(readings).withColumn("load_date", load_date_text(utc_day("hour"))),
        "fact_hourly_environment": metrics.hourly_environment(readings).withColumn("load_date", load_date_text(utc_day("hour"))),
        "fact_daily_utilization": metrics.daily_utilization(readings).withColumn("load_date", load_date_text("day")),
    }


def fault_gold(events: DataFrame) -> DataFrame:
    return metrics.daily_faults(events).withColumn("load_date", load_date_text("day"))


def write_fact_gold(version: Version, dates: list[str] | None = None) -> None:
    """Compute a fact's gold tables from its silver table, for all dates or those given."""
    if version.group == "events":
        version.write(fault_gold(silver_of(version, dates)), "gold/fact_daily_faults", "load_date", only=dates)
        return
    # Each table reads only its own columns of silver.
    tables = telemetry_gold(silver_of(version, dates))
    in_parallel([partial(version.write, df, f"gold/{table}", "load_date", only=dates) for table, df in tables.items()])


def compute_fact_gold(spark: SparkSession, lake: L.Lake, name: str) -> None:
    """Publish the gold tables of readings or events."""
    version = Version(spark, lake, name)
    write_fact_gold(version)
    version.publish()


def run_pipeline(spark: SparkSession, topics_dir: str, lake: L.Lake, run_date=DEFAULT_RUN_DATE,
                 entities: tuple[str, ...] = tuple(E.ENTITIES)) -> None:
    """Source to bronze, bronze to silver and quarantine, silver to gold.

    Stages run in order, each reading the previous stage's tables; within a
    stage the entities are independent and run concurrently.
    """
    in_parallel([partial(extract_to_bronze, spark, topics_dir, lake, n, run_date) for n in entities])
    in_parallel([partial(gate_to_silver, spark, lake, n, run_date) for n in entities])
    gold = [partial(publish_dimension, spark, lake, n) for n in entities if E.entity(n).model == E.DIMENSION]
    gold += [partial(compute_fact_gold, spark, lake, n) for n in entities if E.entity(n).model == E.FACT]
    in_parallel(gold)


def _lake(spark: SparkSession, lake_root: str | None) -> L.Lake:
    return L.Lake(lake_root or scratch_folder(spark, "lake"))


# ---------------------------------------------------------------- queries

def batch_extract_bronze(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                         run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Extract all six topics to bronze; returns the telemetry bronze of the run."""
    lake = _lake(spark, lake_root)
    for name in E.ENTITIES:
        extract_to_bronze(spark, topics_dir, lake, name, run_date)
    cols = changes.decoded_columns(E.TELEMETRY) + ["load_date"]
    return read_bronze(spark, lake, "iot_telemetry", run_label(run_date)).select(*cols)


def batch_silver_gate(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                      run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Extract and gate all six topics; returns the silver readings written."""
    lake = _lake(spark, lake_root)
    for name in E.ENTITIES:
        extract_to_bronze(spark, topics_dir, lake, name, run_date)
        gate_to_silver(spark, lake, name, run_date)
    return read_silver(spark, lake, "iot_telemetry").drop("source_time")


def quarantine_of_run(spark: SparkSession, lake: L.Lake, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    label = run_label(run_date)
    parts = [read_quarantine(spark, lake, n, label).withColumn("entity", F.lit(n)) for n in E.ENTITIES]
    return reduce(DataFrame.unionByName, parts).select(
        "entity", "partition", "offset", "key", "value", "reason", "load_date"
    )


def batch_quarantine(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                     run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every rejected message of the run from all six topics, with one reason."""
    lake = _lake(spark, lake_root)
    for name in E.ENTITIES:
        extract_to_bronze(spark, topics_dir, lake, name, run_date)
        gate_to_silver(spark, lake, name, run_date)
    return quarantine_of_run(spark, lake, run_date)


def batch_gold_dimensions(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                          run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the four dimensions to gold; returns (entity, business_key) written."""
    lake = _lake(spark, lake_root)
    parts = []
    for name in E.DIMENSIONS:
        extract_to_bronze(spark, topics_dir, lake, name, run_date)
        gate_to_silver(spark, lake, name, run_date)
        publish_dimension(spark, lake, name)
        key = E.entity(name).business_key
        parts.append(read_gold(spark, lake, f"dim_{name}").select(
            F.lit(name).alias("entity"), F.col(key).alias("business_key")))
    return reduce(DataFrame.unionByName, parts)


def gold_telemetry_rows(spark: SparkSession, lake: L.Lake) -> DataFrame:
    grain = ["site_id", "building_id", "asset_id"]
    return reduce(DataFrame.unionByName, [
        read_gold(spark, lake, "fact_hourly_energy").select(F.lit("fact_hourly_energy").alias("gold_table"), *grain, F.col("hour").alias("bucket_start")),
        read_gold(spark, lake, "fact_hourly_environment").select(F.lit("fact_hourly_environment").alias("gold_table"), *grain, F.col("hour").alias("bucket_start")),
        read_gold(spark, lake, "fact_daily_utilization").select(F.lit("fact_daily_utilization").alias("gold_table"), *grain, day_start("day").alias("bucket_start")),
    ])


def batch_gold_telemetry(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                         run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Compute the three telemetry gold tables; returns one row per row written."""
    lake = _lake(spark, lake_root)
    extract_to_bronze(spark, topics_dir, lake, "iot_telemetry", run_date)
    gate_to_silver(spark, lake, "iot_telemetry", run_date)
    compute_fact_gold(spark, lake, "iot_telemetry")
    return gold_telemetry_rows(spark, lake)


def batch_gold_faults(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                      run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Compute the daily fault gold table; returns its rows."""
    lake = _lake(spark, lake_root)
    extract_to_bronze(spark, topics_dir, lake, "events", run_date)
    gate_to_silver(spark, lake, "events", run_date)
    compute_fact_gold(spark, lake, "events")
    return read_gold(spark, lake, "fact_daily_faults").drop("load_date")


def table_counts(spark: SparkSession, lake: L.Lake, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows of every table a run writes: 6 bronze, 6 silver, 6 quarantine, 8 gold."""
    label = run_label(run_date)
    versions = {name: Version(spark, lake, name) for name in E.ENTITIES}
    frames = []
    for name, version in versions.items():
        frames.append(("bronze", f"bronze_{name}", bronze_of(version, label)))
        frames.append(("silver", f"silver_{name}", silver_of(version)))
        frames.append(("quarantine", f"quarantine_{name}", quarantine_of(version, label)))
    for table in (*(f"dim_{name}" for name in E.DIMENSIONS), *FACT_GOLD):
        frames.append(("gold", table, gold_of(versions[gold_entity(table)], table)))
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows")
        for layer, table, df in frames
    ]
    return reduce(DataFrame.unionByName, counted)


def batch_full_run(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                   run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Run every stage for all six entities; returns each written table's row count."""
    lake = _lake(spark, lake_root)
    run_pipeline(spark, topics_dir, lake, run_date)
    return table_counts(spark, lake, run_date)


def quarantine_summary(spark: SparkSession, topics_dir: str, lake_root: str | None = None,
                       run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rejected messages per topic and reason, and their share of the topic's messages."""
    lake = _lake(spark, lake_root)
    in_parallel([partial(extract_and_gate, spark, topics_dir, lake, name, run_date) for name in E.ENTITIES])
    label = run_label(run_date)
    rejected = quarantine_of_run(spark, lake, run_date).groupBy("entity", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))
    totals = reduce(DataFrame.unionByName, [
        read_bronze(spark, lake, n, label).agg(F.count(F.lit(1)).alias("messages")).withColumn("entity", F.lit(n))
        for n in E.ENTITIES
    ])
    return rejected.join(totals, "entity", "inner").select(
        "entity", "reason", "rejected", (F.col("rejected") / F.col("messages")).alias("share"))


def register_gold_views(spark: SparkSession, lake: L.Lake) -> list[str]:
    """Expose the gold tables of a lake as SQL views named after them."""
    tables = {f"dim_{n}": read_gold(spark, lake, f"dim_{n}") for n in E.DIMENSIONS}
    tables.update({t: read_gold(spark, lake, t) for t in FACT_GOLD})
    return L.register_views(spark, tables)


def dimension_history(spark: SparkSession, topics_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the history of all assets, of buildings and of plants; returns the table written."""
    table = _lake(spark, lake_root).gold("asset_history")
    parts = []
    for ent in (E.ASSETS, E.PLANT_ASSETS):
        gated = quality.gate(changes.decode(read_topic(spark, topics_dir, ent), ent), ent)
        parts.append(history.versions(gated, ent).select(
            F.lit(ent.name).alias("entity"), "asset_id", "version", "valid_from", "valid_to",
            *[c for c in ent.field_names if c != "asset_id"],
        ))
    written = reduce(DataFrame.unionByName, parts)
    L.overwrite_table(written, table)
    return L.read_table(spark, table, written.schema)

"""Energy, environment, utilization and fault aggregates.

All aggregates are plain ``groupBy().agg()`` with built-in functions, so Spark
plans a partial aggregate before the shuffle and a final one after it; a hot
asset (one may carry a tenth or more of all readings) is combined map-side.
Buckets are UTC hours and days.  Only groups with rows appear; gaps are not
filled.  Power is summed exactly (see ``gridlake.functions.exact``).
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import entities as E
from gridlake.functions.exact import exact_mean, exact_sum
from gridlake.functions.timeutil import utc_day, utc_hour

ASSET_GRAIN = ["site_id", "building_id", "asset_id"]


def _running():
    return F.col("operating_mode") == F.lit(E.RUNNING)


def hourly_energy(readings: DataFrame) -> DataFrame:
    """Sum of power per asset and UTC hour: a sum of samples, not a time integral."""
    return (
        readings.groupBy(*ASSET_GRAIN, utc_hour("timestamp").alias("hour"))
        .agg(exact_sum("power_consumption").alias("total_power_consumption"))
    )


def hourly_environment(readings: DataFrame) -> DataFrame:
    """Unweighted means of the four environment measures per asset and UTC hour."""
    return (
        readings.groupBy(*ASSET_GRAIN, utc_hour("timestamp").alias("hour"))
        .agg(
            exact_mean("temperature").alias("avg_temperature"),
            exact_mean("humidity").alias("avg_humidity"),
            exact_mean("pressure").alias("avg_pressure"),
            exact_mean("vibration").alias("avg_vibration"),
        )
    )


def daily_utilization(readings: DataFrame) -> DataFrame:
    """Share of readings in exactly 'running' mode per asset and UTC day, in percent."""
    agg = readings.groupBy(*ASSET_GRAIN, utc_day("timestamp").alias("day")).agg(
        F.count_if(_running()).alias("running_readings"),
        F.count(F.lit(1)).alias("total_readings"),
    )
    return agg.withColumn(
        "utilization_pct", (F.col("running_readings") / F.col("total_readings")) * F.lit(100)
    )


def daily_faults(events: DataFrame) -> DataFrame:
    """Fault events (event_type exactly 'Fault') per asset and UTC day, by severity."""
    faults = events.where(F.col("event_type") == F.lit("Fault"))
    return fault_counts(faults, ["asset_id"], utc_day("timestamp").alias("day"))


def fault_counts(faults: DataFrame, keys: list[str], day) -> DataFrame:
    return faults.groupBy(*keys, day).agg(
        F.count(F.lit(1)).alias("fault_count"),
        F.count_if(F.col("severity") == "High").alias("high_severity_count"),
        F.count_if(F.col("severity") == "Medium").alias("medium_severity_count"),
        F.count_if(F.col("severity") == "Low").alias("low_severity_count"),
    )


def daily_site_energy(hourly: DataFrame, time_col: str = "hour", power_col: str = "total_power_consumption") -> DataFrame:
    """Energy per site and UTC day, exactly.

    Takes hourly energy rows, or readings (``time_col="timestamp"``,
    ``power_col="power_consumption"``): sums are exact, so rolling up the hours
    or summing the readings directly gives the same totals, and the latter
    saves the shuffle to the hourly grain.
    """
    return hourly.groupBy("site_id", utc_day(time_col).alias("day")).agg(
        exact_sum(power_col).alias("daily_energy")
    )


def site_energy_baseline(daily: DataFrame) -> DataFrame:
    """Per site: number of days, mean and sample standard deviation of daily energy."""
    return daily.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("days"),
        exact_mean("daily_energy").alias("avg_energy"),
        F.stddev_samp("daily_energy").alias("stddev_energy"),
    )


def site_daily_rollup(readings: DataFrame) -> DataFrame:
    """Building-day and site-day energy and running share, from sums and counts.

    The site level aggregates the building rows, never their percentages, so
    it is not an average of averages.  Both levels come from one shuffle of
    the readings: the site rows re-aggregate the small building result.
    """
    building = readings.groupBy("site_id", "building_id", utc_day("timestamp").alias("day")).agg(
        exact_sum("power_consumption").alias("energy"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(_running()).alias("running_readings"),
    )
    site = building.groupBy("site_id", "day").agg(
        exact_sum("energy").alias("energy"),
        F.sum("readings").alias("readings"),
        F.sum("running_readings").alias("running_readings"),
    )
    cols = ["level", "site_id", "building_id", "day", "energy", "readings", "running_readings"]
    both = building.select(F.lit("building").alias("level"), *cols[1:]).unionByName(
        site.select(F.lit("site").alias("level"), "site_id", F.lit(None).cast("string").alias("building_id"),
                    "day", "energy", "readings", "running_readings")
    )
    return both.withColumn(
        "utilization_pct", F.col("running_readings") / F.col("readings") * F.lit(100)
    )


def building_hourly_utilization(readings: DataFrame) -> DataFrame:
    """Running share per building and UTC hour over raw readings: 100 × running / all."""
    agg = readings.groupBy("building_id", utc_hour("timestamp").alias("hour")).agg(
        F.count_if(_running()).alias("_running"), F.count(F.lit(1)).alias("_all")
    )
    return agg.select(
        "building_id", "hour", (F.lit(100.0) * F.col("_running") / F.col("_all")).alias("utilization_pct")
    )


def local_daily_energy(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy and number of readings per site and day on the site's own clock.

    A site without a row or without the exact name of an IANA time zone counts in UTC.
    The session's time zone has no part in it.
    """
    # "localtime" and "Factory" are entries of zone folders, not zones that name a place's clock.
    names = sorted(available_timezones() - {"localtime", "Factory"})
    # The names come from Python; Spark doesn't know all of them.
    known = F.col("timezone").isin(*names) & F.try_to_timestamp(F.concat(F.lit("2000-01-01 00:00:00 "), "timezone")).isNotNull()
    zones = sites.select("site_id", F.when(known, F.col("timezone")).alias("_zone"))
    utc = "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(unix_micros(timestamp) AS DECIMAL(20, 0)) / 1000000)"
    placed = readings.select("site_id", "timestamp", "power_consumption").join(zones, "site_id", "left").withColumn("timezone", F.coalesce("_zone", F.lit("UTC")))
    day = F.to_date(F.expr(f"convert_timezone('UTC', timezone, {utc})"))
    return placed.groupBy("site_id", day.alias("local_day"), "timezone").agg(
        exact_sum("power_consumption").alias("daily_energy"), F.count(F.lit(1)).alias("readings")
    )

"""Daily site energy as first reported, beside its final figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.exact import SCALE, exact_sum, large, scaled
from gridlake.functions.timeutil import utc_day
from gridlake.operators.latest import latest_per_key

DAY_MICROS = 86_400_000_000


def site_energy_restatements(versions: DataFrame, grace: int = 86_400) -> DataFrame:
    """Energy per site and UTC day from the messages up to ``grace`` seconds after the day, and from all.

    ``versions`` are the clean versions of readings with their message positions.  All
    report times lie whole days apart, so of the versions of a reading that arrived
    between two of them only the last can count: they are reduced to one before each
    is compared with the next.  A version is reported if it came before its day's
    report time and the next one did not, and final if none follows.
    """
    since = F.unix_micros("broker_time") - F.lit(grace * 1_000_000)
    slices = versions.withColumn("_slice", ((since - F.pmod(since, F.lit(DAY_MICROS))) / DAY_MICROS).cast("long"))
    columns = ["id", "_slice", "site_id", "timestamp", "power_consumption"]
    last = latest_per_key(slices, ["id", "_slice"], ["broker_time", "partition", "offset"], columns)
    following = F.lead("_slice").over(Window.partitionBy("id").orderBy("_slice"))
    rows = last.withColumn("day", utc_day("timestamp")).withColumn("_next", following)
    day = F.unix_date("day")
    reported = (F.col("_slice") <= day) & (F.col("_next").isNull() | (F.col("_next") > day))
    power = F.col("power_consumption")
    before, after = F.when(F.col("_reported"), power), F.when(F.col("_next").isNull(), power)
    change = F.coalesce(F.sum(scaled(after)), F.lit(0)) - F.coalesce(F.sum(scaled(before)), F.lit(0))
    return (
        rows.withColumn("_reported", reported)
        .where(F.col("_reported") | F.col("_next").isNull())
        .groupBy("site_id", "day")
        .agg(
            exact_sum(before).alias("reported_energy"),
            exact_sum(after).alias("final_energy"),
            (change.cast("double") / float(SCALE) + F.sum(large(after)) - F.sum(large(before))).alias("energy_change"),
            F.count_if("_reported").alias("reported_readings"),
            F.count_if(F.col("_next").isNull()).alias("final_readings"),
        )
    )

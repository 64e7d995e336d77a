"""gridlake: change-data-capture ETL and analytics for connected-building telemetry on Spark.

The package decodes change topics of a buildings database (sites, buildings,
assets, sensors, readings and events), gates and de-duplicates them, keeps
bronze, silver and gold tables in batch or with Structured Streaming, and
answers energy, utilization, fault and hierarchy questions, all as DataFrame
plans that Catalyst optimizes.
"""

__version__ = "0.1.0"

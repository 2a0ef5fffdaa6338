"""nearfield: located, labelled customer records analysed with Spark DataFrames.

The library profiles and cleans raw location and event-label deliveries,
finds every pair of customers within a radius with an exact, skew-aware grid
join, builds pair and per-customer proximity tables, ranks and audits
communes, and keeps rerunnable daily and weekly history in partitioned
Parquet. Every operator is a function of DataFrames that uses the caller's
SparkSession; only the jobs in ``nearfield.plans`` and ``nearfield.streaming``
write data.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""viewtally: page-view analytics on Spark.

Raw desktop (PC) and mobile (MB) collector logs are parsed into a page-view
table stored as one Parquet slice per device and arrival day.  Reports count
page views and exact distinct visitors by hour, browser, operating system,
hour of day and location, and, from an outside demographic feed, by age and
gender.  Published report tables are kept current with keyed upserts.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan; only the few steps Spark has no operator for (heavy
hitters, session merging in streams) run as Arrow-batched pandas functions.
"""

__all__ = ["schema"]

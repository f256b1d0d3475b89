"""weblens: web-traffic analytics on Spark.

Raw tracker messages are cleaned into typed hits, stored as a searchable
history table, and summarised into a daily report of page views, unique
visitors, sessions, new IP addresses and new visitors.  Everything is a
function from DataFrames to DataFrames, so the same logic runs as a batch
backfill or inside a Structured Streaming job.
"""

__version__ = "0.1.0"

"""Ready-to-run jobs over a folder of stored tables.

Each function takes a SparkSession and the folder that holds the tables
(``weblog_messages``, ``weblog_history``, ``traffic_report``,
``profile_lines``, ``profile_cells`` as Parquet) and returns the result
DataFrame, declared lazily so Catalyst can prune and push down.  Jobs that
write tables put them in a new folder under the session's shared
checkpoint root and return what they wrote, read back.
"""

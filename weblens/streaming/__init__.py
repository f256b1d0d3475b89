"""Structured Streaming jobs over the tracker message stream.

Every job reads the stream with an explicit schema, keeps its progress in a
checkpoint folder, and writes outputs that are safe to rewrite when Spark
replays a micro-batch after a failure: each batch's files go to a folder
named by the batch id and are replaced, never appended twice.
"""

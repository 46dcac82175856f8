"""Streaming jobs that consume the bar feed.

Messages can be arbitrarily late, out of order or duplicated, so a watermark cannot bound Spark's
state store. Instead, the jobs keep their state in partitioned tables and read only the partitions
affected by each micro-batch. All updates are idempotent, which together with the stream's
checkpoint prevents data loss and duplicates on restart.
"""

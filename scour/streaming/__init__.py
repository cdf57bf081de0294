"""Repeated loads: scheduled full snapshots and incremental weekly arrivals.

Both keep their state in the tables themselves, one partition per load, and write each
load by replacing only its own partition. ``foreachBatch`` is at-least-once, so a batch
replayed after a failure rewrites the same partition with the same rows instead of
appending them twice.
"""

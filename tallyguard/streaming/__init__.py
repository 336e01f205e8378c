"""Structured Streaming jobs.

Each job takes a stream and an output directory, starts a query and returns it. The checkpoint is
stored in that directory alongside the tables, and each micro-batch is committed as one load keyed
by its batch id, giving exactly-once output across restarts. No job sets a watermark, so late data
is never dropped.

Without an ``interval``, a job processes the available data and stops, which suits scheduled runs.
With a trigger interval such as ``"10 seconds"``, it keeps running.
"""

"""Structured Streaming jobs.

Each ``start_*`` function takes a stream and returns the running query. If ``every`` is set, the query
triggers at that interval until stopped; otherwise it processes the available data and terminates. Changes
can arrive days late and must still be applied, so no job uses a watermark to drop late data.
"""

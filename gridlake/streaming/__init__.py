"""Structured Streaming jobs whose output is independent of batching, arrival order and restarts.

Functions that take streams return a ``DataStreamWriter``: set a checkpoint location and a
trigger, then start it. The corresponding ``(spark, data_dir)`` function backfills the job from
stored tables and returns the final table.
"""

"""Batch jobs on the racing tables.

A job is a function that takes ``(spark, data_dir)``, reads the tables in ``data_dir`` and returns
a report. Jobs that write tables use a new scratch directory and delegate to a companion function
that takes the output path as an argument.
"""

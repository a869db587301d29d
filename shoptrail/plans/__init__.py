"""Batch reports and maintenance jobs.

Each module defines DataFrame transformations, followed by named queries that take
``(spark, data_dir)`` and apply the transformations to the tables in that directory.
"""

"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by the jobs that run them on a directory
of tables. Jobs take ``(spark, data_dir)``.
"""

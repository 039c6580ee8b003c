"""Batch jobs and queries, organized by subject.

Each module has two layers: DataFrame transformations that contain the logic, and entry points that
take `(spark, data_dir)`, read the tables in that directory and return the result.
"""

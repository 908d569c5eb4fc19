"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by ``(spark, data_dir)`` entry points
that run them against a data directory (see ``changelake.sources.dataset``).
"""

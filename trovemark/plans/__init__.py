"""Batch jobs, one package per subject area.

Each module defines DataFrame transforms, followed by the entry points that
take ``(spark, data_dir)``, read the tables and apply those transforms.
"""

"""Batch jobs.

Each module defines DataFrame transformations, followed by the jobs built from them. A job takes
``(spark, data_dir, output_dir=None)``, reads its input tables from ``data_dir``, writes its outputs
under ``output_dir`` and returns its main result.
"""

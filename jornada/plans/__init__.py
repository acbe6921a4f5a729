"""Spark jobs, organised by subject area.

Each subject area provides DataFrame transformations, plus entry points that take ``(spark, data_dir)``
and apply them to the tables in a data directory. Entry points that write output also take ``output_dir``.
The ``.sql`` files are independent reference implementations used by the tests.
"""

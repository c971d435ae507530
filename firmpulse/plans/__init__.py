"""Batch jobs and reports, grouped by domain.

In each subpackage, the modules define DataFrame transformations, and ``queries`` binds them to a
directory of tables as functions of ``(spark, data_dir)``. The ``.sql`` files are single-node
reference implementations that the tests compare against.
"""

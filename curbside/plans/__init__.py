"""End-to-end jobs over the service's datasets. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan creates the tables, topics and models it needs in a scratch folder (see :mod:`curbside.workspace`), using
the same code that the CLI runs against persistent paths. Each module has a companion ``<module>_sql`` with
equivalent DuckDB queries for validating the results independently.
"""

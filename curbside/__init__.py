"""Ride-hailing analytics on Spark: keyed, versioned Parquet tables and the jobs that load and query them."""

__version__ = "0.1.0"

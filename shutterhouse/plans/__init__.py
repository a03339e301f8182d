"""Jobs for ingestion, warehouse loading, data quality, maintenance, reports, estimates and models.

In each package, `jobs` holds entry points that take a SparkSession and a data directory. The other
modules hold the DataFrame transformations, and `sql` defines the exact results in DuckDB SQL.
"""

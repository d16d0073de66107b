"""Ride-risk analytics on Spark.

The package turns raw bike-share ride exports and police-reported road collisions
into a per-ride accident-insurance price:

* ``sources``   read the raw tables (Parquet, header-named CSV, monthly ZIP archives)
* ``functions`` column expressions shared by every job (time parsing, geodesy, money)
* ``operators`` DataFrame-to-DataFrame building blocks (cleaning, spatial joins,
  exact quantiles, risk scoring, pricing, report tables)
* ``plans``     named jobs that read a folder of tables and return a result
* ``streaming`` the same logic on Structured Streaming sources

Operators return DataFrames; only row counts (for broadcast size checks) and one-row
aggregates (bounds, totals) ever reach the Spark driver, never table data.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

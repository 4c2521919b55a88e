"""mercalake: a PySpark lakehouse for the order data of a small web shop.

The library turns the shop's OLTP tables, delimited exports and change-data-capture
messages into layered tables (bronze, silver, gold; raw, trusted, refined), keeps
table history as an append-only change log, flags suspicious orders, and checks data
quality between layers. Every job is a plain function from DataFrames (or a folder of
tables) to DataFrames, planned by Catalyst and run by Spark.

Subpackages:

* ``sources``   - readers and writers: tables, delimited text, JSON archives, JDBC.
* ``functions`` - Column expressions: ages, epoch conversions, text fields.
* ``operators`` - generic operators: upserts, high-water marks, surrogate keys,
  change-log history, CDC parsing and state, data-quality checks, sampling.
* ``plans``     - the shop's jobs built from those operators.
* ``streaming`` - Structured Streaming jobs over the change stream and orders.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

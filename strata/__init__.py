"""Layered user-records lake on Spark.

Raw landing records (nine text fields per user record) are typed into a
bronze layer, enriched with age and age group into a silver layer, and
summarised into a gold layer of daily demographics.  Around those three
jobs sit data-quality reports, merges into a current-user table, load
bookkeeping, approximate analytics and Structured Streaming variants.

Sub-packages:

* ``functions`` - column expressions (parsing, ages, keys, JSON bodies).
* ``sources``   - readers and writers for landing zones and lake tables.
* ``operators`` - DataFrame -> DataFrame transforms (layers, quality,
  merges, graph clustering, estimates).
* ``plans``     - runnable jobs: read the input tables, run operators,
  write layers, return a DataFrame.
* ``streaming`` - Structured Streaming jobs over landing drop folders.
"""

__version__ = "0.1.0"

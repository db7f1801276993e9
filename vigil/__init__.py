"""Spark-native analytics for medical-device adverse-event reports.

The package turns raw report JSON (as loaded by a weekly extract job) into a
cleaned staging table, a star schema with an incrementally maintained fact,
per-report problem classifications and dashboard aggregates. Every job is a
function from DataFrames to DataFrames, so Catalyst plans a whole job at once.

Sub-packages:

* ``sources``   - reading the project tables, report JSON, landing files and API pages
* ``functions`` - column expressions (title case, date parsing, keys, derived columns)
* ``operators`` - DataFrame transformations (staging, dimensions, fact, marts, merges,
  history, quality checks, dashboard aggregates, estimates)
* ``plans``     - ready-to-run jobs that read a folder of tables and return a result
* ``streaming`` - Structured Streaming versions of ingest and running counts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

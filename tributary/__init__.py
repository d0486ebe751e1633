"""tributary: streaming ETL and change-data-capture jobs as plain Spark DataFrame functions.

Sub-packages:

* ``sources``   - reading message logs, change logs and landed objects into DataFrames.
* ``functions`` - column expressions shared by the jobs (time parsing, distances, decoding).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (changelogs, merges,
  windows, transactions, text and vectors).
* ``plans``     - the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming runners: replay, foreachBatch merges, resumable sinks.
"""

__version__ = "0.1.0"

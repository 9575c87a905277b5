"""erario: monthly tax-revenue analytics on Apache Spark.

The library turns raw monthly revenue loads (one row per reporting entity,
month and load) into the tables of a fiscal bulletin: a cleaned current panel,
annual and quarterly sums, tax and sector shares, month-on-month change,
fixed-base nominal and real indices, and report-ready text.  Every operator is
a plain function over DataFrames, so one job covers every entity and state.

Layout:

* ``functions``  - column expressions (periods, strict sums, ratios, text).
* ``operators``  - DataFrame -> DataFrame building blocks (versions, reshape,
  series windows, calendars, size-checked dimension joins).
* ``sources``    - typed reads of the revenue sheet, price series and raw
  workbook exports, with reject tables.
* ``sinks``      - partitioned table writes and key-based upserts.
* ``plans``      - the analyses themselves and the bulletin job.
* ``streaming``  - Structured Streaming forms of the ingest and upsert jobs.
* ``jobs``       - one ``(spark, folder)`` entry point per analysis.
"""

__version__ = "0.1.0"

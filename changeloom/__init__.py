"""A change-data-capture (CDC) warehouse on PySpark.

Change events arrive as JSON records, are deduplicated into an append-only log, and are transformed
into current-state tables, SCD Type 2 dimensions and facts with point-in-time dimension keys.

- `entities`: definitions of the five source tables.
- `functions`: column functions for strict JSON parsing, type conversion and UTC timestamps.
- `sources`: streaming sources, the change log and overwritable tables.
- `operators`: DataFrame-in, DataFrame-out transforms, checks and audits.
- `plans`: batch jobs that store, build, test and merge.
- `streaming`: streaming ingestion and incrementally maintained tables.
- `jobs`: initial load, refresh and other multi-step pipelines.
- `queries`: every job and report as a function of a SparkSession and a data directory.
- `cli`: the command-line interface.
"""

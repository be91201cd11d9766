"""anemo: wind-turbine telemetry ingestion on Spark.

The package cleans and validates JSON Lines logs written by edge gateways,
publishes them to a message topic, turns topic payloads into typed
time-series rows, sets bad records aside with a reason, loads the rest into
SQL or Parquet tables with checkpointed recovery, and reports on the
delivery, the load and the stored readings.

Layout:

* ``functions``  column expressions (cleaning, JSON checks, typing, encoding)
* ``operators``  DataFrame -> DataFrame transforms built from those columns
* ``sources``    readers and writers for logs, topics and tables
* ``plans``      batch jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"

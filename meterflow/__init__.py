"""meterflow: smart-meter telemetry analytics on Apache Spark.

Raw JSON snapshots from a fleet of electricity and gas meters become a
validated, day-partitioned readings table.  From it the package computes
latest readings, high-power warnings, tariff-aware quarter-hour usage
reports, daily ranges and consumption roll-ups, both as batch DataFrame
functions over stored history and as Structured Streaming queries.

Layout:
  functions/  Column expressions (calendar, tariff, payload parsing, texts)
  operators/  DataFrame -> DataFrame building blocks (dedupe, series, roll-ups)
  sources/    Table readers and writers (snapshots, readings, outbox)
  plans/      End-to-end jobs over stored tables
  streaming/  Structured Streaming versions of the scheduled jobs
  insights/   Fleet analytics that learn from history (anomalies, clusters, forecasts)
"""

__version__ = "0.1.0"

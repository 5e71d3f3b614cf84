"""wharf: Spark-native ingestion and analytics for ride, telemetry and request-log data.

The package turns raw message streams and exported log files into typed tables, wide-column
cell tables keyed newest-first, and summaries, using DataFrame and Structured Streaming
operations only.  Layout:

- ``functions``  column expressions (text splitting, time parsing, row keys, geo maths)
- ``sources``    readers for tables, whole files, text lines and message streams
- ``sinks``      text, snapshot and batch-log writers
- ``operators``  DataFrame -> DataFrame transforms (parsers, cell upserts, ordered scans, models)
- ``plans``      batch queries and jobs over a folder of tables
- ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"

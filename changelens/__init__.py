"""changelens: Spark-native analytics over a feed of JSON change events.

The library reads the records of a change-event topic (from Kafka or from
Parquet files with the same envelope columns), decodes their JSON payloads
against a fixed 18-field schema or a schema inferred per batch, and computes
windowed, daily and audit reports with DataFrame operations that Catalyst can
optimise and that scale out with the data.

Sub-packages:

* ``sources``   -- readers for topic records, captured SSE text and side tables.
* ``functions`` -- column-level helpers: decoding, predicates, time buckets.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
                   (windows, top-k, sessions, graph components, ...).
* ``plans``     -- the named reports, each a function of (spark, data_dir).
* ``streaming`` -- long-running Structured Streaming jobs and their sinks.
"""

__version__ = "0.1.0"

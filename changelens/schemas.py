"""Schemas of the change-event feed: payload, record envelope and count tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 top-level fields of a change event, in declaration order; the three
# structs keep their leaves nested.
EVENT_DDL = (
    "bot BOOLEAN, comment STRING, id BIGINT, "
    "length STRUCT<new: BIGINT, old: BIGINT>, "
    "meta STRUCT<domain: STRING, dt: STRING, id: STRING, offset: BIGINT, partition: BIGINT, "
    "request_id: STRING, stream: STRING, topic: STRING, uri: STRING>, "
    "minor BOOLEAN, namespace BIGINT, parsedcomment STRING, patrolled BOOLEAN, "
    "revision STRUCT<new: BIGINT, old: BIGINT>, server_name STRING, server_script_path STRING, "
    "server_url STRING, timestamp BIGINT, title STRING, type STRING, user STRING, wiki STRING"
)

_PAIR = T.StructType([T.StructField("new", T.LongType()), T.StructField("old", T.LongType())])

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("bot", T.BooleanType()),
        T.StructField("comment", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("length", _PAIR),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("domain", T.StringType()),
                    T.StructField("dt", T.StringType()),
                    T.StructField("id", T.StringType()),
                    T.StructField("offset", T.LongType()),
                    T.StructField("partition", T.LongType()),
                    T.StructField("request_id", T.StringType()),
                    T.StructField("stream", T.StringType()),
                    T.StructField("topic", T.StringType()),
                    T.StructField("uri", T.StringType()),
                ]
            ),
        ),
        T.StructField("minor", T.BooleanType()),
        T.StructField("namespace", T.LongType()),
        T.StructField("parsedcomment", T.StringType()),
        T.StructField("patrolled", T.BooleanType()),
        T.StructField("revision", _PAIR),
        T.StructField("server_name", T.StringType()),
        T.StructField("server_script_path", T.StringType()),
        T.StructField("server_url", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("wiki", T.StringType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The record envelope of a topic consumer (Kafka source columns).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_FIELDS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Window counts and the appended count history.
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TYPE_COUNT_SCHEMA = T.StructType([T.StructField("type", T.StringType()), T.StructField("count", T.LongType())])
COUNT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("load_dttm", T.TimestampType()),
    ]
)

SSE_CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("capture", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

OFFSET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("consumer_group", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def leaf_paths(schema: T.StructType = EVENT_SCHEMA) -> list[tuple[str, T.DataType]]:
    """Dotted names and types of the schema's leaves and of its structs."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        out.append((field.name, field.dataType))
        if isinstance(field.dataType, T.StructType):
            for inner in field.dataType.fields:
                out.append((f"{field.name}.{inner.name}", inner.dataType))
    return out

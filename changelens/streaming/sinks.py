"""Sinks of the streaming jobs: topic, console, archive and the count history.

Every sink that can be replayed is written so a replayed micro-batch does
not add rows: file sinks are exactly-once through their checkpoint, and the
``foreachBatch`` writers replace the rows of a batch id instead of appending.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

BATCH_COL = "batch_id"
JOB_COL = "job_id"


def job_id(batch: DataFrame) -> int:
    """A number for the streaming query that runs the batch; it stays the same for as long as its checkpoint lives."""
    name = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:6], "big")


def _trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**trigger) if trigger else writer


def write_topic(df: DataFrame, target: str, checkpoint: str, topic: str = "changes", fmt: str = "kafka",
                trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Publish each row's ``value`` (and ``key``, null when absent) to a topic.

    ``fmt='kafka'`` writes to the brokers in ``target`` with ``acks=all``;
    ``fmt='parquet'`` appends ``key, value, topic`` rows under the folder ``target``.
    """
    key = F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string")
    rows = df.select(key.alias("key"), F.col("value").cast("string").alias("value"), F.lit(topic).alias("topic"))
    if fmt == "kafka":
        writer = (rows.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", target).option("topic", topic)
                  .option("kafka.acks", "all").options(**kafka))
        return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    writer = rows.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger).start(target)


def publish_batch(df: DataFrame, target: str, topic: str = "changes", fmt: str = "kafka", **kafka: str) -> None:
    """Publish a batch DataFrame's ``value`` rows to a topic with no key."""
    rows = df.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        (rows.write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic)
         .option("kafka.acks", "all").options(**kafka).save())
        return
    rows.withColumn("topic", F.lit(topic)).write.mode("append").format(fmt).save(target)


def write_console(df: DataFrame, checkpoint: str | None = None, rows: int = 20, truncate: bool = True,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch in append mode."""
    writer = df.writeStream.outputMode("append").format("console").option("numRows", rows).option("truncate", truncate)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def write_archive(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  trigger: dict | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append the stream to a durable table at ``path`` (``fmt`` 'parquet' or 'delta').

    The checkpoint records which input was committed to the table, so a
    restarted job resumes where it stopped with no loss and no duplicates.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def stamp_load_time(df: DataFrame, col: str = "load_dttm") -> DataFrame:
    """Add the write time; one value for every row of the emission."""
    return df.withColumn(col, F.current_timestamp())


class ParquetBatchWriter:
    """``foreachBatch`` writer that keeps each batch's rows in a partition of their own, by job and batch id.

    Writing a batch replaces its own partition, so a replayed batch leaves one
    copy of its rows and another job's rows stay as they are.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        rows = rows.withColumn(JOB_COL, F.lit(job_id(batch)).cast("long")).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(JOB_COL, BATCH_COL).parquet(self.path))


class DeltaBatchWriter:
    """``foreachBatch`` writer appending to a Delta table idempotently.

    Delta records the (application id, batch id) of each append and skips a
    batch it has already committed, so a replayed micro-batch adds nothing
    and the table needs no folder per batch. Needs the Delta connector.
    """

    def __init__(self, path: str, app_id: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.app_id = app_id
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.format("delta").mode("append")
         .option("txnAppId", self.app_id).option("txnVersion", batch_id).save(self.path))


class JdbcBatchWriter:
    """``foreachBatch`` writer appending to a SQL table over JDBC, idempotently.

    Each row carries the batch id; before appending a batch, its earlier rows
    (from a failed or replayed attempt) are deleted. Credentials come from the
    caller in ``properties``.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str],
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 column_types: str | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.transform = transform
        self.column_types = column_types

    def _delete_batch(self, spark: SparkSession, batch_id: int, job: int) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            meta = conn.getMetaData()
            exists = False
            for name in {self.table, self.table.upper(), self.table.lower()}:
                found = meta.getTables(None, None, name, None)
                exists = exists or found.next()
                found.close()
            if exists:
                # Spark's JDBC writer creates columns with quoted names.
                stmt = conn.prepareStatement(f'DELETE FROM {self.table} WHERE "{BATCH_COL}" = ? AND "{JOB_COL}" = ?')
                stmt.setLong(1, batch_id)
                stmt.setLong(2, job)
                stmt.executeUpdate()
                stmt.close()
        finally:
            conn.close()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        job = job_id(batch)
        rows = rows.withColumn(JOB_COL, F.lit(job).cast("long")).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        self._delete_batch(batch.sparkSession, batch_id, job)
        writer = rows.write.mode("append")
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.jdbc(self.url, self.table, properties=self.properties)


def for_each_batch(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", trigger: dict | None = None,
                   transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Hand each micro-batch (after an optional batch transform) to a batch writer."""
    def run(batch: DataFrame, batch_id: int) -> None:
        writer(batch.transform(transform) if transform else batch, batch_id)

    ws = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(run)
    return _trigger(ws, trigger).start()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               column_types: str | None = None) -> None:
    """Append a batch DataFrame to a SQL table over JDBC; credentials come from the caller."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def transform_batches(df: DataFrame, fn: Callable[[DataFrame], DataFrame],
                      sink: Callable[[DataFrame, int], None], checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Run batch logic on each micro-batch, including logic that looks at the
    batch's own schema, and hand the result to a batch writer."""
    return for_each_batch(df, sink, checkpoint, "append", trigger, transform=fn)

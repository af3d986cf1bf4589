"""A count history in a table with keyed rows, such as SQL: one snapshot per slide of the clock, corrected by late records.

Spark's state holds the count of every window, and each micro-batch gives the windows it changed
with their new counts. Rows with the same type and load time are replaced, so a late
record changes its own windows and nothing else, and a replayed batch changes
nothing. A snapshot is written once the clock has passed its load time. Ticks run through the
same stream as the records, so snapshots go on while no record arrives, until the window is empty.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.predicates import is_human
from changelens.functions.timecols import MICROS
from changelens.sources.events import parse_records

KEYS = ("type", "load_dttm")


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class KeyedTable(Protocol):
    """Where snapshots go: a table of type, count and load_dttm."""

    def latest(self, spark: SparkSession):
        """The greatest load_dttm in the table; None if it is empty or missing."""

    def replace(self, rows: DataFrame) -> None:
        """Put the rows in the place of those with the same type and load_dttm, or add them."""


def replace_statements(table: str, arrivals: str, columns: tuple[str, ...] = ("type", "count", "load_dttm"),
                       keys: tuple[str, ...] = KEYS) -> list[str]:
    """Standard SQL that moves the rows of ``arrivals`` into ``table``, replacing those with the same keys."""
    names = ", ".join(f'"{c}"' for c in columns)
    same = " AND ".join(f'n."{k}" = {table}."{k}"' for k in keys)
    return [f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {arrivals} n WHERE {same})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {arrivals}"]


class SqlTable:
    """A table over JDBC. Executors write the rows to ``<table>_arrivals``; one transaction moves them into the table."""

    def __init__(self, url: str, table: str, properties: dict[str, str], column_types: str | None = None):
        self.url, self.table, self.properties, self.column_types = url, table, dict(properties), column_types

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        writer = rows.write.mode(mode)
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.jdbc(self.url, table, properties=self.properties)

    def latest(self, spark: SparkSession):
        rows = spark.createDataFrame([], "type string, count long, load_dttm timestamp")
        self._write(rows, self.table, "append")  # creates a missing table
        return spark.read.jdbc(self.url, self.table, properties=self.properties).agg(F.max("load_dttm")).first()[0]

    def replace(self, rows: DataFrame) -> None:
        arrivals = f"{self.table}_arrivals"
        self._write(rows, arrivals, "overwrite")
        jvm = rows.sparkSession.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            if key != "driver":
                properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in replace_statements(self.table, arrivals):
                statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()


class DeltaTable:
    """A Delta table at a path; needs the Delta connector."""

    def __init__(self, path: str):
        self.path = path

    def latest(self, spark: SparkSession):
        spark.createDataFrame([], "type string, count long, load_dttm timestamp").write.format("delta").mode("append").save(self.path)
        return spark.read.format("delta").load(self.path).agg(F.max("load_dttm")).first()[0]

    def replace(self, rows: DataFrame) -> None:
        same = " AND ".join(f"t.{k} = n.{k}" for k in KEYS)
        rows.sparkSession.sql(
            f"MERGE INTO delta.`{self.path}` t USING {{rows}} n ON {same} WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            rows=rows)


def clock(spark: SparkSession) -> DataFrame:
    """A tick each second, as ``timestamp``."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


def changed_windows(stream: DataFrame, ticks: DataFrame, length_s: int = 300, slide_s: int = 10) -> DataFrame:
    """Human events per type and window, for windows with a new record (use update mode); ticks count under a null type.

    There is no watermark, so no record is too late. State grows by one row per type and slide.
    """
    human = parse_records(stream, fields=["bot", "type"], keep=("timestamp",)).where(is_human()).select("record_time", "type")
    rows = human.unionByName(ticks.select(F.col("timestamp").alias("record_time"), F.lit(None).cast("string").alias("type")))
    counts = rows.groupBy(F.window("record_time", f"{length_s} seconds", f"{slide_s} seconds").alias("w"), "type").count()
    return counts.select("type", "count", F.col("w.end").alias("load_dttm"))


class SnapshotWriter:
    """``foreachBatch`` writer that puts changed windows into a keyed table as soon as their load time has come.

    Below ``folder``, each batch leaves a table of the windows it changed and those still to
    come, the latest tick among them; the next batch, or a replay of it, starts from there. Load times
    up to the greatest one in the keyed table when the job first ran belong to earlier runs and stay as they are.
    """

    def __init__(self, table: KeyedTable, folder: str, length_s: int = 300):
        self.table, self.folder, self.length_us = table, folder, length_s * MICROS
        self._superseded: list[str] = []

    def _earlier_runs_end(self, spark: SparkSession) -> int | None:
        start = f"{self.folder}/start"
        if not _files(spark, start).exists(_path(spark, f"{start}/_SUCCESS")):
            spark.createDataFrame([(self.table.latest(spark),)], "latest timestamp").write.mode("overwrite").parquet(start)
        return spark.read.parquet(start).select(F.unix_micros("latest")).first()[0]

    def _read(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, Column]:
        """The rows a batch left, and which of them are due by its latest tick."""
        rows = spark.read.parquet(f"{self.folder}/{batch_id}")
        # A tick at t lies in windows that end up to the window length after it.
        tick = rows.where(F.col("type").isNull()).agg(F.max(F.unix_micros("load_dttm"))).first()[0]
        now = F.lit(None if tick is None else tick - self.length_us).cast("long")
        return rows, F.coalesce(F.unix_micros("load_dttm") <= now, F.lit(False))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self._earlier_runs_end(spark)
        rows = batch.select("type", "count", "load_dttm")
        if batch_id:
            waiting, due = self._read(spark, batch_id - 1)
            both = rows.withColumn("new", F.lit(True)).unionByName(waiting.where(~due).withColumn("new", F.lit(False)))
            rows = both.groupBy("type", "load_dttm").agg(F.max_by("count", "new").alias("count"))
        rows.write.mode("overwrite").parquet(f"{self.folder}/{batch_id}")
        rows, due = self._read(spark, batch_id)
        ready = rows.where(F.col("type").isNotNull() & due).select("type", "count", "load_dttm")
        self.table.replace(ready if earlier is None else ready.where(F.unix_micros("load_dttm") > earlier))
        # A replay needs the table of the batch before; older ones written by this process can go.
        self._superseded.append(f"{self.folder}/{batch_id}")
        if len(self._superseded) > 2:
            path = self._superseded.pop(0)
            _files(spark, path).delete(_path(spark, path), True)

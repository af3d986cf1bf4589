"""Long-running jobs of the feed as Structured Streaming queries.

Each job reads the topic (Kafka, or envelope Parquet files replayed as a
stream), applies the same DataFrame operators as the batch reports, and
writes through a checkpointed sink, so it can be stopped at any point and
restarted on its checkpoint. ``trigger={'availableNow': True}`` runs a job
over what is available and stops, for bounded runs and backfills.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from changelens.functions.decode import parse_payloads
from changelens.functions.predicates import is_human
from changelens.operators.batches import inferred_batch_counts
from changelens.sources.inference import infer_batch
from changelens.functions.timecols import MICROS, event_time, representable
from changelens.operators.scans import previous_value
from changelens.operators.sessions import join_parts, session_parts
from changelens.operators.windows import sum_panes, tumbling_counts
from changelens.plans.capture import DELIVERY_S, first_captures, undelivered
from changelens.plans.pages import existing_pages, latest_changes, page_changes, page_spans, used_changes
from changelens.schemas import SSE_CHUNK_SCHEMA
from changelens.sources.events import parse_records
from changelens.sources.sse import chunk_payloads, extract_sse_payloads
from changelens.sources.topic import read_earliest, read_latest, start_positions
from changelens.streaming.sinks import (
    BATCH_COL,
    JOB_COL,
    ParquetBatchWriter,
    for_each_batch,
    write_archive,
    write_console,
    write_topic,
)
from changelens.streaming.snapshots import DeltaTable, KeyedTable, SnapshotWriter, SqlTable, changed_windows, clock

log = logging.getLogger(__name__)


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes a glob."""
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def _topic_stream(spark: SparkSession, source: str, checkpoint: str, fmt: str, latest: bool, **kafka: str) -> DataFrame:
    """The topic from its oldest record or, with ``latest``, from its end when the job first started."""
    if fmt == "kafka":
        return (read_latest if latest else read_earliest)(spark, source, fmt=fmt, **kafka)
    path = stream_path(source)
    if not latest:
        return read_earliest(spark, path, fmt=fmt, **kafka)
    return read_latest(spark, path, start_positions(spark, path, f"{checkpoint}/start-positions", fmt), fmt=fmt, **kafka)


def _first_start(spark: SparkSession, checkpoint: str) -> int:
    """When the job with this checkpoint first started, in microseconds."""
    kept = f"{checkpoint}/first-start"
    spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("started")).write.mode("ignore").parquet(kept)
    return spark.read.parquet(kept).first()["started"]


def pane_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, keys: tuple[str, ...] = ("type",),
                    time_col: str = "record_time", pane_s: int = 10, fmt: str = "parquet", trigger: dict | None = None,
                    latest: bool = False, **kafka: str) -> StreamingQuery:
    """Human events per key and short pane of time, written for each micro-batch.

    ``read_window_counts`` sums the panes into windows. No record is ever too
    late: it corrects the windows it belongs to. Several jobs may write to one folder.
    """
    stream = _topic_stream(spark, source, checkpoint, fmt, latest, **kafka)
    own_time = time_col == "event_time"
    fields = sorted({"bot", "type", *keys, *(["timestamp"] if own_time else [])})
    parsed = parse_records(stream, fields=fields, keep=("timestamp",)).where(is_human())
    if own_time:
        parsed = parsed.withColumn("event_time", event_time("timestamp"))
    counted = parsed.dropna(subset=[time_col, *keys])
    started = F.lit(_first_start(spark, checkpoint)).alias("started")
    writer = ParquetBatchWriter(output, lambda batch: tumbling_counts(batch, time_col, keys, pane_s).select("*", started))
    return for_each_batch(counted, writer, checkpoint, "append", trigger)


def read_window_counts(spark: SparkSession, output: str, keys: tuple[str, ...] = ("type",), length_s: int = 300,
                       slide_s: int = 10) -> DataFrame:
    """Counts per window and key from the panes of ``pane_counts_job``; ``slide_s`` is the length of its panes.

    Jobs are not added up: a window counts what the job that started first of those with records in it has seen.
    """
    run = ["started", JOB_COL]
    panes = spark.read.parquet(output).groupBy(*run, "window_start", *keys).agg(F.sum("count").alias("count"))
    counts = sum_panes(panes, [*run, *keys], length_s, slide_s)
    first = F.min(F.struct(*run)).over(Window.partitionBy("window_start"))
    return counts.withColumn("_first", first).where(F.struct(*run) == F.col("_first")).drop("_first", *run)


def tumbling_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """The micro-batch counts (5-second batches of record time) that the sliding counter sums.

    Read them with ``read_window_counts(..., length_s=5, slide_s=5)``.
    """
    return pane_counts_job(spark, source, output, checkpoint, pane_s=5, **options)


def history_rows(batch: DataFrame) -> DataFrame:
    """Emissions of the count history: non-zero window counts, each window a snapshot loaded at its end."""
    rows = batch.where(F.col("count") > 0).withColumn("load_dttm", F.col("window_end"))
    return rows.select("type", "count", "load_dttm", "window_start", "window_end")


def human_activity_job(
    spark: SparkSession,
    source: str,
    history: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    jdbc: dict | None = None,
    latest: bool = False,
    history_fmt: str = "parquet",
    **kafka: str,
) -> StreamingQuery:
    """Rolling non-bot counts per type, kept as a history of snapshots: type, count and load_dttm.

    ``history`` is a Parquet folder, a Delta table (``history_fmt='delta'``),
    or, with ``jdbc={'url':..., 'properties':...}``, the name of a SQL table.
    The Parquet history keeps each micro-batch's counts per 10-second pane, and
    ``read_history`` sums them into snapshots. SQL and Delta tables get finished snapshots
    (see ``snapshot_job``). In each form a late record corrects its snapshots, none is
    dropped, a replayed batch changes nothing, and rows of earlier runs stay as they are.
    """
    if not jdbc and history_fmt == "parquet":
        return pane_counts_job(spark, source, history, checkpoint, fmt=fmt, trigger=trigger, latest=latest, **kafka)
    table = SqlTable(jdbc["url"], history, jdbc.get("properties", {}), jdbc.get("column_types", "type VARCHAR(256)")) if jdbc \
        else DeltaTable(history)
    return snapshot_job(spark, source, table, checkpoint, fmt=fmt, trigger=trigger, latest=latest, **kafka)


def snapshot_job(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str, fmt: str = "parquet",
                 trigger: dict | None = None, latest: bool = False, ticks: DataFrame | None = None,
                 **kafka: str) -> StreamingQuery:
    """Write one snapshot of the last five minutes' counts per 10 seconds of the clock to a keyed table.

    ``ticks`` is a stream of ``timestamp``; by default the clock of the machine that runs the job.
    Snapshots go on through a pause of the records until their window is empty.
    """
    stream = _topic_stream(spark, source, checkpoint, fmt, latest, **kafka)
    changed = changed_windows(stream, clock(spark) if ticks is None else ticks)
    writer = SnapshotWriter(table, f"{checkpoint}/snapshots")
    return for_each_batch(changed, writer, checkpoint, "update", trigger or {"processingTime": "10 seconds"})


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The Parquet count history of ``human_activity_job`` as (type, count, load_dttm): one snapshot per window."""
    return read_window_counts(spark, history).select("type", "count", F.col("window_end").alias("load_dttm"))


def typed_decode_job(spark: SparkSession, source: str, fmt: str = "parquet", checkpoint: str | None = None,
                     trigger: dict | None = None, rows: int = 20, **kafka: str) -> StreamingQuery:
    """Print every retained record, parsed strictly, to the console."""
    stream = read_earliest(spark, stream_path(source) if fmt != "kafka" else source, fmt=fmt, **kafka)
    typed = parse_records(stream, strict=True, keep=())
    return write_console(typed, checkpoint, rows=rows, trigger=trigger)


def identity(df: DataFrame) -> DataFrame:
    return df


def raw_archive_job(spark: SparkSession, source: str, path: str, checkpoint: str, fmt: str = "parquet",
                    archive_fmt: str = "parquet", transform: Callable[[DataFrame], DataFrame] = identity,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None,
                    **kafka: str) -> StreamingQuery:
    """Append every topic record unchanged to a table at ``path``, restartably.

    ``transform`` is a slot for a row transform between source and archive;
    it is the identity unless the caller supplies one.
    """
    src = stream_path(source) if fmt != "kafka" else source
    stream = read_earliest(spark, src, fmt=fmt, max_files_per_trigger=max_files_per_trigger, **kafka)
    return write_archive(transform_stream(stream, transform), path, checkpoint, archive_fmt, trigger)


def ingest_totals_job(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                      trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Keep the running number of records of a topic, one row per micro-batch; ``read_ingest_reports`` reads it.

    The total lives in the checkpointed state, so it goes on after a stop, and a replayed batch replaces its row.
    """
    total = _topic_stream(spark, source, checkpoint, fmt, False, **kafka).groupBy().agg(F.count(F.lit(1)).alias("total"))
    return for_each_batch(total, ParquetBatchWriter(output), checkpoint, "complete", trigger)


def read_ingest_reports(spark: SparkSession, output: str, every: int = 100) -> DataFrame:
    """Each multiple of ``every`` that a topic's total has reached, exactly once: job_id, batch_id and messages."""
    totals = spark.read.parquet(output).withColumn("block", F.floor(F.col("total") / 10_000_000))
    steps = previous_value(totals, [JOB_COL], "block", "total").withColumns(
        {"first": F.floor(F.coalesce("previous", F.lit(0)) / every) + 1, "last": F.floor(F.col("total") / every)})
    marks = F.explode(F.sequence(F.col("first"), F.col("last")))
    return steps.where("first <= last").select(JOB_COL, BATCH_COL, marks.alias("mark")).select(
        JOB_COL, BATCH_COL, (F.col("mark") * every).alias("messages"))


class IngestProgress(StreamingQueryListener):
    """Keeps the running message total of an observed stream and logs every 100th."""

    def __init__(self, name: str = "ingest", every: int = 100):
        self.name = name
        self.every = every
        self.total = 0
        self.reports: list[int] = []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        observed = event.progress.observedMetrics.get(self.name)
        if observed is None:
            return
        before = self.total
        self.total += int(observed["messages"])
        for mark in range(before // self.every + 1, self.total // self.every + 1):
            self.reports.append(mark * self.every)
            log.info("%d messages ingested", mark * self.every)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def capture_ingest_job(spark: SparkSession, chunks: str, target: str, checkpoint: str, fmt: str = "parquet",
                       topic: str = "changes", trigger: dict | None = None,
                       progress: IngestProgress | None = None, **kafka: str) -> StreamingQuery:
    """Publish each payload of captured SSE chunks to the topic with no key.

    Copies of a chunk (equal chunk_id) are published once, and no chunk is ever
    too late. The job's state therefore keeps every chunk_id. The stream is observed as ``ingest`` so a listener
    (``IngestProgress``) can report the running total every 100 messages.
    """
    stream = spark.readStream.schema(SSE_CHUNK_SCHEMA).parquet(stream_path(chunks))
    unique = stream.dropDuplicates(["chunk_id"])
    records = extract_sse_payloads(unique, topic).observe("ingest", F.count(F.lit(1)).alias("messages"))
    if progress is not None:
        spark.streams.addListener(progress)
    return write_topic(records, target, checkpoint, topic, fmt, trigger, **kafka)


def event_time_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """Counts per type on the events' own time, late events included; read them with ``read_window_counts``."""
    return pane_counts_job(spark, source, output, checkpoint, time_col="event_time", **options)


def wiki_type_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """Counts per wiki and type for per-site dashboards; read them with ``read_window_counts(..., ("wiki", "type"))``."""
    return pane_counts_job(spark, source, output, checkpoint, keys=("wiki", "type"), **options)


def page_table_job(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                   trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Keep the latest change of each page, deletions included; ``read_page_table`` gives the existing pages."""
    stream = read_earliest(spark, stream_path(source) if fmt != "kafka" else source, fmt=fmt, **kafka)
    return for_each_batch(page_changes(stream), ParquetBatchWriter(output, latest_changes), checkpoint, "append", trigger)


def read_page_table(spark: SparkSession, output: str) -> DataFrame:
    """Current state of the existing pages; a late or repeated change never replaces a newer one."""
    return existing_pages(latest_changes(spark.read.parquet(output)))


def page_history_job(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                     trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Keep every change of each page; ``read_page_history`` gives the states and the time spans in which they held."""
    stream = _topic_stream(spark, source, checkpoint, fmt, False, **kafka)
    return for_each_batch(page_changes(stream), ParquetBatchWriter(output, used_changes), checkpoint, "append", trigger)


def read_page_history(spark: SparkSession, output: str) -> DataFrame:
    """All states of all pages; a late change splits the span it falls into, and a repeated one changes nothing."""
    return page_spans(used_changes(spark.read.parquet(output)))


def delivery_check_job(spark: SparkSession, source: str, chunks: str, output: str, checkpoint: str, fmt: str = "parquet",
                       trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Note which events were captured and which reached the topic, and when; ``read_undelivered`` compares them.

    Topic and captured chunks run through one stream, so they resume together.
    """
    topic = parse_records(_topic_stream(spark, source, checkpoint, fmt, False, **kafka), fields=["meta"], keep=("timestamp",))
    payloads = chunk_payloads(spark.readStream.schema(SSE_CHUNK_SCHEMA).parquet(stream_path(chunks)))
    captured = parse_payloads(payloads, "value", fields=["meta"])
    seen = captured.select("meta", "received_at", "chunk_id", "frame_no", "capture").unionByName(
        topic.select("meta", "record_time"), allowMissingColumns=True)
    rows = seen.select(F.col("meta.id").alias("meta_id"), *[c for c in seen.columns if c != "meta"]).where("meta_id is not null")
    return for_each_batch(rows, ParquetBatchWriter(output, lambda batch: batch.distinct()), checkpoint, "append", trigger)


def read_undelivered(spark: SparkSession, output: str, within_s: int = DELIVERY_S) -> DataFrame:
    """Captured events without a topic record within ``within_s`` seconds, once that time has passed in both feeds."""
    seen = spark.read.parquet(output)
    ends = seen.agg(F.max("received_at").alias("a"), F.max("record_time").alias("b")).select(F.greatest("a", "b").alias("now"))
    first = first_captures(seen.where("received_at is not null"))
    lost = undelivered(first, seen.where("record_time is not null").select("meta_id", "record_time").distinct(), within_s)
    # One row, so the broadcast doesn't grow.
    passed = F.unix_micros("captured_at") + within_s * MICROS < F.unix_micros("now")
    return lost.join(F.broadcast(ends), passed).drop("now")


def user_sessions_job(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                      gap_s: int = 1800, trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Parts of editing sessions per wiki and human user on event time, written for each micro-batch.

    ``read_user_sessions`` joins them into sessions. No record is ever too late:
    it extends its session or joins two of them.
    """
    stream = read_earliest(spark, stream_path(source) if fmt != "kafka" else source, fmt=fmt, **kafka)
    parsed = parse_records(stream, fields=["bot", "type", "wiki", "user", "timestamp"], keep=())
    human = parsed.where(is_human()).withColumn("timestamp", representable("timestamp")).dropna(subset=["wiki", "user", "timestamp"])
    writer = ParquetBatchWriter(output, lambda batch: session_parts(batch, ["wiki", "user"], "timestamp", gap_s))
    return for_each_batch(human, writer, checkpoint, "append", trigger)


def read_user_sessions(spark: SparkSession, output: str, gap_s: int = 1800) -> DataFrame:
    """Editing sessions from the parts of ``user_sessions_job``, which must have run with the same ``gap_s``."""
    sessions = join_parts(spark.read.parquet(output), ["wiki", "user"], gap_s)
    return sessions.select("wiki", "user", F.timestamp_seconds("session_start_s").alias("session_start"),
                           F.timestamp_seconds("session_end_s").alias("session_end"), "events")


def inferred_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                        trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """The original per-micro-batch counter: each batch's payloads are read with
    a schema inferred from that batch alone, batches without ``bot`` or
    ``type`` give no counts, and non-bot counts per type are written per
    batch id."""
    stream = read_earliest(spark, stream_path(source) if fmt != "kafka" else source, fmt=fmt, **kafka)
    values = stream.select(F.col("value").cast("string").alias("value")).where(F.col("value").isNotNull())

    def per_batch(batch: DataFrame) -> DataFrame:
        return inferred_batch_counts(infer_batch(batch.sparkSession, batch))

    return for_each_batch(values, ParquetBatchWriter(output), checkpoint, "append", trigger, transform=per_batch)


def transform_stream(df: DataFrame, fn: Callable[[DataFrame], DataFrame] = identity) -> DataFrame:
    """The slot for a row transform between a source and its sink; the identity by default."""
    return df.transform(fn)

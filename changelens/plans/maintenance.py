"""Table-maintenance jobs: the archive, a de-duplicated event table, the
quarantine of bad records, the count-history merge and consumer commits.

Each job has a DataFrame function giving the table it produces from the
input, and a ``*_job`` that writes it with atomic replacement (see
``changelens.tables``), so that re-running a job on the same input leaves
the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens import tables
from changelens.functions.timecols import event_time, utc_day
from changelens.operators.components import materialize
from changelens.operators.merge import earliest_by_key, replace_by_key
from changelens.plans import type_counts
from changelens.plans.offsets import unconsumed
from changelens.plans.quality import quarantine_reasons
from changelens.schemas import ENVELOPE_FIELDS
from changelens.session import scratch_path
from changelens.sources.events import parse_records
from changelens.sources.tables import read_count_history, read_records, table_path
from changelens.sources.topic import end_positions, join_positions
from changelens.streaming.jobs import raw_archive_job

AVAILABLE_NOW = {"availableNow": True}


def raw_record_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every record of the topic with the restartable streaming job and
    return the archive table. The archive and its checkpoint go to a new folder
    under the session's checkpoint folder."""
    base = scratch_path(spark, f"raw-archive-{uuid.uuid4().hex}")
    query = raw_archive_job(spark, table_path(data_dir, "change_records"), f"{base}/table", f"{base}/checkpoint",
                            trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*ENVELOPE_FIELDS)


# Event table -----------------------------------------------------------------

EVENT_VALUES = ["wiki", "type", "user", "title", "event_time"]
EVENT_KEY = ["meta_id", "partition", "offset"]
EVENT_ORDER = ["record_time", "partition", "offset"]


def _event_rows(records: DataFrame) -> DataFrame:
    parsed = parse_records(records, fields=["meta", "wiki", "type", "user", "title", "timestamp"])
    rows = parsed.select(
        F.col("meta.id").alias("meta_id"), "partition", "offset", "record_time", "wiki", "type", "user", "title",
        event_time("timestamp").alias("event_time"),
    ).where(F.col("meta_id").isNotNull())
    # Clustering by meta_id serves both the de-duplication of copies and the
    # per-id aggregate with one shuffle.
    return rows.repartition("meta_id").dropDuplicates(EVENT_KEY)


def merged_events(rows: DataFrame) -> DataFrame:
    """One row per meta.id: the earliest copy by (record time, partition, offset) and the number of copies."""
    out = earliest_by_key(rows, "meta_id", EVENT_ORDER, EVENT_VALUES)
    return out.select("meta_id", "partition", "offset", "record_time", *EVENT_VALUES, "copies")


def event_table(records: DataFrame) -> DataFrame:
    """One row per meta.id: the earliest copy by (record time, partition, offset)
    and the number of distinct records carrying the id."""
    return merged_events(_event_rows(records))


def event_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events unique by meta.id, re-sent and replayed records merged."""
    return event_table(read_records(spark, data_dir))


def upsert_event_table_job(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Add the records that the event table at ``root`` does not hold yet.

    The table keeps a row per record with an event id, and ``read_event_table``
    merges the copies of an event. So records may come in any order, a
    repeated run adds nothing, one that failed is completed by the next, and
    rows once written are never rewritten.
    """
    rows = _event_rows(records)
    rows.limit(0).write.mode("ignore").parquet(root)
    known = spark.read.parquet(root).select(*EVENT_KEY)
    rows.join(known, EVENT_KEY, "left_anti").write.mode("append").parquet(root)


def read_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table as one row per event id, from the earliest copy."""
    return merged_events(spark.read.parquet(root).dropDuplicates(EVENT_KEY))


# Quarantine ------------------------------------------------------------------


def split_records_job(spark: SparkSession, records: DataFrame, root: str) -> str:
    """Write good records' typed events and bad records with their reason as one
    table partitioned by ``outcome`` ('good' or 'bad'): one commit, so no
    record is lost between the two outputs."""
    rows = quarantine_reasons(records).drop("json", "corrupt")
    out = rows.withColumn("outcome", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    return tables.replace(out, root, partition_by=("outcome",))


# Count history ---------------------------------------------------------------


def computed_history(records_counts: DataFrame) -> DataFrame:
    """Window counts as history rows: (type, count, load_dttm = window_end)."""
    return records_counts.select("type", "count", F.col("window_end").alias("load_dttm"))


def merge_history(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge by (type, load_dttm): new rows replace existing ones with the same key."""
    cols = ["type", "count", "load_dttm"]
    return replace_by_key(existing.select(*cols), new.select(*cols), ["type", "load_dttm"])


def history_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count history with newly computed sliding counts merged in idempotently."""
    new = computed_history(type_counts.human_type_counts_sliding(spark, data_dir))
    return merge_history(read_count_history(spark, data_dir), new)


def merge_history_job(spark: SparkSession, new: DataFrame, root: str, seed: DataFrame | None = None) -> str:
    """Merge new history rows into the history table at ``root`` (seeded from
    ``seed`` when the table is new) and write the result as its next version."""
    existing = tables.read_current(spark, root)
    if existing is None:
        existing = seed if seed is not None else spark.createDataFrame([], new.schema)
    return tables.replace(merge_history(existing, new), root)


# Archive compaction ----------------------------------------------------------


def compacted_archive(records: DataFrame) -> DataFrame:
    """One row per (partition, offset) with all envelope columns and record_date."""
    rows = records.select(*ENVELOPE_FIELDS).dropDuplicates(["partition", "offset"])
    return rows.withColumn("record_date", utc_day("timestamp"))


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive without repeated rows, with the date it is laid out by."""
    return compacted_archive(read_records(spark, data_dir))


def compact_archive_job(spark: SparkSession, archive: DataFrame, root: str) -> str:
    """Rewrite the archive without repeats, partitioned by record_date, replacing
    the previous version atomically."""
    return tables.replace(compacted_archive(archive), root, partition_by=("record_date",))


# Consumer commits ------------------------------------------------------------


def consume_and_commit_job(spark: SparkSession, records: DataFrame, commits_path: str, group: str,
                           process: Callable[[DataFrame], None], topic: str = "changes") -> DataFrame:
    """Hand the group's unconsumed records to ``process``, then append a commit of
    the new position for every partition that had records.

    Reading resumes at the latest committed position, not at the newest
    record. The end positions are fixed first: records that arrive meanwhile
    are neither processed nor committed. Returns the commits that were appended.
    """
    commits = spark.read.parquet(commits_path)
    pending = unconsumed(records, commits, group)
    ends = materialize(end_positions(pending).withColumnRenamed("next_offset", "committed_offset"))
    process(join_positions(pending, ends, "inner").where("offset < committed_offset").select(*pending.columns))
    base = commits.agg(F.coalesce(F.max("commit_id"), F.lit(0))).first()[0]
    # One row per topic partition: the numbering window stays small.
    rows = ends.withColumn("commit_id", F.lit(base) + F.row_number().over(Window.orderBy("partition")))
    new_commits = rows.select(
        F.col("commit_id").cast("long"), F.lit(group).alias("consumer_group"), F.lit(topic).alias("topic"),
        F.col("partition").cast("int"), F.col("committed_offset").cast("long"),
        F.current_timestamp().alias("committed_at"),
    )
    written = scratch_path(spark, f"commits-{uuid.uuid4().hex}")
    new_commits.write.parquet(written)
    appended = spark.read.parquet(written)
    appended.write.mode("append").parquet(commits_path)
    return appended

"""Sinks: JDBC history appends are idempotent per batch id, and the strict
decode job prints its micro-batches to the console."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
import uuid

import duckdb
from pyspark.sql import functions as F

from changelens.streaming.sinks import JdbcBatchWriter
from changelens.streaming.snapshots import replace_statements


def _derby_url():
    return f"jdbc:derby:memory:hist{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_writer_replaces_a_replayed_batch(spark):
    url = _derby_url()
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    writer = JdbcBatchWriter(url, "types_count", props, column_types="type VARCHAR(64)")
    batch = spark.createDataFrame([("edit", 3), ("new", 1)], "type string, count long").withColumn(
        "load_dttm", F.current_timestamp())
    writer(batch, 0)
    writer(batch, 1)
    writer(batch, 1)
    table = spark.read.jdbc(url, "types_count", properties=props)
    assert table.count() == 4
    assert sorted(r[0] for r in table.groupBy("batch_id").count().select("count").collect()) == [2, 2]


def test_sql_that_replaces_rows_by_key():
    con = duckdb.connect()
    for table in ("types_count", "types_count_arrivals"):
        con.execute(f'CREATE TABLE {table} ("type" VARCHAR, "count" BIGINT, "load_dttm" TIMESTAMP)')
    con.execute("INSERT INTO types_count VALUES ('edit', 1, '2024-01-01'), ('new', 2, '2024-01-01'), ('edit', 3, '2024-01-02')")
    con.execute("INSERT INTO types_count_arrivals VALUES ('edit', 5, '2024-01-01'), ('log', 6, '2024-01-01')")
    for _ in range(2):
        for sql in replace_statements("types_count", "types_count_arrivals"):
            con.execute(sql)
        rows = con.execute('SELECT "type", "count", day("load_dttm") FROM types_count').fetchall()
        assert sorted(rows) == [("edit", 3, 2), ("edit", 5, 1), ("log", 6, 1), ("new", 2, 1)]


def test_typed_decode_job_prints_batches(tmp_dir):
    src = os.path.join(tmp_dir, "src")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
        from changelens.session import local_session
        from changelens.streaming import jobs
        from tests.streams import envelope, write_batch
        spark = local_session(cores=2, shuffle_partitions=2)
        write_batch(spark, {src!r}, "b0", [envelope(0, "edit", 0, title="Console Page")])
        jobs.typed_decode_job(spark, {src!r} + "/*", trigger={{"availableNow": True}}).awaitTermination()
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300,
                         env={**os.environ})
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Batch: 0" in out.stdout
    assert "Console Page" in out.stdout


def test_missing_delta_connector_raises(spark, tmp_dir):
    from changelens.streaming.sinks import DeltaBatchWriter

    batch = spark.createDataFrame([("edit", 1)], "type string, count long")
    writer = DeltaBatchWriter(os.path.join(tmp_dir, "hist"), "test-app")
    try:
        writer(batch, 0)
    except Exception as err:
        assert "delta" in str(err).lower()
    else:
        raise AssertionError("a Delta table was written without the connector")
    assert not os.path.exists(os.path.join(tmp_dir, "hist", "batch_id=0"))

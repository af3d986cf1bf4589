"""Topic readers: option maps, and a missing Kafka connector is an error."""

from __future__ import annotations

import pytest

from changelens.sources.topic import kafka_options, read_earliest, read_latest
from changelens.streaming.jobs import stream_path


def test_kafka_options():
    opts = kafka_options("broker:9092", "changes", "earliest", maxOffsetsPerTrigger="1000")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "changes", "startingOffsets": "earliest",
                    "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000"}
    assert kafka_options("b:1", "t", "latest")["startingOffsets"] == "latest"


@pytest.mark.parametrize("reader", [read_earliest, read_latest])
def test_missing_kafka_connector_raises(spark, reader):
    try:
        df = reader(spark, "localhost:1", fmt="kafka")
    except Exception as err:
        assert "kafka" in str(err).lower()
        return
    pytest.fail(f"a Kafka stream was created without the connector: {df}")


def test_stream_path_globs_a_single_file(tmp_dir):
    import os

    path = os.path.join(tmp_dir, "records.parquet")
    open(path, "w").close()
    assert stream_path(path) == os.path.join(tmp_dir, "records.parque[t]")
    assert stream_path(tmp_dir) == tmp_dir

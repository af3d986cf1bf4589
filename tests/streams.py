"""Small envelope streams written as Parquet files, for streaming tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from changelens.schemas import ENVELOPE_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelope(seconds: float, type_: str, offset: int, bot=False, partition: int = 0, **fields):
    payload = {"bot": bot, "type": type_, "wiki": fields.pop("wiki", "w1"), "user": fields.pop("user", "u1"),
               "timestamp": int(EPOCH.timestamp() + seconds), "meta": {"id": f"m{partition}-{offset}"}}
    payload.update(fields)
    ts = EPOCH + dt.timedelta(seconds=seconds)
    return (None, json.dumps(payload).encode(), "changes", partition, offset, ts, 0)


def write_batch(spark, folder: str, name: str, rows) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(path)
    return path

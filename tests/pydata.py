"""The sample tables read with pyarrow and decoded with the plain-Python rules."""

from __future__ import annotations

import datetime as dt
from functools import cache

import pyarrow.parquet as pq

from tests import pyref
from tests.conftest import scale_dir

UTC = dt.timezone.utc


def table(scale: str, name: str) -> list[dict]:
    return pq.read_table(f"{scale_dir(scale)}/{name}.parquet").to_pylist()


@cache
def events(scale: str) -> tuple[dict, ...]:
    """One dict per record with a non-null value: envelope, text, parsed fields, flags."""
    out = []
    for r in table(scale, "change_records"):
        if r["value"] is None:
            continue
        text = pyref.decode(r["value"])
        fields, corrupt = pyref.parse(text)
        out.append({**fields, "partition": r["partition"], "offset": r["offset"], "record_time": r["timestamp"],
                    "text": text, "corrupt": corrupt, "is_obj": pyref.load_object(text) is not None})
    return tuple(out)


def human(e: dict) -> bool:
    return e["bot"] is False and e["type"] is not None and e["type"] != "142"


def day_of(seconds: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86400)


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)

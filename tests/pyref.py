"""Plain-Python statements of the payload rules, used as brute-force versions in tests.

Written from the rules alone (Python's json module, no Spark), so tests can
compare the Spark expressions with an independent implementation.
"""

from __future__ import annotations

import ipaddress
import json

from changelens.schemas import EVENT_SCHEMA
from pyspark.sql import types as T

_MIN, _MAX = -(2**63), 2**63 - 1


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def load_object(text):
    """The dict of a value that is one JSON object, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Reject):
        return None
    return obj if isinstance(obj, dict) else None


def _text_of(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _convert(v, dt):
    """(value, fits) of one JSON value under a Spark type."""
    if v is None:
        return None, True
    if isinstance(dt, T.StringType):
        return _text_of(v), True
    if isinstance(dt, T.BooleanType):
        return (v, True) if isinstance(v, bool) else (None, False)
    if isinstance(dt, T.LongType):
        ok = isinstance(v, int) and not isinstance(v, bool) and _MIN <= v <= _MAX
        return (v, True) if ok else (None, False)
    if isinstance(dt, T.StructType):
        if not isinstance(v, dict):
            return None, False
        out, fits = {}, True
        for f in dt.fields:
            val, ok = _convert(v.get(f.name), f.dataType)
            out[f.name] = val
            fits = fits and ok
        return out, fits
    raise TypeError(dt)


def parse(text):
    """(lenient fields dict, corrupt flag) of one payload text."""
    obj = load_object(text)
    if obj is None:
        return {f.name: None for f in EVENT_SCHEMA.fields}, True
    out, fits = _convert(obj, EVENT_SCHEMA)
    return out, not fits


def strict(text):
    fields, corrupt = parse(text)
    return {k: None for k in fields} if corrupt else fields


def decode(value: bytes | None):
    return None if value is None else value.decode("utf-8", errors="replace")


def is_ip(user: str) -> bool:
    try:
        ipaddress.ip_address(user)
    except ValueError:
        return False
    return "%" not in user and not ("." in user and ":" in user)

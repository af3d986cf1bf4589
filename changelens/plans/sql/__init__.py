"""DuckDB SQL that states the expected result of a report from the raw tables.

Each ``<report>.sql`` file is a complete query over tables registered under
their own names. ``{parsed_events}`` in a file stands for the common table
expressions of ``parsed_events.sql`` (texts, objs, events), which read the
topic's payloads with the same rules as the library; ``{captured_payloads}``, which
has to follow it, stands for those of ``captured_payloads.sql`` (captured). The SQL is kept apart
from the Spark code so that a test can compare the two.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_SHARED = ("parsed_events", "captured_payloads")


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Reports that have an SQL statement of their result."""
    out = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name[: -len(".sql")] not in _SHARED:
            out.append(entry.name[: -len(".sql")])
    return sorted(out)


def statement(name: str) -> str:
    """The complete DuckDB query for a report."""
    body = _text(name)
    for shared in _SHARED:
        body = body.replace(f"{{{shared}}}", _text(shared).strip())
    return body

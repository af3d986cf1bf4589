"""Topic records joined to their parsed payloads: the input of most reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.decode import drop_null_payloads, parse_payloads, payload_text
from changelens.sources.tables import read_records


def record_texts(records: DataFrame, keep: Iterable[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Envelope columns to keep (``timestamp`` renamed ``record_time``) and the
    non-null value as text in ``json``."""
    cols = [F.col(c).alias("record_time") if c == "timestamp" else F.col(c) for c in keep]
    return drop_null_payloads(records.select(*cols, payload_text("value").alias("json")), "json")


def parse_records(
    records: DataFrame,
    fields: Iterable[str] | None = None,
    strict: bool = False,
    keep: Iterable[str] = ("partition", "offset", "timestamp"),
    with_corrupt: bool = False,
) -> DataFrame:
    """Parse each non-null record value; the named event fields become columns.

    Naming only the fields a report needs keeps the parse narrow. In lenient
    mode each field is read independently, so the values do not depend on
    which other fields are named.
    """
    texts = record_texts(records, keep)
    parsed = parse_payloads(texts, "json", fields=fields, strict=strict, with_corrupt=with_corrupt)
    return parsed.drop("json")


def parsed_events(
    spark: SparkSession,
    data_dir: str,
    fields: Iterable[str] | None = None,
    strict: bool = False,
    keep: Iterable[str] = ("partition", "offset", "timestamp"),
) -> DataFrame:
    """Read the topic's records from ``data_dir`` and parse them (see ``parse_records``)."""
    return parse_records(read_records(spark, data_dir), fields=fields, strict=strict, keep=keep)

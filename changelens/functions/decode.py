"""Decoding of topic records and parsing of their JSON payloads.

Two parse modes:

* lenient: every field that fits its declared type keeps its value; a field
  whose JSON type does not fit is null; a value that is not one JSON object
  gives all-null fields.
* strict: as lenient, but when any present field (at any depth) does not fit,
  or the value is not one JSON object, all fields are null.

String fields accept any JSON value and take its text. Booleans must be JSON
``true``/``false`` and bigints JSON integers within 64-bit range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.schemas import EVENT_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

# Options of every payload parse. Naming the corrupt-record column keeps the
# optimizer from pruning the parse schema, which would hide damaged fields;
# single quotes are not JSON.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

PARSE_OPTIONS_PLAIN = {k: v for k, v in PARSE_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

# A field that no payload can contain by design: its name is drawn anew in every process.
_END = f"end_{uuid.uuid4().hex}"

_JSON_SPACE = " \t\n\r"


def payload_text(value: Column | str = "value") -> Column:
    """The record value as text: UTF-8 with invalid bytes replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def decode_records(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Key and value as strings; other envelope columns are kept only if named."""
    return df.select(
        *[F.col(c) for c in keep],
        F.col("key").cast("string").alias("key"),
        payload_text("value").alias("value"),
    )


def drop_null_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop records without a value; empty and malformed values stay."""
    return df.where(F.col(value).isNotNull())


def _with_end(text: Column, fields: Iterable[T.StructField] = ()) -> Column:
    """The text parsed as the first element of an array, with an object behind it that marks the end.

    The JSON parser stops after the first value of a text. In an array it has to
    go on, so only a text that is one complete value gives two elements of which the
    second carries the mark.
    """
    element = T.StructType([*fields, T.StructField(_END, T.IntegerType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(element), PARSE_OPTIONS_PLAIN)


def _is_single(starts: Column, elements: Column) -> Column:
    """True when ``_with_end`` found one value and the mark; ``starts``: the text starts like an object."""
    return F.coalesce(starts & (F.size(elements) == 2) & (F.get(elements, F.lit(1))[_END] == 1), F.lit(False))


def sub_schema(fields: Iterable[str] | None) -> T.StructType:
    """The event schema restricted to the named top-level fields, in schema order."""
    if fields is None:
        return EVENT_SCHEMA
    wanted = set(fields)
    unknown = wanted - {f.name for f in EVENT_SCHEMA.fields}
    if unknown:
        raise ValueError(f"not event fields: {sorted(unknown)}")
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in wanted])


def parse_struct(text: Column, schema: T.StructType) -> Column:
    """``from_json`` of the text with the corrupt-record column appended."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(text, with_corrupt, PARSE_OPTIONS)


def parse_payloads(
    df: DataFrame,
    text: str = "value",
    fields: Iterable[str] | None = None,
    strict: bool = False,
    flatten: bool = True,
    with_corrupt: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Parse the JSON text column against the event schema (or the named fields).

    Lenient mode keeps each well-typed field; strict mode nulls all fields of a
    damaged payload (strict needs the full schema, since damage in any field
    counts). With ``with_corrupt`` a boolean ``corrupt`` column tells whether
    the value is not one JSON object or some present field does not fit, and
    ``is_object`` whether it is one JSON object.
    Every input row is kept, so the row count never changes. ``schema`` parses
    other top-level fields with the same rules.

    The parse result passes through a one-element ``explode``: without that
    barrier the optimizer copies the ``from_json`` call into every predicate
    it pushes down, and each payload is parsed once per predicate.
    """
    if (strict or with_corrupt) and fields is not None:
        raise ValueError("strict parsing and the corrupt flag check every field; do not restrict the fields")
    schema = schema if schema is not None else sub_schema(fields)
    names = [f.name for f in schema.fields]
    trimmed = F.trim(F.col(text), F.lit(_JSON_SPACE))
    if strict or with_corrupt:
        # Only Spark's corrupt-record column tells that some field doesn't fit, and only a plain parse fills it.
        probe = F.struct(parse_struct(F.col(text), schema).alias("p"), is_json_object(F.col(text)).alias("s"))
        out = df.withColumn("_parse", F.explode(F.array(probe)))
        parsed, is_object = F.col("_parse.p"), F.col("_parse.s")
        damaged = (~is_object) | parsed[CORRUPT_FIELD].isNotNull()
        keep = ~damaged if strict else is_object
    else:
        out = df.withColumn("_parse", F.explode(F.array(F.struct(
            trimmed.startswith("{").alias("s"), _with_end(trimmed, schema.fields).alias("e")))))
        parsed = F.get(F.col("_parse.e"), F.lit(0))
        keep = _is_single(F.col("_parse.s"), F.col("_parse.e"))
    extra = []
    if with_corrupt:
        extra = [F.coalesce(damaged, F.lit(True)).alias("corrupt"), is_object.alias("is_object")]
    if flatten:
        fields_out = [F.when(keep, parsed[n]).alias(n) for n in names]
    else:
        fields_out = [F.when(keep, F.struct(*[parsed[n].alias(n) for n in names])).alias("event")]
    return out.select(*df.columns, *fields_out, *extra)


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (white space around it allowed)."""
    trimmed = F.trim(text, F.lit(_JSON_SPACE))
    return _is_single(trimmed.startswith("{"), _with_end(trimmed))


def top_level_keys(text: Column) -> Column:
    """Top-level keys of a value that is one JSON object; null for anything else."""
    return F.when(is_json_object(text), F.json_object_keys(text))


def parse_events(df: DataFrame, text: str = "value", strict: bool = False) -> DataFrame:
    """Parse the text column against the fixed event schema into a struct column
    ``data`` (all 18 fields, structs nested); rows are never dropped."""
    return parse_payloads(df, text, strict=strict, flatten=False).withColumnRenamed("event", "data")


def flatten_event(df: DataFrame, struct_col: str = "data") -> DataFrame:
    """Lift the event struct's 18 fields to columns; the inner structs stay nested."""
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, f"{struct_col}.*")

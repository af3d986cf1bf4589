"""Decoding views and data-quality reports over the topic's payloads: strict
and lenient typed views, quarantine reasons, schema drift and type mismatches,
and per-batch schema inference as the original windowed job did it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.decode import (
    PARSE_OPTIONS,
    is_json_object,
    parse_payloads,
    parse_struct,
    top_level_keys,
)
from changelens.functions.predicates import strip_space
from changelens.functions.timecols import MICROS, truncate, utc_day
from changelens.plans.offsets import distinct_records
from changelens.schemas import EVENT_FIELDS, EVENT_SCHEMA
from changelens.sources.events import parse_records, record_texts
from changelens.sources.inference import batch_field_types, batch_records
from changelens.sources.tables import read_records

BATCH_S = 5


def typed_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null record parsed strictly: a damaged payload gives all-null fields."""
    return parse_records(read_records(spark, data_dir), strict=True, keep=())


def lenient_events(records: DataFrame) -> DataFrame:
    """One row per record with the lenient fields and a ``corrupt`` flag."""
    recs = distinct_records(records, "value")
    return parse_records(recs, keep=("partition", "offset"), with_corrupt=True).drop("is_object")


def lenient_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null record with each well-typed field kept and damage flagged."""
    return lenient_events(read_records(spark, data_dir))


def quarantine_reasons(records: DataFrame, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record (once per (partition, offset) unless ``distinct`` is false)
    with ``reason`` null for a good record, else the first failed check:
    null_value, not_object, bad_field, missing_field. A kept ``timestamp``
    column is renamed ``record_time``."""
    if distinct:
        recs = distinct_records(records, "value", *keep)
    else:
        recs = records.select("partition", "offset", "value", *keep)
    kept = [F.col(c).alias("record_time") if c == "timestamp" else F.col(c) for c in keep]
    texts = recs.select("partition", "offset", *kept, F.make_valid_utf8(F.col("value").cast("string")).alias("json"))
    parsed = parse_payloads(texts, "json", with_corrupt=True)
    reason = (
        F.when(F.col("json").isNull(), "null_value")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("corrupt"), "bad_field")
        .when(F.col("bot").isNull() | F.col("type").isNull(), "missing_field")
    )
    return parsed.withColumn("reason", reason)


def parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad records, one per (partition, offset), with the reason they failed."""
    # Copies share their value and so their reason: only bad rows are de-duplicated.
    rows = quarantine_reasons(read_records(spark, data_dir), distinct=False)
    bad = rows.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    return bad.dropDuplicates(["partition", "offset"])


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of record time, top-level payload fields outside the event schema."""
    texts = record_texts(read_records(spark, data_dir), keep=("timestamp",))
    keys = texts.select(utc_day("record_time").alias("day"), F.array_distinct(top_level_keys(F.col("json"))).alias("k"))
    fields = keys.select("day", F.explode("k").alias("field")).where(~F.col("field").isin(EVENT_FIELDS))
    return fields.groupBy("day", "field").agg(F.count(F.lit(1)).alias("payloads"))


def _presence_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in EVENT_SCHEMA.fields])


def mismatch_flags(texts: DataFrame, text: str = "json") -> DataFrame:
    """Per JSON-object payload, one boolean per schema field (``meta.offset`` style
    for struct leaves) telling whether a present non-null value does not fit."""
    objects = texts.where(is_json_object(F.col(text)))
    probe = F.struct(
        parse_struct(F.col(text), EVENT_SCHEMA).alias("typed"),
        F.from_json(F.col(text), _presence_schema(), PARSE_OPTIONS).alias("raw"),
    )
    parsed = objects.select(F.explode(F.array(probe)).alias("_p"))
    flags = []
    for field in EVENT_SCHEMA.fields:
        typed, raw = F.col("_p.typed")[field.name], F.col("_p.raw")[field.name]
        if isinstance(field.dataType, T.StringType):
            continue
        flags.append((raw.isNotNull() & typed.isNull()).alias(field.name))
        if isinstance(field.dataType, T.StructType):
            inner = T.StructType([T.StructField(f.name, T.StringType()) for f in field.dataType.fields])
            leaves_raw = F.from_json(raw, inner, PARSE_OPTIONS)
            for leaf in field.dataType.fields:
                if isinstance(leaf.dataType, T.StringType):
                    continue
                bad = typed.isNotNull() & leaves_raw[leaf.name].isNotNull() & typed[leaf.name].isNull()
                flags.append(bad.alias(f"{field.name}.{leaf.name}"))
    return parsed.select(*flags)


def field_type_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per schema field, payloads whose value has a JSON type that does not fit."""
    flags = mismatch_flags(record_texts(read_records(spark, data_dir), keep=()))
    counts = flags.agg(*[F.count_if(F.col(f"`{c}`")).alias(c) for c in flags.columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").alias("mismatches")) for c in flags.columns])).alias("s")
    )
    return stacked.select("s.field", "s.mismatches").where(F.col("mismatches") > 0)


def type_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event type spellings that differ from their trimmed lower-case form."""
    df = parse_records(read_records(spark, data_dir), fields=["type"], keep=()).where(F.col("type").isNotNull())
    df = df.withColumn("normalized_type", F.lower(strip_space("type")))
    out = df.where(F.col("type") != F.col("normalized_type")).groupBy("type", "normalized_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return out.select(F.col("type").alias("raw_type"), "normalized_type", "events")


_LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("type", "wiki", "log_type", "log_action")]
)


def log_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged actions per wiki, log type and action, from fields outside the event schema."""
    texts = record_texts(read_records(spark, data_dir), keep=())
    df = parse_payloads(texts, "json", schema=_LOG_SCHEMA).where(F.col("type") == "log")
    df = df.where(F.col("wiki").isNotNull() & F.col("log_type").isNotNull() & F.col("log_action").isNotNull())
    return df.groupBy("wiki", "log_type", "log_action").agg(F.count(F.lit(1)).alias("events"))


def _batched(texts: DataFrame) -> DataFrame:
    return texts.withColumn("window_start", truncate("record_time", BATCH_S))


def _batch_end() -> F.Column:
    return F.timestamp_micros(F.unix_micros("window_start") + BATCH_S * MICROS).alias("window_end")


def field_presence(texts: DataFrame) -> DataFrame:
    """Per 5-second batch: non-null values and whether any object has 'bot' and 'type'."""
    keys = top_level_keys(F.col("json"))
    out = _batched(texts).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or(F.array_contains(keys, "bot")), F.lit(False)).alias("has_bot"),
        F.coalesce(F.bool_or(F.array_contains(keys, "type")), F.lit(False)).alias("has_type"),
    )
    return out.select("window_start", _batch_end(), "rows", "has_bot", "has_type",
                      (F.col("has_bot") & F.col("has_type")).alias("usable"))


def batch_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags 5-second arrival batches that lack the bot or type field."""
    return field_presence(record_texts(read_records(spark, data_dir), keep=("timestamp",)))


def _inferred(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    texts = _batched(record_texts(read_records(spark, data_dir), keep=("partition", "offset", "timestamp")))
    return batch_records(texts, "window_start", keep=keep)


def infer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 5-second batch's records parsed as the JSON reader would, with the
    struct schema inferred from that batch alone."""
    records = _inferred(spark, data_dir, keep=("partition", "offset"))
    types = batch_field_types(records, "window_start")
    schema = types.groupBy("window_start").agg(
        F.concat(F.lit("struct<"), F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "field", "data_type"))), ","), F.lit(">")).alias("batch_schema")
    )
    out = records.join(schema, "window_start", "left")
    return out.select("window_start", _batch_end(), "partition", "offset", "record", "corrupt", "batch_schema")


def inferred_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-second batch, each top-level field and the type inferred for it."""
    types = batch_field_types(_inferred(spark, data_dir), "window_start")
    return types.select("window_start", _batch_end(), "field", "data_type")


def inferred_type_counts(records: DataFrame, batch_col: str = "window_start") -> DataFrame:
    """Non-bot events per batch and type under each batch's inferred schema
    (records as given by ``batch_records``).

    Under inference a string "false" and JSON false both compare equal to
    false, and a numeric type 142 equals "142", so values are compared through
    their text; a batch without a bot or type field yields no counts. One
    aggregation per (batch, type) also collects whether the fields occur; the
    batch-level check then runs over those few rows per batch.
    """
    objects = records.where(F.col("record").isNotNull())
    bot = F.try_variant_get(F.col("record"), "$.bot", "string")
    typ = F.try_variant_get(F.col("record"), "$.type", "string")
    keys = F.map_keys(F.col("record").cast("map<string,variant>"))
    rows = objects.select(batch_col, bot.alias("bot"), typ.alias("type"), keys.alias("_keys"))
    kept = (F.col("bot").try_cast("boolean") == F.lit(False)) & F.col("type").isNotNull() & (F.col("type") != "142")
    per_type = rows.groupBy(batch_col, F.when(kept, F.col("type")).alias("type")).agg(
        F.count_if(kept).alias("count"),
        F.bool_or(F.array_contains("_keys", "bot")).alias("_bot"),
        F.bool_or(F.array_contains("_keys", "type")).alias("_type"),
    )
    batch = Window.partitionBy(batch_col)
    usable = F.bool_or("_bot").over(batch) & F.bool_or("_type").over(batch)
    out = per_type.withColumn("_usable", usable).where(F.col("_usable") & (F.col("count") > 0))
    return out.select(batch_col, "type", "count")


def batch_inferred_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-second batch with bot and type fields, non-bot events per type under
    the batch's inferred schema, as the original windowed job counted them."""
    counts = inferred_type_counts(_inferred(spark, data_dir))
    return counts.select("window_start", _batch_end(), "type", "count")


def decode_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, records by decode outcome: good, or the first failed
    check (null value, not a JSON object, mistyped field, missing bot or type),
    with the share of records that are not good. Repeats count."""
    rows = quarantine_reasons(read_records(spark, data_dir), distinct=False, keep=("timestamp",))
    out = rows.groupBy(truncate("record_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason") == "null_value").alias("null_values"),
        F.count_if(F.col("reason") == "not_object").alias("not_objects"),
        F.count_if(F.col("reason") == "bad_field").alias("bad_fields"),
        F.count_if(F.col("reason") == "missing_field").alias("missing_fields"),
    )
    return out.withColumn("bad_share", ((F.col("records") - F.col("good")) / F.col("records")).cast("double"))

"""JSON schema inference per batch of payloads.

Two forms are offered. ``infer_batch`` runs Spark's JSON reader on one batch
(as a ``foreachBatch`` hook does on each micro-batch) and gives a DataFrame
with the inferred schema. ``batch_records`` and ``batch_field_types`` infer
types for many batches at once as a distributed aggregate over VARIANT
values, with no per-batch job and nothing collected to the driver; their type
names follow the JSON reader (bigint, double, string, struct<...>, array<...>),
and fields whose values disagree become string, as the reader widens them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT_RECORD = "_corrupt_record"

# VARIANT type names rewritten to the JSON reader's names, in order.
_TYPE_NAMES = [
    (r"OBJECT<", "struct<"),
    (r"ARRAY<", "array<"),
    (r"(?<=^|: |<)BOOLEAN(?=$|,|>)", "boolean"),
    (r"(?<=^|: |<)(BIGINT|INT|SMALLINT|TINYINT)(?=$|,|>)", "bigint"),
    (r"(?<=^|: |<)(DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT)(?=$|,|>)", "double"),
    (r"(?<=^|: |<)(STRING|VARIANT|VOID|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY)(?=$|,|>)", "string"),
    (r": ", ":"),
    (r", ", ","),
]


def reader_type_name(variant_type: Column) -> Column:
    """A VARIANT schema string in the JSON reader's notation."""
    out = variant_type
    for pattern, repl in _TYPE_NAMES:
        out = F.regexp_replace(out, pattern, repl)
    return out


def infer_batch(spark: SparkSession, batch: DataFrame, text: str = "value") -> DataFrame:
    """Parse one batch's JSON strings with a schema inferred from that batch alone."""
    texts = batch.select(F.col(text).cast("string")).where(F.col(text).isNotNull())
    # The JSON reader takes a data set of strings, which Python's reader has no argument for.
    strings = getattr(texts._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(spark._jsparkSession.read().json(strings), spark)


def batch_records(df: DataFrame, batch_col: str, text: str = "json", keep: tuple[str, ...] = ()) -> DataFrame:
    """The JSON reader's records per batch, as VARIANT objects.

    An object gives one record; a top-level array gives one record per object
    element; any other non-blank value gives a corrupt record (``record`` null,
    ``corrupt`` true). Blank values give nothing.
    """
    parsed = df.select(batch_col, *keep, F.try_parse_json(F.col(text)).alias("_v"), F.col(text).alias("_t"))
    parsed = parsed.where(F.trim(F.col("_t"), F.lit(" \t\n\r")) != "")
    kind = F.schema_of_variant(F.col("_v"))
    as_list = F.when(kind.startswith("OBJECT<"), F.array(F.col("_v"))).when(
        kind.startswith("ARRAY<"), F.expr("cast(_v as array<variant>)")
    )
    exploded = parsed.select(batch_col, *keep, F.explode_outer(F.coalesce(as_list, F.array(F.lit(None).cast("variant")))).alias("_e"))
    is_obj = F.coalesce(F.schema_of_variant(F.col("_e")).startswith("OBJECT<"), F.lit(False))
    return exploded.select(
        batch_col, *keep, F.when(is_obj, F.col("_e")).alias("record"), (~is_obj).alias("corrupt")
    )


def batch_field_types(records: DataFrame, batch_col: str) -> DataFrame:
    """Per batch, each top-level field of its records and the merged inferred type.

    A corrupt record contributes the reader's ``_corrupt_record`` string field.
    Both come from one pass: every record becomes its (field, value) entries,
    and a corrupt one a single string-valued entry.
    """
    entries = F.when(
        F.col("record").isNotNull(), F.map_entries(F.col("record").cast("map<string,variant>"))
    ).otherwise(F.array(F.struct(F.lit(CORRUPT_RECORD).alias("key"), F.parse_json(F.lit('""')).alias("value"))))
    fields = records.select(batch_col, F.explode(entries).alias("_e"))
    types = fields.groupBy(batch_col, F.col("_e.key").alias("field")).agg(
        F.schema_of_variant_agg("_e.value").alias("_vt")
    )
    return types.select(batch_col, "field", reader_type_name(F.col("_vt")).alias("data_type"))


def schema_report(batch: DataFrame) -> DataFrame:
    """One batch's top-level fields and the types its JSON reader inferred, as a
    table (field, data_type) instead of log lines."""
    spark = batch.sparkSession
    rows = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    return spark.createDataFrame(rows, "field string, data_type string")

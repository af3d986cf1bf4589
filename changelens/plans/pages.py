"""Reports on pages: their current and past states, the states that logged actions met, and pages that users edit against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.decode import parse_payloads, sub_schema
from changelens.functions.predicates import is_human
from changelens.functions.timecols import DAY_S, event_time, representable, utc_day
from changelens.operators.merge import earliest_by_key
from changelens.operators.scans import last_before, next_value
from changelens.sources.events import parsed_events, record_texts
from changelens.sources.tables import read_records

_CHANGE_SCHEMA = T.StructType([
    *sub_schema(("wiki", "title", "type", "user", "timestamp", "revision", "length", "meta")).fields,
    T.StructField("log_type", T.StringType()), T.StructField("log_action", T.StringType()),
])
#: The latest change of a page is the greatest by these columns, a null being the least.
_CHANGE_ORDER = ["last_change", "revision", "meta_id", "record_time", "partition", "offset"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per page, its latest change. Applied to parts and then to their union, it gives the same as at once."""
    values = [*_CHANGE_ORDER, "last_user", "bytes", "deleted"]
    latest = changes.groupBy("wiki", "title").agg(F.max(F.struct(*values)).alias("latest"))
    return latest.select("wiki", "title", "latest.*")


def page_changes(records: DataFrame) -> DataFrame:
    """Edits, creations and deletions of pages, bots included."""
    rows = parse_payloads(record_texts(records), "json", schema=_CHANGE_SCHEMA)
    deleted = F.coalesce((F.col("type") == "log") & (F.col("log_type") == "delete") & (F.col("log_action") == "delete"), F.lit(False))
    out = rows.where(deleted | F.col("type").isin("edit", "new")).select(
        "wiki", "title", event_time("timestamp").alias("last_change"), F.col("revision.new").alias("revision"),
        F.col("meta.id").alias("meta_id"), "record_time", "partition", "offset", F.col("user").alias("last_user"),
        F.col("length.new").alias("bytes"), deleted.alias("deleted"))
    return out.where("wiki is not null and title is not null and last_change is not null")


def existing_pages(latest: DataFrame) -> DataFrame:
    """Pages whose latest change is not a deletion."""
    return latest.where("not deleted").select("wiki", "title", "last_change", "last_user", "revision", "bytes")


def current_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each existing page, whatever the order in which its changes arrived."""
    return existing_pages(latest_changes(page_changes(read_records(spark, data_dir))))


def used_changes(changes: DataFrame) -> DataFrame:
    """Per page and moment, the latest change. Applied to parts and then to their union, it gives the same as at once."""
    values = [*_CHANGE_ORDER[1:], "last_user", "bytes", "deleted"]
    used = changes.groupBy("wiki", "title", "last_change").agg(F.max(F.struct(*values)).alias("used"))
    return used.select("wiki", "title", "last_change", "used.*")


def page_spans(used: DataFrame) -> DataFrame:
    """The state that each change left, deletions aside, and the time span in which it held (to null: still does)."""
    spans = next_value(used.withColumn("day", utc_day("last_change")), ["wiki", "title"], "day", "last_change", "valid_to")
    return spans.where("not deleted").select(
        "wiki", "title", F.col("last_change").alias("valid_from"), "valid_to", "last_user", "revision", "bytes")


def page_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each page has had and when it held, whatever the order in which the changes arrived."""
    return page_spans(used_changes(page_changes(read_records(spark, data_dir))))


_ACTION_SCHEMA = T.StructType([
    *sub_schema(("wiki", "title", "type", "timestamp", "meta")).fields,
    T.StructField("log_type", T.VariantType()), T.StructField("log_action", T.VariantType()),
])


def log_actions(records: DataFrame) -> DataFrame:
    """Each logged action on a page once, with its time in unix seconds."""
    rows = parse_payloads(record_texts(records), "json", schema=_ACTION_SCHEMA).where("type = 'log'")

    def string(name: str) -> Column:
        kind = F.schema_of_variant(name)
        return F.when(kind == "STRING", F.try_variant_get(name, "$", "string")).alias(name)

    actions = rows.select(F.col("meta.id").alias("meta_id"), "wiki", "title", representable("timestamp").alias("at"),
                          string("log_type"), string("log_action"), "record_time", "partition", "offset")
    return earliest_by_key(actions.dropna(subset=["meta_id", "wiki", "title", "at"]), "meta_id",
                           ["record_time", "partition", "offset"], ["wiki", "title", "at", "log_type", "log_action"])


def log_action_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged action, such as a deletion or protection, the state its page was in just before."""
    records = read_records(spark, data_dir)
    changes = used_changes(page_changes(records)).select(
        "wiki", "title", F.unix_seconds("last_change").alias("at"), "last_user", "revision", "bytes", "deleted")
    actions = log_actions(records).select("meta_id", "wiki", "title", "at", "log_type", "log_action")
    found = last_before(actions, changes, ["wiki", "title"], "at", DAY_S)
    # Just after a deletion there is no page.
    state = F.when(~F.col("state.deleted"), F.col("state"))
    return found.select("meta_id", "wiki", "title", F.timestamp_seconds("at").alias("action_time"), "log_type", "log_action",
                        F.timestamp_seconds(state["at"]).alias("state_since"), state["last_user"].alias("last_user"),
                        state["revision"].alias("revision"), state["bytes"].alias("bytes"))


def edit_returns(edits: DataFrame) -> DataFrame:
    """Edits by a user who also made the edit two places before, with another user between, within a day.

    ``edits`` has wiki, title, user, at (unix seconds) and meta_id. Each edit is also placed in
    the next day as context, so days are searched apart and a page with many edits is split.
    """
    day = F.floor(F.col("at") / DAY_S)
    placed = edits.withColumn("place", F.explode(F.array(
        F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct((day + 1).alias("day"), F.lit(False).alias("own")))))
    order = Window.partitionBy("wiki", "title", "place.day").orderBy("at", "meta_id")
    seen = placed.select("*", F.lag("user").over(order).alias("between"), F.lag("user", 2).over(order).alias("before"),
                         F.lag("at", 2).over(order).alias("since"))
    return seen.where("place.own and user = before and user != between").where(F.col("at") - F.col("since") <= DAY_S)


def edit_war_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages where human users returned to undo or redo each other's edits: how often, how many users, and when."""
    events = parsed_events(spark, data_dir, fields=["bot", "type", "wiki", "title", "user", "timestamp", "meta"])
    edits = events.where(is_human() & (F.col("type") == "edit")).select(
        "wiki", "title", "user", representable("timestamp").alias("at"), F.col("meta.id").alias("meta_id"),
        "record_time", "partition", "offset").dropna(subset=["wiki", "title", "user", "at", "meta_id"])
    once = earliest_by_key(edits, "meta_id", ["record_time", "partition", "offset"], ["wiki", "title", "user", "at"])
    return edit_returns(once).groupBy("wiki", "title").agg(
        F.count(F.lit(1)).alias("returns"), F.countDistinct("user").alias("editors"),
        F.timestamp_seconds(F.min("at")).alias("first_return"), F.timestamp_seconds(F.max("at")).alias("last_return"))

"""Every named report of the library, for lookup by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changelens.plans import (
    activity, capture, history, influence, levels, maintenance, models, offsets, pages, quality, revisions, type_counts,
)

_MODULES = (type_counts, activity, history, offsets, capture, quality, maintenance, models, pages, revisions, influence,
            levels)

_NAMES = {
    type_counts: ["count_by_type", "human_type_counts_sliding", "tumbling_type_counts", "wiki_type_counts_sliding",
                  "event_time_sliding_counts", "wiki_type_hourly_counts", "watermark_late_drops",
                  "live_type_count_history"],
    activity: ["top_titles_daily", "top_editors_daily", "distinct_editors_hourly", "bot_share_by_wiki_daily",
               "new_pages_daily", "namespace_type_daily", "patrol_backlog_daily", "minor_edit_share_daily",
               "byte_change_by_user", "anonymous_edit_share_daily", "approx_distinct_editors_hourly",
               "length_change_quantiles", "approx_heavy_titles", "first_seen_editors", "bot_edits_daily",
               "category_additions_daily", "hourly_spike_alerts", "page_edit_bursts", "unflagged_bot_accounts",
               "arrival_lag_hourly", "user_edit_sessions", "stratified_event_sample", "wiki_activity_daily",
               "editor_cohort_retention"],
    history: ["history_emissions", "history_latest_snapshot", "history_hourly_type_stats", "history_daily_type_share",
              "history_runs"],
    offsets: ["partition_offset_audit", "out_of_order_records", "ingest_progress_minutes", "burst_minutes",
              "offset_rewinds", "commit_cadence", "consumer_group_lag", "unconsumed_records",
              "processing_delay_hourly"],
    capture: ["sse_capture_ingest", "capture_frame_stats", "capture_topic_reconciliation", "capture_backfill_missing",
              "capture_delivery_check", "complete_activity_daily"],
    quality: ["typed_event_decode", "lenient_event_decode", "parse_quarantine", "unknown_field_report",
              "field_type_mismatch_report", "type_spelling_variants", "log_action_counts", "batch_field_presence",
              "infer_json", "inferred_schema_report", "batch_inferred_type_counts", "decode_health_hourly"],
    maintenance: ["raw_record_archive", "event_table_upsert", "history_upsert_merge", "archive_compaction"],
    models: ["user_coedit_components", "bot_flag_classifier"],
    pages: ["current_page_table", "edit_war_pages", "page_state_history", "log_action_page_state"],
    revisions: ["revision_chains"],
    influence: ["editor_page_influence"],
    levels: ["wiki_activity_levels", "wiki_activity_forecast", "wiki_editor_overlap"],
}

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in _NAMES[module]
}

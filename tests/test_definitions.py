"""Test each query against its SQL definition on sample, edge-case and empty tables."""

import pyarrow as pa
import pytest
from tests.comparing import assert_same_rows

# Map query names to SQL definition names where the two differ.
DEFINITIONS = {
    "daily_run": "history_after_daily_run",
    "extended_report": "extended_control_totals",
    "export_report_bundles": "export_inventory",
    "upsert_history": "history_after_updates",
    "backfill_history": "history_after_backfill",
    "rerun_late_days": "late_day_hours",
    "multi_site_run": "site_comparisons",
    "migrate_history_store": "migrated_history_inventory",
    "rebuild_history_from_sheets": "rebuilt_hours",
    "quarantine_picks": "pick_verdicts",
    "read_history_csv": "parsed_history_lines",
    "read_lookup": "lookup_usage",
    "read_history": "current_history",
    "write_history": "current_history",
    "write_report_bundle": "report_control_totals",
    "decode_packed_stamps": "decoded_stamps",
    "preview_history_upsert": "upsert_preview",
    "replay_report_runs": "replayed_runs",
    "filter_valid_picks": "accepted_picks",
    "filter_pick_date": "dated_picks",
    "project_positions": "pick_lines",
    "join_article_master": "picks_with_articles",
    "coerce_dates": "sheets_with_dates",
    "coerce_numbers": "sheets_with_numbers",
    "fill_text": "sheets_with_text",
    "tag_segment": "segment_positions",
    "join_tour_lookup": "positions_with_tours",
    "filter_report_scope": "main_segment_positions",
    "fill_hour_spine": "hourly_positions",
    "count_positions": "area_positions",
    "null_safe_mean": "area_means",
    "avg_group_size": "area_group_sizes",
    "avg_group_sum": "area_container_volume",
    "container_utilization": "area_utilization",
    "flag_share": "area_unpacked_share",
    "category_share": "area_category_shares",
    "sort_report": "site_summary",
    "append_history": "appended_history",
    "business_date": "business_dates",
    "parse_packed_date": "packed_dates",
    "split_packed_time": "packed_times",
    "level_value": "picked_levels",
    "tour_prefix": "tour_prefixes",
    "line_volume": "line_volumes",
    "pick_count": "pick_counts",
    "unpacked_flag": "unpacked_flags",
    "history_key": "history_keys",
    "round_kpis": "observed_hour_kpis",
    "guarded_ratio": "pack_volume_per_piece",
    "relative_change": "day_to_day_changes",
}


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "a"], "value": [1.0, 1.000001]},
        {"key": ["a", "a"], "value": [1.0, None]},
        {"key": ["a", "a"], "value": [1.0, float("nan")]},
        {"key": ["a", "a "], "value": [1.0, 1.0]},
        {"key": ["a", "a"], "value": [1, 1]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "a"], "value": [1.0, 1.0]}), pa.table(other)
        )

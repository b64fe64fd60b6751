"""Every job by name, for the command line."""

from __future__ import annotations

from adlens.plans import audit, changelogs, corrections, lint, matching, periods, replay, reports
from adlens.streaming import jobs as streaming

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (changelogs, ["ingest_client_log", "ingest_rule_log", "ingest_ad_log", "ingest_partner_log", "ingest_rejects",
                      "publish_records", "publish_environment", "compact_client_log", "client_table", "rule_table", "ad_table",
                      "partner_table", "rule_versions", "ad_versions", "client_versions"]),
        (matching, ["ad_matches", "ad_matches_snapshot", "ad_matches_repeated", "ad_matches_as_of", "match_view",
                    "match_log_lines", "partner_enrichment", "ads_all_rules", "one_ad_per_ping",
                    "unroutable_matches"]),
        (replay, ["ad_matches_arrival_order", "ad_matches_incremental"]),
        (audit, ["rule_id_list", "client_rule_list", "client_rule_pairs", "rule_lookup_asof", "ping_coverage"]),
        (reports, ["constraint_verdicts", "eligible_pairs", "rule_funnel", "rule_reach_preview", "rule_change_impact",
                   "ad_audience_size", "ad_audience_size_approx", "partner_reach_approx", "rule_match_counts",
                   "partner_daily_report", "category_daily_matches", "unmatched_ping_rate", "client_ad_frequency",
                   "clients_without_ads", "dead_rules", "client_segments", "top_pinging_clients", "daily_activity",
                   "match_key_collisions", "rule_version_reach", "stale_rules",
                   "client_eligibility_changes", "ad_audience_overlap"]),
        (corrections, ["erase_deleted_clients"]),
        (periods, ["eligibility_periods"]),
        (lint, ["rule_lint", "client_lint", "orphan_ads", "unknown_partner_ads", "duplicate_rules",
                "duplicate_records", "late_records"]),
        (streaming, ["stream_ad_matches", "stream_replay", "stream_match_view", "stream_client_table",
                     "stream_rule_id_list", "stream_ingest_rejects", "stream_match_counts_by_ad",
                     "stream_current_matches"]),
    )
    for name in names
}

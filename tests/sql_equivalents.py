"""Map each deterministic query to its equivalent reference SQL."""

from netlapse.queries import (
    audits,
    coverage,
    loading,
    metrics,
    models,
    outages,
    quality,
    streams,
)

SQL_BY_QUERY = {
    loading.ingest_telemetry: loading.INGEST_OUTCOMES_SQL,
    loading.merge_restated_telemetry: loading.CURRENT_ROWS_SQL,
    loading.load_region_map: loading.MAP_LINES_SQL,
    loading.load_entity_catalogue: loading.CATALOGUE_ENTRIES_SQL,
    loading.compact_topic_messages: loading.COMPACTED_POINTS_SQL,
    audits.resolve_run_requests: audits.RESOLVED_REQUESTS_SQL,
    audits.run_fetch_volumes: audits.FETCH_VOLUMES_SQL,
    audits.run_diagnostics: audits.RUN_FINDINGS_SQL,
    audits.publication_gaps: audits.PUBLICATION_GAPS_SQL,
    audits.decode_series_grid: audits.DECODED_GRID_SQL,
    audits.audit_published_series: audits.SERIES_AUDIT_SQL,
    audits.series_revisions: audits.SERIES_REVISIONS_SQL,
    metrics.country_metrics: metrics.COUNTRY_METRICS_SQL,
    metrics.region_metrics: metrics.REGION_METRICS_SQL,
    metrics.continent_metrics: metrics.CONTINENT_METRICS_SQL,
    metrics.location_metric_grid: metrics.METRIC_GRID_SQL,
    metrics.unpivot_country_measures: metrics.COUNTRY_MEASURES_SQL,
    metrics.assign_regions: metrics.ROWS_WITH_REGIONS_SQL,
    metrics.city_lists: metrics.CITY_LISTS_SQL,
    metrics.reporting_cities: metrics.REPORTING_CITIES_SQL,
    metrics.region_daily_rollup: metrics.REGION_DAYS_SQL,
    metrics.region_last_known_rates: metrics.LAST_KNOWN_RATES_SQL,
    coverage.region_dimension: coverage.REGION_DIMENSION_SQL,
    coverage.unmapped_locations: coverage.LOCATIONS_WITHOUT_CONTINENT_SQL,
    coverage.unknown_countries: coverage.UNKNOWN_COUNTRIES_SQL,
    coverage.country_coverage: coverage.COUNTRY_COVERAGE_SQL,
    coverage.unmatched_subdivisions: coverage.UNMATCHED_SUBDIVISIONS_SQL,
    coverage.region_map_conflicts: coverage.MAP_CONFLICTS_SQL,
    coverage.region_coverage_daily: coverage.DAILY_MATCHES_SQL,
    coverage.map_edition_diff: coverage.EDITION_CHANGES_SQL,
    coverage.map_edition_restatement: coverage.RESTATED_REGIONS_SQL,
    coverage.map_edition_series_moves: coverage.SERIES_MOVES_SQL,
    coverage.catalogue_changes: coverage.CATALOGUE_CHANGES_SQL,
    quality.observed_timestamps: quality.TIMESTAMP_VOLUMES_SQL,
    quality.telemetry_quality_daily: quality.DAILY_QUALITY_SQL,
    quality.city_count_label_effects: quality.LABEL_EFFECTS_SQL,
    quality.city_spelling_variants: quality.SPELLING_VARIANTS_SQL,
    quality.city_churn: quality.CITY_CHURN_SQL,
    quality.arrival_delay_profile: quality.ARRIVAL_DELAYS_SQL,
    quality.lookback_completeness: quality.LOOKBACK_COMPLETENESS_SQL,
    quality.false_zero_counts: quality.FALSE_ZEROS_SQL,
    quality.backfill_windows: quality.BACKFILL_WINDOWS_SQL,
    outages.region_silent_spells: outages.SILENT_SPELLS_SQL,
    outages.city_count_drop_alerts: outages.CITY_COUNT_DROPS_SQL,
    outages.city_timeout_spikes: outages.TIMEOUT_SPIKES_SQL,
    outages.outage_episodes: outages.OUTAGE_EPISODES_SQL,
    outages.outage_scope: outages.OUTAGE_SCOPE_SQL,
    outages.worst_cities_daily: outages.WORST_CITIES_SQL,
    outages.reported_outage_impact: outages.REPORTED_IMPACT_SQL,
    outages.outage_report_agreement: outages.REPORT_AGREEMENT_SQL,
    streams.stream_series_refresh: streams.TRAILING_POINTS_SQL,
    streams.stream_publish_series: streams.TIMELY_POINTS_SQL,
    streams.stream_country_metrics: metrics.COUNTRY_METRICS_SQL,
    streams.stream_region_windows: streams.REGION_WINDOWS_SQL,
    streams.stream_drop_redeliveries: streams.DISTINCT_OBSERVATIONS_SQL,
    streams.stream_city_sessions: streams.CITY_SESSIONS_SQL,
    streams.stream_silence_alerts: streams.SILENCE_ALERTS_SQL,
    streams.stream_latest_points: streams.LATEST_POINTS_SQL,
    models.region_timeout_correlation: models.CORRELATED_REGIONS_SQL,
    models.co_failing_region_groups: models.CO_FAILING_GROUPS_SQL,
    models.city_mix_adjusted_rates: models.MIX_ADJUSTED_RATES_SQL,
    models.robust_country_rates: models.ROBUST_RATES_SQL,
    models.adaptive_region_baseline: models.ADAPTIVE_BASELINES_SQL,
    models.telemetry_anomaly_scores: models.ANOMALY_SCORES_SQL,
    models.city_count_change_points: models.CHANGE_POINTS_SQL,
}

"""Index of the jobs that have a SQL statement of their result beside them."""

from blotter.plans import analytics, evaluation, ingest, prediction, quality, streams

ORACLE_JOBS = {
    "category_distribution": analytics.category_distribution,
    "location_hotspots": analytics.location_hotspots,
    "yearly_trend": analytics.yearly_trend,
    "trend_series": analytics.trend_series,
    "overall_arrest_rate": analytics.overall_arrest_rate,
    "arrest_rate_by_category": analytics.arrest_rate_by_category,
    "analytics_report": analytics.analytics_report,
    "arrest_rate_by_district": analytics.arrest_rate_by_district,
    "arrest_rate_by_hour": analytics.arrest_rate_by_hour,
    "arrest_rate_by_location": analytics.arrest_rate_by_location,
    "arrest_rate_by_year": analytics.arrest_rate_by_year,
    "domestic_arrest_rate_by_category": analytics.domestic_arrest_rate_by_category,
    "category_by_year_counts": analytics.category_by_year_counts,
    "category_share_by_year": analytics.category_share_by_year,
    "yoy_change_by_category": analytics.yoy_change_by_category,
    "daily_incident_counts": analytics.daily_incident_counts,
    "monthly_category_trend": analytics.monthly_category_trend,
    "district_category_crosstab": analytics.district_category_crosstab,
    "top_categories_by_district": analytics.top_categories_by_district,
    "top_locations_by_district": analytics.top_locations_by_district,
    "top_blocks": analytics.top_blocks,
    "geo_grid_hotspots": analytics.geo_grid_hotspots,
    "location_text_normalized_counts": analytics.location_text_normalized_counts,
    "latest_incident_versions": ingest.latest_incident_versions,
    "distinct_incidents": ingest.distinct_incidents,
    "prepare_incidents": ingest.prepare_incidents,
    "clean_incidents": ingest.clean_incidents,
    "incomplete_incidents": ingest.incomplete_incidents,
    "schema_report": ingest.schema_report,
    "missing_value_profile": ingest.missing_value_profile,
    "csv_round_trip": ingest.csv_round_trip,
    "unparsed_dates": ingest.unparsed_dates,
    "year_mismatch": quality.year_mismatch,
    "late_updates": quality.late_updates,
    "reporting_delay_by_year": quality.reporting_delay_by_year,
    "arrest_flag_revisions": quality.arrest_flag_revisions,
    "district_beat_mismatch": quality.district_beat_mismatch,
    "iucr_mismatch": quality.iucr_mismatch,
    "unknown_iucr_codes": quality.unknown_iucr_codes,
    "arrest_rate_by_index_code": quality.arrest_rate_by_index_code,
    "incidents_by_community_area": quality.incidents_by_community_area,
    "confusion_matrix_by_model": evaluation.confusion_matrix_by_model,
    "classification_metrics_by_model": evaluation.classification_metrics_by_model,
    "roc_auc_by_model": evaluation.roc_auc_by_model,
    "roc_curve_points": evaluation.roc_curve_points,
    "model_leaderboard": evaluation.model_leaderboard,
    "best_model_by_auc": evaluation.best_model_by_auc,
    "incident_sample": prediction.incident_sample,
    "train_test_split": prediction.train_test_split,
    "label_balance_by_split": prediction.label_balance_by_split,
    "category_index": prediction.category_index,
    "feature_vectors": prediction.feature_vectors,
    "model_stage_counts": prediction.model_stage_counts,
    "stream_latest_versions": streams.stream_latest_versions,
    "stream_category_counts": streams.stream_category_counts,
    "stream_arrest_rate_by_district": streams.stream_arrest_rate_by_district,
    "incident_history": ingest.incident_history,
    "preview_incidents": ingest.preview_incidents,
    "repeat_incident_series": analytics.repeat_incident_series,
    "block_history_features": prediction.block_history_features,
    "restated_category_counts": quality.restated_category_counts,
    "model_auc_differences": evaluation.model_auc_differences,
    "score_calibration": evaluation.score_calibration,
    "matured_model_metrics": evaluation.matured_model_metrics,
    "category_index_drift": evaluation.category_index_drift,
    "stream_district_beat_mismatch": streams.stream_district_beat_mismatch,
}

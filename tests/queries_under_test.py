"""The jobs whose results DuckDB SQL states, by query name."""

from clickpath.plans import ads, attribution, categories, ingest, orders, pages, visitors
from clickpath.streaming import jobs as stream_jobs

JOBS = {
    "filter_time_range": ingest.filter_time_range_job,
    "filter_time_range_exclusive_end": ingest.filter_time_range_exclusive_end_job,
    "classify_actions": categories.classify_actions_job,
    "explode_categories": categories.explode_categories_job,
    "filter_clicks": ingest.filter_clicks_job,
    "filter_pages": pages.filter_pages_job,
    "category_action_counts": categories.category_action_counts_job,
    "category_funnel_counts": categories.category_funnel_counts_job,
    "category_session_clicks": categories.category_session_clicks_job,
    "category_conversion_rates": categories.category_conversion_rates_job,
    "category_top10": categories.category_top10_job,
    "category_top10_sessions": categories.category_top10_sessions_job,
    "top_category_click_total": categories.top_category_click_total_job,
    "daily_category_top10": categories.daily_category_top10_job,
    "product_action_counts": categories.product_action_counts_job,
    "category_clicks_by_age_band": categories.category_clicks_by_age_band_job,
    "area_product_top3": categories.area_product_top3_job,
    "page_visits": pages.page_visits_job,
    "page_transition_counts": pages.page_transition_counts_job,
    "top_page_transitions": pages.top_page_transitions_job,
    "page_transitions": pages.page_transitions_job,
    "page_dwell_times": pages.page_dwell_times_job,
    "page_avg_dwell": pages.page_avg_dwell_job,
    "session_action_order": pages.session_action_order_job,
    "page_flow_conversion": pages.page_flow_conversion_job,
    "page_flow_conversion_reversed": pages.page_flow_conversion_reversed_job,
    "session_summary": pages.session_summary_job,
    "action_log_rejects": ingest.action_log_rejects_job,
    "ingest_action_log": ingest.ingest_action_log_job,
    "replace_user_info": ingest.replace_user_info_job,
    "replace_product_info": ingest.replace_product_info_job,
    "replace_city_info": ingest.replace_city_info_job,
    "action_log_quality_by_day": ingest.action_log_quality_by_day_job,
    "parse_ad_clicks": stream_jobs.parse_ad_clicks_job,
    "ad_click_rejects": stream_jobs.ad_click_rejects_job,
    "publish_ad_clicks": ads.publish_ad_clicks_job,
    "ad_daily_user_counts": ads.ad_daily_user_counts_job,
    "ad_daily_city_counts": stream_jobs.ad_daily_city_counts_job,
    "ad_daily_area_counts": ads.ad_daily_area_counts_job,
    "ad_area_top3": ads.ad_area_top3_job,
    "ad_area_top3_json": stream_jobs.ad_area_top3_json_stream_job,
    "ad_bucket_counts": ads.ad_bucket_counts_job,
    "ad_hourly_counts_by_ad": ads.ad_hourly_counts_by_ad_job,
    "ad_sliding_window_counts": ads.ad_sliding_window_counts_job,
    "ad_click_trend": ads.ad_click_trend_job,
    "ad_blacklist_running": ads.ad_blacklist_running_job,
    "ad_blacklist": stream_jobs.ad_blacklist_job,
    "merge_blacklist": ads.merge_blacklist_job,
    "ad_blacklist_accepted_counts": ads.ad_blacklist_accepted_counts_job,
    "ad_counter_deltas": ads.ad_counter_deltas_job,
    "ad_running_counts_updates": ads.ad_running_counts_updates_job,
    "ad_blacklist_crossings": ads.ad_blacklist_crossings_job,
    "ad_counter_key_values": ads.ad_counter_key_values_job,
    "drop_manual_blocked_clicks": stream_jobs.drop_manual_blocked_clicks_stream_job,
    "page_flow_conversion_by_day": pages.page_flow_conversion_by_day_job,
    "ad_click_burst_peaks": ads.ad_click_burst_peaks_job,
    "ad_running_top3_per_batch": ads.ad_running_top3_per_batch_job,
    "late_click_daily_counts_bounded": ads.late_click_daily_counts_bounded_job,
    "user_retention_by_cohort": visitors.user_retention_by_cohort_job,
    "also_viewed_products": visitors.also_viewed_products_job,
    "daily_traffic_report": visitors.daily_traffic_report_job,
    "unpaid_orders": orders.unpaid_orders_job,
    "session_gap_split": visitors.session_gap_split_job,
    "ad_order_attribution": attribution.ad_order_attribution_job,
    "ad_click_trend_live": stream_jobs.ad_click_trend_live_job,
}

"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from rentscope.jobs import analytics, core, pipelines

JOBS = {
    "location_kpis": core.location_kpis,
    "daily_kpis": core.daily_kpis,
    "user_metrics": core.user_metrics,
    "user_day_kpis": core.user_day_kpis,
    "top_revenue_days": core.top_revenue_days,
    "top_users_by_spend": core.top_users_by_spend,
    "top_locations_by_max_transaction": core.top_locations_by_max_transaction,
    "preview": core.preview,
    "kpi_coverage": core.kpi_coverage,
    "avg_transaction_value": core.avg_transaction_value,
    "duration_by_vehicle_type": core.duration_by_vehicle_type,
    "user_engagement": core.user_engagement,
    "rental_hours_by_user": core.rental_hours_by_user,
    "location_day_kpis": core.location_day_kpis,
    "vehicle_type_kpis": core.vehicle_type_kpis,
    "cumulative_daily_revenue": core.cumulative_daily_revenue,
    "revenue_by_location": core.revenue_by_location,
    "transactions_by_location": core.transactions_by_location,
    "amount_stats_by_location": core.amount_stats_by_location,
    "unique_vehicles_by_location": core.unique_vehicles_by_location,
    "duration_revenue_by_location": core.duration_revenue_by_location,
    "transactions_by_day": core.transactions_by_day,
    "revenue_by_day": core.revenue_by_day,
    "global_amount_extremes": core.global_amount_extremes,
    "transactions_by_user_day": core.transactions_by_user_day,
    "amount_stats_by_user": core.amount_stats_by_user,
    "max_revenue_by_day": core.max_revenue_by_day,
    "join_daily_metrics": core.join_daily_metrics,
    "location_kpis_named": core.location_kpis_named,
    "parquet_scan": core.parquet_scan,
    "normalize_timestamps": core.normalize_timestamps,
    "with_rental_date": core.with_rental_date,
    "with_duration_seconds": core.with_duration_seconds,
    "with_duration_hours": core.with_duration_hours,
    "current_rentals": analytics.current_rentals,
    "exact_duplicate_rows": analytics.exact_duplicate_rows,
    "latest_user_profile": analytics.latest_user_profile,
    "user_history_scd2": pipelines.user_history_scd2,
    "vehicle_catalog": analytics.vehicle_catalog,
    "orphan_references": analytics.orphan_references,
    "null_profile": analytics.null_profile,
    "table_row_counts": analytics.table_row_counts,
    "validate_schema": analytics.validate_schema,
    "validate_timestamps": analytics.validate_timestamps,
    "quarantine_landing_rows": analytics.quarantine_landing_rows,
    "upsert_landing_into_rentals": pipelines.upsert_landing_into_rentals,
    "revenue_rollup": analytics.revenue_rollup,
    "monthly_revenue_by_type_pivot": analytics.monthly_revenue_by_type_pivot,
    "rolling_7day_location_revenue": analytics.rolling_7day_location_revenue,
    "location_revenue_share": analytics.location_revenue_share,
    "weekday_hour_demand": analytics.weekday_hour_demand,
    "hourly_pickups_by_location": analytics.hourly_pickups_by_location,
    "duration_histogram": analytics.duration_histogram,
    "late_arrivals_profile": analytics.late_arrivals_profile,
    "open_rentals": analytics.open_rentals,
    "vehicle_utilization_daily": analytics.vehicle_utilization_daily,
    "overlapping_vehicle_rentals": analytics.overlapping_vehicle_rentals,
    "concurrent_rentals_peak": analytics.concurrent_rentals_peak,
    "idle_vehicles": analytics.idle_vehicles,
    "top_vehicles_by_hours": analytics.top_vehicles_by_hours,
    "price_per_hour_by_type": analytics.price_per_hour_by_type,
    "one_way_flows": analytics.one_way_flows,
    "location_net_flow_daily": analytics.location_net_flow_daily,
    "location_flow_rank": analytics.location_flow_rank,
    "location_stock_change": analytics.location_stock_change,
    "vehicle_idle_gaps": analytics.vehicle_idle_gaps,
    "landing_resent_lines": analytics.landing_resent_lines,
    "user_lifetime_value": analytics.user_lifetime_value,
    "user_rank_in_location": analytics.user_rank_in_location,
    "user_rental_gaps": analytics.user_rental_gaps,
    "user_trip_sessions": analytics.user_trip_sessions,
    "monthly_cohort_retention": analytics.monthly_cohort_retention,
    "inactive_users": analytics.inactive_users,
    "user_vehicle_type_mix": analytics.user_vehicle_type_mix,
    "amount_quantiles_by_location": analytics.amount_quantiles_by_location,
    "approx_amount_quantiles": analytics.approx_amount_quantiles,
    "approx_distinct_users_by_day": analytics.approx_distinct_users_by_day,
    "approx_top_users": analytics.approx_top_users,
    "sampled_revenue_estimate": analytics.sampled_revenue_estimate,
    "amount_outliers": analytics.amount_outliers,
    "amount_duration_fit": analytics.amount_duration_fit,
    "location_demand_clusters": analytics.location_demand_clusters,
    "daily_demand_forecast": analytics.daily_demand_forecast,
    "kpi_workflow": pipelines.kpi_workflow,
    "kpi_csv_export": pipelines.kpi_csv_export,
    "kpi_csv_export_headerless": pipelines.kpi_csv_export_headerless,
    "partitioned_daily_kpis_write": pipelines.partitioned_daily_kpis_write,
    "load_datasets": pipelines.load_datasets,
    "incremental_daily_kpis": pipelines.incremental_daily_kpis,
    "ingest_landing_batch": pipelines.ingest_landing_batch,
    "user_churn_scores": analytics.user_churn_scores,
    "amount_vs_daily_rate": analytics.amount_vs_daily_rate,
    "location_fleet_stock": analytics.location_fleet_stock,
    "revenue_restatement": analytics.revenue_restatement,
    "enriched_rentals": pipelines.enriched_rentals,
    "nightly_kpi_refresh": pipelines.nightly_kpi_refresh,
    "stream_daily_revenue": pipelines.stream_daily_revenue,
    "stream_current_rentals": pipelines.stream_current_rentals,
    "stream_landing_ingest": pipelines.stream_landing_ingest,
    "stream_user_sessions": pipelines.stream_user_sessions,
    "accrued_revenue_daily": analytics.accrued_revenue_daily,
    "landing_file_audit": analytics.landing_file_audit,
    "renter_return_curve": analytics.renter_return_curve,
    "frequent_branch_sequences": analytics.frequent_branch_sequences,
    "location_revenue_periods": analytics.location_revenue_periods,
    "stream_double_booking_alerts": pipelines.stream_double_booking_alerts,
    "stream_return_watch": pipelines.stream_return_watch,
    "active_renters_trailing": pipelines.active_renters_trailing,
    "rental_table_layout": pipelines.rental_table_layout,
}

# Jobs that only read; the others write under the session's work folder.
READ_ONLY = {name for name, job in JOBS.items() if job.__module__ != pipelines.__name__}

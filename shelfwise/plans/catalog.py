"""Every named job, for the command line and for tests that run them all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import (
    archive_jobs,
    incremental_jobs,
    movement_jobs,
    pattern_jobs,
    planning_jobs,
    request_jobs,
    snapshot_jobs,
    standin_jobs,
    stock_gap_jobs,
    trend_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "snapshot_observations": snapshot_jobs.snapshot_observations,
    "snapshot_manifest": snapshot_jobs.snapshot_manifest,
    "snapshot_file_validation": snapshot_jobs.snapshot_file_validation,
    "quarantine_bad_rows": snapshot_jobs.quarantine_bad_rows,
    "complete_part_counts": snapshot_jobs.complete_part_counts,
    "late_deliveries": snapshot_jobs.late_deliveries,
    "redelivery_changes": snapshot_jobs.redelivery_changes,
    "approx_distinct_parts": snapshot_jobs.approx_distinct_parts,
    "snapshot_series_load": movement_jobs.snapshot_series_load,
    "movement_summary": movement_jobs.movement_summary,
    "sales_report_export": movement_jobs.sales_report_export,
    "sales_ranking": movement_jobs.sales_ranking,
    "top_sellers": movement_jobs.top_sellers,
    "top_seller_levels": movement_jobs.top_seller_levels,
    "unsold_parts": movement_jobs.unsold_parts,
    "sales_band": movement_jobs.sales_band,
    "level_volatility": movement_jobs.level_volatility,
    "volatile_parts": movement_jobs.volatile_parts,
    "volatile_part_count": movement_jobs.volatile_part_count,
    "level_deltas": movement_jobs.level_deltas,
    "available_parts_movement": movement_jobs.available_parts_movement,
    "date_ordered_movement": movement_jobs.date_ordered_movement,
    "location_movement_by_week": movement_jobs.location_movement_by_week,
    "sales_value_report": movement_jobs.sales_value_report,
    "stock_cover_report": movement_jobs.stock_cover_report,
    "location_sell_through_summary": movement_jobs.location_sell_through_summary,
    "region_sell_through_summary": movement_jobs.region_sell_through_summary,
    "part_network_movement": movement_jobs.part_network_movement,
    "network_top_sellers": movement_jobs.network_top_sellers,
    "approx_sell_through_quantiles": movement_jobs.approx_sell_through_quantiles,
    "rate_of_change_all_parts": trend_jobs.rate_of_change_all_parts,
    "rate_of_change_window21": trend_jobs.rate_of_change_window21,
    "rate_of_change_window5_order2": trend_jobs.rate_of_change_window5_order2,
    "unsmoothed_rate_of_change": trend_jobs.unsmoothed_rate_of_change,
    "trend_rates_by_date_axis": trend_jobs.trend_rates_by_date_axis,
    "subset_rate_of_change": trend_jobs.subset_rate_of_change,
    "trend_curves_all_parts": trend_jobs.trend_curves_all_parts,
    "sampled_trend_curves": trend_jobs.sampled_trend_curves,
    "smoothed_levels": trend_jobs.smoothed_levels,
    "polynomial_fit": trend_jobs.polynomial_fit,
    "derivative_coefficients": trend_jobs.derivative_coefficients,
    "fitted_levels": trend_jobs.fitted_levels,
    "part_health_report": trend_jobs.part_health_report,
    "top_sellers_trend": trend_jobs.top_sellers_trend,
    "fast_decliners": trend_jobs.fast_decliners,
    "requested_trends": request_jobs.requested_trends,
    "requested_curves": request_jobs.requested_curves,
    "part_lookup": request_jobs.part_lookup,
    "stored_part_lookup": request_jobs.stored_part_lookup,
    "archive_validation": archive_jobs.archive_validation,
    "series_unpack": archive_jobs.series_unpack,
    "series_incremental_append": archive_jobs.series_incremental_append,
    "archive_and_current_movement": archive_jobs.archive_and_current_movement,
    "archive_and_current_rates": archive_jobs.archive_and_current_rates,
    "sales_pace_change": archive_jobs.sales_pace_change,
    "part_presence_spans": stock_gap_jobs.part_presence_spans,
    "stockout_losses": stock_gap_jobs.stockout_losses,
    "price_change_sales": stock_gap_jobs.price_change_sales,
    "sales_forecast": planning_jobs.sales_forecast,
    "stock_transfer_plan": planning_jobs.stock_transfer_plan,
    "demand_pattern_groups": pattern_jobs.demand_pattern_groups,
    "table_observations": standin_jobs.table_observations,
    "lineitem_yearly_sales_report": standin_jobs.lineitem_yearly_sales_report,
    "lineitem_top_sellers": standin_jobs.lineitem_top_sellers,
    "lineitem_yearly_series": standin_jobs.lineitem_yearly_series,
    "lineitem_yearly_band": standin_jobs.lineitem_yearly_band,
    "lineitem_yearly_volatility": standin_jobs.lineitem_yearly_volatility,
    "lineitem_yearly_volatile": standin_jobs.lineitem_yearly_volatile,
    "lineitem_volatile_count": standin_jobs.lineitem_volatile_count,
    "events_daily_rates": standin_jobs.events_daily_rates,
    "events_daily_curves": standin_jobs.events_daily_curves,
    "events_daily_movement": standin_jobs.events_daily_movement,
    "event_type_movement": standin_jobs.event_type_movement,
    "event_type_smoothing": standin_jobs.event_type_smoothing,
    "series_build_by_appends": incremental_jobs.series_build_by_appends,
}

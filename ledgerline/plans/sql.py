"""Registry of the reference SQL statements by job name."""

from __future__ import annotations

from ledgerline.plans import metric_sql as m
from ledgerline.plans import shipment_sql as s


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that SQL can state."""
    return {
        "shipment_cleanse": s.CLEANSED_SNAPSHOTS,
        "shipment_live_rows": s.LIVE_SHIPMENTS,
        "shipment_place_profile": s.PLACE_PROFILE,
        "shipment_duplicate_keys": s.REPEATED_SNAPSHOT_KEYS,
        "shipment_snapshot_validation": s.SNAPSHOT_RULE_VIOLATIONS,
        "shipment_target_validation": s.TARGET_RULE_VIOLATIONS,
        "shipment_source_extract": s.LATEST_EXTRACT,
        "shipment_sync_run": s.SYNC_LATEST_SNAPSHOT,
        "shipment_sync_changed_touch": s.SYNC_LATEST_SNAPSHOT_CHANGED_TOUCH,
        "shipment_upsert_only": s.UPSERT_LATEST_SNAPSHOT,
        "shipment_soft_delete_only": s.SOFT_DELETE_LATEST_SNAPSHOT,
        "shipment_sync_reconcile": s.RECONCILE_FIRST_SNAPSHOT,
        "shipment_sync_replay": s.REPLAYED_SHIPMENTS,
        "shipment_sync_stream": s.REPLAYED_SHIPMENTS,
        "shipment_customer_activity": s.CUSTOMER_ACTIVITY,
        "shipment_route_counts": s.ROUTE_COUNTS,
        "shipment_top_customers": s.TOP_CUSTOMERS,
        "shipment_open_backlog": s.OPEN_BACKLOG,
        "shipment_sync_counts": s.SYNC_COUNTS,
        "shipment_change_feed": s.CHANGE_FEED,
        "shipment_revivals": s.REVIVALS,
        "shipment_status_hours": s.STATUS_HOURS,
        "shipment_status_transitions": s.STATUS_TRANSITIONS,
        "shipment_status_by_run": s.STATUS_BY_RUN,
        "shipment_version_history": s.VERSION_HISTORY,
        "shipment_delivery_hours": s.DELIVERY_HOURS,
        "shipment_overdue": s.OVERDUE_SHIPMENTS,
        "shipment_place_synonyms": s.PLACE_SYNONYMS,
        "metric_daily_median": m.DAILY_MEDIAN,
        "metric_placeholder_rows": m.PLACEHOLDER_ROWS,
        "metric_weekly_rollup": m.WEEKLY_MEANS,
        "metric_monthly_rollup": m.MONTHLY_MEANS,
        "metric_hourly_profile": m.HOURLY_PROFILE,
        "metric_load_time_histogram": m.LOAD_TIME_HISTOGRAM,
        "metric_latest_point": m.LATEST_POINT,
        "metric_duplicate_points": m.DUPLICATE_POINTS,
        "metric_late_points": m.LATE_POINTS,
        "raw_duplicate_landings": m.DUPLICATE_LANDINGS,
        "raw_history_compact": m.DISTINCT_DOCUMENTS,
        "metric_message_impact": m.MESSAGE_IMPACT,
        "metric_doc_quality": m.DOCUMENT_PROFILE,
        "metric_file_listing": m.FILE_LISTING,
        "metric_file_validation": m.FILE_PROBLEMS,
        "metric_trailing_average": m.TRAILING_AVERAGE,
        "metric_daily_anomalies": m.DAILY_ANOMALIES,
        "metric_top_slowest_days": m.TOP_SLOWEST_DAYS,
        "metric_coverage_gaps": m.COVERAGE_GAPS,
        "metric_id_contract_check": m.DAILY_RULE_VIOLATIONS,
        "metric_stage_counts": m.STAGE_COUNTS,
    }

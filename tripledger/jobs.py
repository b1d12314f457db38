"""Registry of jobs that can be run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripledger.models import business, distance, forecast, habits, purpose, suspicion
from tripledger.network import areas, components, importance, paths
from tripledger.plans import (
    edits,
    export,
    incremental,
    ingest,
    legacy,
    payouts,
    refresh,
    stages,
)
from tripledger.quality import (
    deliveries,
    double_entries,
    implausible,
    office_audit,
    place_names,
    profiling,
    quarantine,
    repair,
)
from tripledger.reports import (
    distances,
    estimates,
    expenses,
    labels,
    periods,
    riders,
    routes,
    traffic,
    trends,
)
from tripledger.streaming import corrections, departures, intake, sessions, summary

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        refresh.refresh_daily_summary,
        refresh.refresh_from_valid_uploads,
        refresh.describe_silver_table,
        refresh.describe_silver_storage,
        stages.read_trips,
        stages.clean_trips,
        stages.daily_summary,
        stages.summarize_typed_trips,
        ingest.load_upload_lines,
        incremental.merge_new_trips_into_summary,
        edits.latest_trip_versions,
        edits.apply_trip_edits,
        edits.summary_restatements,
        edits.trip_edit_history,
        export.export_trips_by_month,
        legacy.conform_daily_rows,
        legacy.consolidate_summary_history,
        quarantine.quarantine_bad_trips,
        profiling.profile_trip_columns,
        profiling.miscounted_label_spellings,
        deliveries.reconcile_uploads,
        deliveries.late_arrivals,
        deliveries.upload_channel_quality,
        office_audit.audit_daily_rows,
        repair.repair_unreadable_values,
        repair.corrected_daily_summary,
        double_entries.double_entered_trips,
        place_names.match_place_names,
        implausible.overlapping_trips,
        implausible.route_distance_outliers,
        periods.summary_by_period,
        periods.weekday_hour_profile,
        labels.category_purpose_totals,
        labels.monthly_purpose_mix,
        trends.daily_trend,
        trends.unusual_days,
        distances.daily_distance_distribution,
        distances.longest_trips_per_day,
        traffic.daily_duration_and_speed,
        traffic.peak_concurrent_trips,
        routes.route_summary,
        routes.top_routes_per_month,
        routes.place_daily_flow,
        riders.rider_monthly_statement,
        riders.rider_journeys,
        riders.rider_retention,
        expenses.mileage_reimbursement,
        payouts.settle_monthly_payouts,
        expenses.business_trip_audit_sample,
        estimates.approx_active_riders_and_routes,
        estimates.approx_distance_quantiles,
        estimates.approx_frequent_routes,
        summary.stream_daily_summary,
        intake.stream_clean_trips,
        intake.stream_drop_resent_trips,
        departures.stream_place_departures,
        corrections.stream_edits_to_summary,
        sessions.stream_rider_sessions,
        areas.area_trip_totals,
        areas.town_to_town_flows,
        areas.place_list_faults,
        components.place_networks,
        importance.place_importance,
        paths.shortest_distances_from_hub,
        purpose.predict_trip_purpose,
        business.predict_business_trips,
        distance.estimate_trip_distance,
        forecast.forecast_place_departures,
        habits.group_riders_by_habit,
        suspicion.score_suspicious_trips,
    )
}

"""Registry of reports that can be run by name. Each takes a SparkSession and a snapshot path."""

from airledger.analytics import (
    rebooking,
    reliability,
    routes,
    samples,
    sketches,
    timetable,
    weather,
)
from airledger.jobs import database, trials
from airledger.network import clocks, journeys, structure
from airledger.plans import marts, panels, staging, star
from airledger.prediction import (
    flight_risk,
    peer_groups,
    route_forecast,
    weather_regression,
)
from airledger.quality import (
    checks,
    freshness,
    model_checks,
    plausibility,
    previews,
    profiles,
    reconciliation,
)
from airledger.sources import archives, records
from airledger.sources.weather import weather_file_verdicts

REPORTS = {
    report.__name__: report
    for report in (
        archives.archive_verdicts,
        archives.resolve_column_aliases,
        weather_file_verdicts,
        records.type_flight_records,
        staging.stg_flights,
        staging.stg_weather_daily,
        staging.stg_airports,
        staging.stg_ingestion_runs,
        staging.int_flights_enriched,
        star.fct_flights,
        star.dim_carrier,
        star.dim_airport,
        star.dim_date,
        marts.mart_carrier_reliability,
        marts.mart_airport_ops,
        marts.mart_route_performance,
        marts.mart_weather_impact,
        panels.panel_carrier_reliability,
        panels.panel_weather_impact,
        panels.panel_top_delay_airports,
        panels.panel_busiest_routes,
        panels.recent_loads,
        panels.load_history,
        model_checks.quality_report,
        freshness.source_freshness,
        checks.check_not_null,
        checks.check_unique,
        checks.check_accepted_values,
        checks.check_relationships,
        profiles.profile_flight_measures,
        profiles.coercion_loss_report,
        profiles.weather_gaps,
        reconciliation.reconcile_audit_counts,
        plausibility.flight_plausibility_report,
        previews.restatement_diff,
        previews.weather_reload_diff,
        trials.replace_month,
        trials.incremental_mart_refresh,
        trials.restate_and_republish,
        trials.upsert_weather,
        trials.upsert_airports,
        trials.enforce_constraints,
        trials.append_audit,
        database.database_bulk_load,
        reliability.reliability_cube,
        reliability.carrier_monthly_ranking,
        reliability.airport_rolling_reliability,
        reliability.airport_day_anomalies,
        reliability.delay_cause_breakdown,
        reliability.chronically_late_flights,
        reliability.on_time_change_drivers,
        routes.route_delay_percentiles,
        routes.route_adjusted_reliability,
        routes.schedule_padding,
        routes.route_competition,
        routes.route_network_changes,
        weather.weather_delay_correlation,
        weather.both_ends_weather_impact,
        weather.severe_weather_spells,
        weather.nearest_hub_weather,
        timetable.departure_hour_profile,
        timetable.departure_congestion,
        timetable.delay_propagation,
        timetable.missed_connections,
        rebooking.cancellation_rebooking,
        sketches.approx_delay_quantiles,
        sketches.approx_distinct_services,
        sketches.approx_busiest_routes,
        samples.stratified_flight_sample,
        structure.airport_pagerank,
        structure.carrier_network_components,
        journeys.shortest_routes_from_hub,
        journeys.earliest_arrival,
        clocks.airport_clock_offsets,
        weather_regression.weather_delay_regression,
        flight_risk.late_arrival_classifier,
        flight_risk.cancellation_risk_model,
        route_forecast.route_on_time_forecast,
        peer_groups.airport_profile_clusters,
    )
}

"""Registry of predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that wrap a job run it against new tables in scratch storage, so they can be run on any data
directory without modifying it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.models import (
    anomalies,
    borough_labels,
    cancellation,
    duration,
    forecast,
    stands,
    tariff_fit,
)
from tripflow.plans import (
    cleaning,
    compaction,
    corrections,
    expiry,
    housekeeping,
    partitioned_totals,
    reconciliation,
    summary_runs,
)
from tripflow.reports import (
    estimates,
    fares,
    feeds,
    fleet,
    networks,
    places,
    quality,
    routes,
    runs,
)
from tripflow.streaming import monitors, summaries

Query = Callable[[SparkSession, str], DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Runs": (
        runs.run_report,
        runs.merge_actions,
        runs.stored_summary_history,
        runs.run_ledger,
        runs.mark_lag_losses,
        runs.ingest_delay_profile,
        runs.rounded_merge_drift,
        runs.summary_repeat_inflation,
    ),
    "Places": (
        places.hotspot_catalogue,
        places.borough_box_matches,
        places.nearest_hotspot,
        places.location_label_audit,
        places.hotspot_demand_vs_weight,
        places.hotspot_discovery,
    ),
    "Fares": (
        fares.rate_class_audit,
        fares.distance_audit,
        fares.duration_band_audit,
        fares.fare_band_audit,
        fares.implied_tip_profile,
        fares.revenue_breakdown,
        fares.rate_class_uplift,
        fares.route_fare_outliers,
    ),
    "Routes": (
        routes.top_routes_report,
        routes.od_rollup,
        routes.route_company_leaders,
        routes.latest_company_per_route,
        routes.top_destinations_per_zone,
        routes.route_peak_comparison,
        routes.route_rolling_week,
        routes.grid_cell_flows,
    ),
    "Fleet and network": (
        fleet.airport_daily_traffic,
        fleet.company_weekly_scorecard,
        fleet.zone_hourly_net_flow,
        fleet.peak_concurrent_trips,
        fleet.next_pickup_wait,
        fleet.poolable_rides,
        networks.zone_flow_rank,
        networks.cell_travel_times,
        networks.od_matrix_balancing,
        networks.zone_communities,
    ),
    "Sketches and samples": (
        estimates.approx_route_quantiles,
        estimates.approx_distinct_routes,
        estimates.approx_heavy_flows,
        estimates.ride_sample_per_route,
        estimates.sampled_od_estimate,
    ),
    "Models": (
        tariff_fit.tariff_regression,
        duration.duration_model,
        cancellation.cancellation_model,
        borough_labels.missing_borough_model,
        forecast.demand_forecast,
        stands.pickup_clusters,
        anomalies.ride_anomaly_scores,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}

"""Registry of all jobs. Each takes a SparkSession and the directory of the raw tables."""

from sensorgrid.plans.facts.archive import (
    asof_monitor,
    asof_weather,
    clean_readings,
    match_stations,
    query_readings,
    union_archive_and_feeds,
)
from sensorgrid.plans.facts.catch_up import (
    catch_up_late_deliveries,
    load_night,
    pending_deliveries,
)
from sensorgrid.plans.facts.live import (
    backfill_history,
    curate_monthly_facts,
    enrich_readings,
    fuse_daily_facts,
)
from sensorgrid.plans.facts.nightly import query_facts, run_daily_ingest
from sensorgrid.plans.features.datasets import (
    sample_readings,
    split_by_sensor,
    split_readings,
    trim_outliers,
)
from sensorgrid.plans.features.scoring import (
    cell_hour_climate,
    cell_hour_stations,
    scoring_features,
)
from sensorgrid.plans.features.space_time import (
    calendar_features,
    cell_time_means,
    lagged_neighbor_ring,
    neighbor_vectors,
)
from sensorgrid.plans.features.training import (
    neighbor_slot_fill,
    train_test_tables,
    training_extract,
    training_table,
)
from sensorgrid.plans.geography.proximity import (
    coverage_gaps,
    nearest_sensors_per_cell,
    sensors_within_radius,
    static_cell_features,
)
from sensorgrid.plans.geography.terrain import (
    area_edges,
    build_grid,
    raster_patches,
    sensor_terrain,
    sensors_in_areas,
)
from sensorgrid.plans.ingest.addresses import current_sensors, refresh_addresses
from sensorgrid.plans.ingest.feeds import ingest_feeds
from sensorgrid.plans.ingest.monitors import ingest_monitors, interpolate_monitors
from sensorgrid.plans.ingest.registry import (
    consolidate_registry,
    ingest_snapshots,
    latest_registry,
)
from sensorgrid.plans.ingest.weather import (
    active_stations,
    daily_weather,
    impute_variable_wind,
    load_station_catalog,
    parse_weather_reports,
)
from sensorgrid.plans.modelling.renewal import facts_training_table, retrain_from_facts
from sensorgrid.plans.modelling.simple import (
    baseline_metrics,
    knn_k_sweep,
    knn_virtual_sensor,
    lasso_feature_selection,
    train_least_squares,
)
from sensorgrid.plans.modelling.trees import (
    calibration_report,
    compare_models,
    fit_full_depth_forest,
    fit_penalised_boosting,
    residual_report,
    train_boosted_trees,
    train_random_forest,
)
from sensorgrid.plans.reports.conditions import pollution_by_wind_and_time
from sensorgrid.plans.reports.deliveries import (
    fact_completeness,
    feed_fetch_report,
    key_audit,
    pollutants_per_site,
    reports_per_station,
    weather_field_usage,
    weather_file_report,
)
from sensorgrid.plans.reports.network import (
    correlation_matrix,
    profile_categorical,
    profile_polled_measures,
    sensors_by_location_type,
    sensors_per_metro,
    snapshot_diff,
    top_places,
    update_interval_histogram,
)
from sensorgrid.plans.reports.readings import (
    approx_daily_distinct,
    approx_quantiles,
    hourly_coverage,
    profile_numeric,
)
from sensorgrid.plans.siting.areas import rank_areas
from sensorgrid.plans.siting.maps import major_emitters, map_layers
from sensorgrid.plans.siting.network import (
    plan_network,
    predict_grid,
    publish_live_advice,
    score_live_facts,
)
from sensorgrid.plans.siting.placement import (
    placement_scores,
    recommend_sites,
    recommend_sites_rescored,
    top_sites,
    validate_map_requests,
)
from sensorgrid.plans.siting.summary import prediction_histogram, weekly_cell_summary
from sensorgrid.streaming.deliveries import stream_monitors
from sensorgrid.streaming.facts import stream_fused_facts
from sensorgrid.streaming.polls import (
    stream_new_reports,
    stream_registry,
    stream_snapshots,
    stream_timely_reports,
    unpack_poll_files,
)
from sensorgrid.streaming.weekly_maps import stream_weekly_maps

__all__ = [
    "active_stations",
    "approx_daily_distinct",
    "approx_quantiles",
    "area_edges",
    "asof_monitor",
    "asof_weather",
    "backfill_history",
    "baseline_metrics",
    "build_grid",
    "calendar_features",
    "calibration_report",
    "catch_up_late_deliveries",
    "cell_hour_climate",
    "cell_hour_stations",
    "cell_time_means",
    "clean_readings",
    "compare_models",
    "consolidate_registry",
    "correlation_matrix",
    "coverage_gaps",
    "curate_monthly_facts",
    "current_sensors",
    "daily_weather",
    "enrich_readings",
    "fact_completeness",
    "facts_training_table",
    "feed_fetch_report",
    "fit_full_depth_forest",
    "fit_penalised_boosting",
    "fuse_daily_facts",
    "hourly_coverage",
    "impute_variable_wind",
    "ingest_feeds",
    "ingest_monitors",
    "ingest_snapshots",
    "interpolate_monitors",
    "key_audit",
    "knn_k_sweep",
    "knn_virtual_sensor",
    "lagged_neighbor_ring",
    "lasso_feature_selection",
    "latest_registry",
    "load_night",
    "load_station_catalog",
    "major_emitters",
    "map_layers",
    "match_stations",
    "nearest_sensors_per_cell",
    "neighbor_slot_fill",
    "neighbor_vectors",
    "parse_weather_reports",
    "pending_deliveries",
    "placement_scores",
    "plan_network",
    "pollutants_per_site",
    "pollution_by_wind_and_time",
    "predict_grid",
    "prediction_histogram",
    "profile_categorical",
    "profile_numeric",
    "profile_polled_measures",
    "publish_live_advice",
    "query_facts",
    "query_readings",
    "rank_areas",
    "raster_patches",
    "recommend_sites",
    "recommend_sites_rescored",
    "refresh_addresses",
    "reports_per_station",
    "residual_report",
    "retrain_from_facts",
    "run_daily_ingest",
    "sample_readings",
    "score_live_facts",
    "scoring_features",
    "sensor_terrain",
    "sensors_by_location_type",
    "sensors_in_areas",
    "sensors_per_metro",
    "sensors_within_radius",
    "snapshot_diff",
    "split_by_sensor",
    "split_readings",
    "static_cell_features",
    "stream_fused_facts",
    "stream_monitors",
    "stream_new_reports",
    "stream_registry",
    "stream_snapshots",
    "stream_timely_reports",
    "stream_weekly_maps",
    "top_places",
    "top_sites",
    "train_boosted_trees",
    "train_least_squares",
    "train_random_forest",
    "train_test_tables",
    "training_extract",
    "training_table",
    "trim_outliers",
    "union_archive_and_feeds",
    "unpack_poll_files",
    "update_interval_histogram",
    "validate_map_requests",
    "weather_field_usage",
    "weather_file_report",
    "weekly_cell_summary",
]

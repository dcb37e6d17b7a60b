"""Test job scalability: physical plan structure and resilience to task failures."""

import os
import re
from pathlib import Path

import pytest

from tests.builders import time_at, ride, write_file
from tests.comparing import assert_matches_sql
from tripflow.graphs.paths import shortest_paths
from tripflow.operators import keyed, proximity
from tripflow.operators.batches import get_next_batch
from tripflow.queries import QUERIES
from tripflow.session import overridden
from tripflow.sources import scratch
from tripflow.sources.schemas import RIDES
from tripflow.sources.tables import read_table
from tripflow.sql_definitions import load_sql_definition

ONE_PASS_REPORTS = [
    "airport_daily_traffic",
    "approx_heavy_flows",
    "approx_route_quantiles",
    "company_weekly_scorecard",
    "distance_audit",
    "duration_band_audit",
    "grid_cell_flows",
    "latest_company_per_route",
    "peak_concurrent_trips",
    "rate_class_uplift",
    "revenue_breakdown",
    "route_company_leaders",
    "route_peak_comparison",
    "route_rolling_week",
    "top_routes_report",
    "zone_hourly_net_flow",
]


@pytest.fixture
def plan_of(capsys):
    """Provide a helper that returns a DataFrame's physical plan operators (bottom-up) and the full plan text."""

    def explain(df) -> tuple[list[str], str]:
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE), plan_text

    return explain


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", -1)
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.mark.parametrize("name", ONE_PASS_REPORTS)
def test_report_uses_single_pruned_scan_and_aggregates_before_shuffle(
    spark, odd_city, plan_of, name
):
    operators, plan_text = plan_of(QUERIES[name](spark, odd_city))
    ((pushed_filters, read_schema),) = re.findall(
        r"rides\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan_text
    )
    assert "trip_status" in pushed_filters
    assert read_schema.count(":") <= 7
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_next_pickup_wait_uses_single_scan(spark, odd_city, capsys):
    waits_df = QUERIES["next_pickup_wait"](spark, odd_city)
    assert waits_df.collect()
    waits_df.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan")
    assert final_plan.count("FileScan") == 1


def test_proximity_search_scans_points_twice_and_reuses_block_exchange(
    spark, odd_city, without_broadcast, monkeypatch, capsys
):
    staged_dfs = []

    def record_and_stage(df):
        staged_dfs.append(df)
        return scratch.staged(df)

    monkeypatch.setattr(proximity, "staged", record_and_stage)
    QUERIES["poolable_rides"](spark, odd_city)
    (match_results_df,) = staged_dfs
    assert match_results_df.collect()
    match_results_df.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan")
    assert final_plan.count("FileScan") == 2
    assert re.search(r"ReusedExchange .*hashpartitioning\(_block", final_plan)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_hotspot",
        "location_label_audit",
        "ride_rule_violations",
        "route_fare_outliers",
        "poolable_rides",
    ],
)
def test_lookups_fall_back_to_equi_joins_without_broadcast(
    spark, odd_city, plan_of, without_broadcast, name
):
    result_df = QUERIES[name](spark, odd_city)
    operators, _ = plan_of(result_df)
    assert not [
        operator
        for operator in operators
        if operator.startswith(("Broadcast", "Cartesian"))
    ]
    assert_matches_sql(result_df, odd_city, load_sql_definition(name))


@pytest.mark.parametrize("name", ["feed_resend_requests", "ride_correction_profile"])
def test_id_lookups_match_sql_without_broadcast(
    spark, odd_city, without_broadcast, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_city), odd_city, load_sql_definition(name)
    )


def test_batch_id_range_is_pushed_down_without_dropping_rides(spark, tmp_path, plan_of):
    arrivals = {1: 0, 9: 0, 3: 20, 5: 20, None: 20}
    path = write_file(
        tmp_path / "rides.parquet",
        [ride(n, created_at=time_at(minute)) for n, minute in arrivals.items()],
    )
    batch = get_next_batch(spark.read.parquet(path), time_at(10))
    assert (
        "GreaterThanOrEqual(ride_id,3),LessThanOrEqual(ride_id,5)"
        in plan_of(batch.rides)[1]
    )
    assert {row.ride_id for row in batch.rides.collect()} == {3, 5, None}


def test_skew_join_optimisation_is_forced_unless_explicitly_disabled(
    spark, without_broadcast
):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with overridden(spark, config_key, "false"):
        keyed.broadcast_if_small(spark.range(1), 8)
        assert spark.conf.get(config_key) == "false"
        spark.conf.unset(config_key)
        keyed.broadcast_if_small(spark.range(1), 8)
        assert spark.conf.get(config_key) == "true"


def test_graph_iteration_retains_only_latest_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    edges_df = spark.range(9).selectExpr(
        "id AS source", "id + 1 AS target", "2 AS cost"
    )
    assert max(shortest_paths(edges_df, spark.range(1).toDF("node")).collect()) == (
        9,
        18,
        9,
    )
    assert len([*tmp_path.iterdir()]) == 1

"""Approximate aggregates with known error bounds, computed from sketches and samples."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.functions.clock import week_start
from tripflow.functions.exact import safe_divide
from tripflow.functions.labels import is_completed
from tripflow.operators.running import cumulative_window
from tripflow.operators.sampling import stratified_sample
from tripflow.operators.summary import MEASURES
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_SKETCH_PRECISION = 14

# Tree aggregation of frequent-items sketches: fan-in and number of levels before the final merge.
_PARTITIONS_PER_MERGE, _MERGE_LEVELS = 64, 3


def estimate_quantiles(rides: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of distance, duration and fare per borough pair in a single pass."""
    probabilities = list(QUANTILES.values())
    accuracy = round(1 / rank_error)
    sketches = [
        F.struct(
            F.lit(column).alias("measure_name"),
            F.count(column).alias("value_count"),
            F.percentile_approx(
                F.col(column).cast("double"), probabilities, accuracy
            ).alias("quantiles"),
        )
        for column in MEASURES.values()
    ]
    pair_stats = (
        rides.filter(is_completed())
        .groupBy(*PAIR_COLUMNS)
        .agg(F.array(*sketches).alias("measures"))
    )
    measures = pair_stats.select(*PAIR_COLUMNS, F.inline("measures")).filter(
        F.col("value_count") > 0
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return measures.select(*PAIR_COLUMNS, "measure_name", "value_count", *quantiles)


def approx_route_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, distance and duration quantiles for every borough pair."""
    return estimate_quantiles(read_rides(spark, data_dir))


def build_route_sketches(rides: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of cell-to-cell routes per company and ingest week."""
    route_hash = F.xxhash64(*geo.flow_cells(geo.STREET_CELL_SIZE))
    by_company_week = _filter_completed_with_coordinates(rides).groupBy(
        "taxi_company", week_start("created_at").alias("week_start")
    )
    return by_company_week.agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(route_hash, _SKETCH_PRECISION).alias("routes"),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct routes. A week may have sketches from several loads."""
    weekly_sketches = sketches.groupBy("taxi_company", "week_start").agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes")
    )
    cumulative_sketch = F.hll_union_agg("routes").over(
        cumulative_window(["taxi_company"], "week_start")
    )
    return weekly_sketches.select(
        "taxi_company",
        "week_start",
        "trips",
        F.hll_sketch_estimate("routes").alias("week_routes"),
        F.hll_sketch_estimate(cumulative_sketch).alias("routes_so_far"),
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly route sketches and use them to estimate each company's distinct route count."""
    return estimate_distinct_routes(
        staged(build_route_sketches(read_rides(spark, data_dir)), "sketches")
    )


def find_heavy_hitter_flows(
    rides: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find cell-to-cell flows with at least ``min_share`` of all trips, and none below ``min_share - max_error``.

    Counts are accurate to within ``max_error`` of all trips. Each task builds a fixed-size frequent-items
    sketch, whose error is below 3.5 / size, and the sketches are merged by tree aggregation.
    """
    sketch_size = math.ceil(3.5 / (max_error / 2))
    threshold = min_share - max_error / 2
    flow_key = F.concat_ws(",", *geo.flow_cells(geo.DISTRICT_CELL_SIZE))
    merge_group = F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
    partial_sketches = (
        _filter_completed_with_coordinates(rides)
        .select(flow_key.alias("flow"), merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(flow, {sketch_size})").alias("sketch"),
        )
    )
    merge_aggs = F.sum("trips").alias("trips"), F.expr(
        f"approx_top_k_combine(sketch, {sketch_size})"
    ).alias("sketch")
    for _ in range(_MERGE_LEVELS - 1):
        partial_sketches = partial_sketches.groupBy(
            F.floor(F.col("merge_group") / _PARTITIONS_PER_MERGE).alias("merge_group")
        ).agg(*merge_aggs)
    merged = partial_sketches.groupBy(F.lit(True).alias("whole")).agg(*merge_aggs)
    max_heavy_hitters = math.ceil(1 / (min_share - max_error))
    estimates = merged.selectExpr(
        "trips", f"inline(approx_top_k_estimate(sketch, {max_heavy_hitters}))"
    )
    cells = F.split("item", ",").cast("array<long>")
    return estimates.filter(F.col("count") >= threshold * F.col("trips")).select(
        *(cells[index].alias(name) for index, name in enumerate(geo.FLOW_COLUMNS)),
        F.col("count").alias("estimated_trips"),
    )


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cell-to-cell flows without keeping a count for every flow."""
    return find_heavy_hitter_flows(read_rides(spark, data_dir))


def draw_inspection_sample(
    rides: DataFrame, rows_per_pair: int = 10, seed: int = 0
) -> DataFrame:
    """Sample the same number of raw rides from every borough pair, so that rare pairs are represented."""
    output_columns = ["ride_id", "trip_status", "fare_amount", "created_at"]
    sample = stratified_sample(
        rides.select(*PAIR_COLUMNS, *output_columns),
        PAIR_COLUMNS,
        lambda _: F.lit(rows_per_pair),
        "ride_id",
        seed,
    )
    return sample.select(
        *PAIR_COLUMNS,
        F.col("sample_no").cast("int"),
        F.col("stratum_rows").alias("pair_rows"),
        *output_columns,
    )


def ride_sample_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten raw rides from every borough pair."""
    return draw_inspection_sample(read_rides(spark, data_dir))


def draw_weighted_sample(
    rides: DataFrame, one_in: int = 100, at_least: int = 400, seed: int = 0
) -> DataFrame:
    """Sample each pair's completed rides with a fare; ``weight`` is the number of rides a row represents."""

    def get_sample_size(stratum_rows: Column) -> Column:
        return F.greatest(F.lit(at_least), F.ceil(stratum_rows / one_in))

    rides_with_fare = rides.filter(is_completed() & F.isnotnull("fare_amount"))
    sample = stratified_sample(
        rides_with_fare, PAIR_COLUMNS, get_sample_size, "ride_id", seed
    )
    return sample.withColumn("weight", safe_divide("stratum_rows", "sample_rows"))


def sampled_od_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small weighted sample per borough pair and estimate the average fares from it."""
    sample = staged(draw_weighted_sample(read_rides(spark, data_dir)), "sample")
    return sample.groupBy(*PAIR_COLUMNS).agg(
        F.max("stratum_rows").alias("trips"),
        F.count("*").alias("sample_rows"),
        safe_divide(F.sum("fare_amount"), F.count("*")).alias("estimated_avg_fare"),
    )


def _filter_completed_with_coordinates(rides: DataFrame) -> DataFrame:
    return rides.filter(is_completed()).dropna(subset=list(geo.COORDINATE_COLUMNS))

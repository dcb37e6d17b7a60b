"""Score rides by how rare their feature values are among comparable rides, to catch errors that no rule covers.

Each feature is a histogram of one value within a context, such as the price among rides of similar class
and length. A ride's surprise for a feature is the logarithm of how many times rarer its bin is than
the bin of a typical ride in that context. Its score is the sum over all features, similar to Goldstein and
Dengel's histogram-based outlier score (HBOS, 2012). Nulls are scored by frequency like any other value.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import clock, geo
from tripflow.operators.keyed import BYTES_PER_ID, stage_lookup_table
from tripflow.operators.running import with_running_sums
from tripflow.sources.schemas import PAIR_COLUMNS, ROUTE_COLUMNS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides

_AREA_CELL_SIZE = 20_000
# Bins up to this many times rarer than a typical bin count as normal variation.
_BASELINE_RARITY = 5
# Routes and hours have many rare but valid values, so at most this share of rides can be flagged on each.
_TAIL_SHARE_THRESHOLD = 0.01
# Number of most frequent normal bins to broadcast, which keeps hot keys out of the shuffles.
_COMMON_BINS = 2**16


class AnomalyFeature(NamedTuple):
    """The ``value`` columns to score and the ``context`` columns that group comparable rides.

    A bin is never anomalous if its cumulative share of the context, including all rarer bins, exceeds ``tail``.
    """

    name: str
    context: tuple[str, ...]
    value: tuple[str, ...]
    tail: float = 1.0


ANOMALY_FEATURES = (
    AnomalyFeature("pickup_position", ("pickup_zone",), ("pickup_y", "pickup_x")),
    AnomalyFeature("dropoff_position", ("dropoff_zone",), ("dropoff_y", "dropoff_x")),
    AnomalyFeature("pickup_borough", ("pickup_y", "pickup_x"), ("pickup_borough",)),
    AnomalyFeature("dropoff_borough", ("dropoff_y", "dropoff_x"), ("dropoff_borough",)),
    AnomalyFeature("route", (), PAIR_COLUMNS, _TAIL_SHARE_THRESHOLD),
    AnomalyFeature("zone_route", PAIR_COLUMNS, ROUTE_COLUMNS, _TAIL_SHARE_THRESHOLD),
    AnomalyFeature("hour", ("pickup_borough",), ("hour",), _TAIL_SHARE_THRESHOLD),
    AnomalyFeature("ingest_delay", (), ("delay_band",)),
    AnomalyFeature("end_time", (), ("overrun_band",)),
    AnomalyFeature("rate_type", ("hour",), ("rate_type",)),
    AnomalyFeature("distance", (), ("detour_band",)),
    AnomalyFeature("duration", ("miles_band", "part_of_day"), ("minutes_band",)),
    AnomalyFeature("fare", ("rate_type", "length_class"), ("price_band",)),
)


def compute_bin_rarity(rides: DataFrame) -> DataFrame:
    """Compute ``count`` and ``surprise`` per ``bin`` in one pass over the rides. Normal bins have a null surprise."""
    keys = [
        F.struct(
            _hash_feature_key(f, f.context),
            F.lit(f.tail),
            _hash_feature_key(f, f.context + f.value),
        )
        for f in ANOMALY_FEATURES
    ]
    ride_bins = (
        _with_feature_bins(rides)
        .select(F.inline(F.array(*keys)))
        .toDF("context", "tail", "bin")
    )
    bins = staged(ride_bins.groupBy(*ride_bins.columns).count())
    # A context with n rides has at most sqrt(2n) distinct bin sizes.
    by_size = bins.groupBy("context", "tail", "count")
    size_stats = by_size.agg(
        F.sum("count").alias("rides"), F.sum(F.pow("count", 2)).alias("peers")
    )
    size_stats = with_running_sums(
        size_stats, ["context"], ["count"], ["rides", "peers"], block=None
    )
    rarity = (
        F.col("peers_in_all")
        / F.col("rides_in_all")
        / F.col("count")
        / _BASELINE_RARITY
    )
    is_anomalous = (rarity > 1) & (
        F.col("rides_so_far") <= F.col("tail") * F.col("rides_in_all")
    )
    anomalous = size_stats.filter(is_anomalous).select(
        "context", "count", F.log(rarity).alias("surprise")
    )
    return bins.join(
        stage_lookup_table(anomalous, 2 * BYTES_PER_ID), ["context", "count"], "left"
    ).drop("context", "tail")


def score_rides(rides: DataFrame) -> DataFrame:
    """Return each row's ``anomaly_score`` (0 for a normal ride) and its top contributing feature.

    Rides with the same bins share a profile. Only anomalous profiles are scored, then joined back once.
    """
    bins = compute_bin_rarity(rides)
    common_bins = (
        bins.filter(F.isnull("surprise"))
        .orderBy(F.desc("count"))
        .limit(_COMMON_BINS)
        .select("bin")
    )
    rare_bins = stage_lookup_table(
        bins.dropna().select("bin", "surprise"), 2 * BYTES_PER_ID
    )
    binned_rides = staged(
        _with_feature_bins(rides).select(
            "ride_id",
            "created_at",
            F.array(
                *(_hash_feature_key(f, f.context + f.value) for f in ANOMALY_FEATURES)
            ).alias("bins"),
        )
    ).withColumn("profile", F.xxhash64("bins"))
    profile_bins = binned_rides.select(
        "profile", F.posexplode("bins").alias("trait", "bin")
    )
    surprises = (
        profile_bins.join(F.broadcast(common_bins), "bin", "left_anti")
        .join(rare_bins, "bin")
        .distinct()
    )
    top_feature = F.max(
        F.struct(
            "surprise",
            F.lit([f.name for f in ANOMALY_FEATURES])[F.col("trait")].alias("name"),
        )
    )
    scores = surprises.groupBy("profile").agg(
        F.sum(F.col("surprise").cast("decimal(18,12)")).cast("double").alias("score"),
        top_feature["name"].alias("main_trait"),
    )
    scored = binned_rides.join(
        stage_lookup_table(scores, 3 * BYTES_PER_ID), "profile", "left"
    )
    return scored.select(
        "ride_id",
        "created_at",
        F.zeroifnull("score").alias("anomaly_score"),
        "main_trait",
    )


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and most anomalous feature of every raw ride."""
    return score_rides(read_rides(spark, data_dir))


def _log_bin(value: Column, bins_per_doubling: float) -> Column:
    """Bin a value on a log scale that is symmetric around zero."""
    return F.rint(F.signum(value) * F.log2(1 + F.abs(value)) * bins_per_doubling).cast(
        "int"
    )


def _with_feature_bins(rides: DataFrame) -> DataFrame:
    minutes = F.col("trip_duration_minutes").cast("double")
    miles = F.col("trip_distance")
    grid_distance = geo.manhattan_distance(
        geo.endpoint_location("pickup"), geo.endpoint_location("dropoff")
    )
    grid_miles = grid_distance * (geo.MILES_PER_DEGREE / geo.MICRODEGREES)
    elapsed_minutes = clock.seconds_between("pickup_datetime", "dropoff_datetime") / 60
    return rides.select(
        "*",
        *geo.flow_cells(_AREA_CELL_SIZE),
        F.hour("pickup_datetime").alias("hour"),
        F.floor(F.hour("pickup_datetime") / 3).alias("part_of_day"),
        _log_bin(F.date_diff("created_at", "pickup_datetime"), 0.25).alias(
            "delay_band"
        ),
        _log_bin(elapsed_minutes - minutes, 1).alias("overrun_band"),
        _log_bin((miles - grid_miles) / (grid_miles + 1), 4).alias("detour_band"),
        _log_bin(miles, 2).alias("miles_band"),
        _log_bin(minutes, 2).alias("minutes_band"),
        _log_bin(miles, 0.5).alias("length_class"),
        # Fare per mile equivalent: the base fare and every four minutes each cost about as much as a mile.
        _log_bin(
            F.try_divide(F.col("fare_amount").cast("double"), 1 + miles + minutes / 4),
            3,
        ).alias("price_band"),
    )


def _hash_feature_key(feature: AnomalyFeature, columns: tuple[str, ...]) -> Column:
    """Hash the feature name and columns. ``xxhash64`` skips nulls, so null indicators are hashed as well."""
    return F.expr(
        f"xxhash64({', '.join([repr(feature.name), *(f'{name}, isnull({name})' for name in columns)])})"
    )

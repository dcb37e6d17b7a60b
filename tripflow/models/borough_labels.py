"""Predict a point's borough from labelled rides, since the boroughs' bounding boxes overlap.

The model is a plurality vote on nested grids. A point takes the label of the finest enclosing cell with enough
votes, so predictions follow borders closely where rides are dense and still cover areas with no rides.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions import geo
from tripflow.functions.clock import timestamp_literal
from tripflow.functions.labels import most_frequent_label
from tripflow.operators.keyed import broadcast_if_small
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table

# Cell sizes in microdegrees, finest first; each is a multiple of the first.
CELL_SIZES = (2_000, 4_000, 16_000, 64_000)
MIN_VOTES = 2


def train_borough_votes(train_df: DataFrame) -> DataFrame:
    """Return the most frequent borough per cell at each grid level, with columns side, y, x, borough and votes."""
    finest_size = CELL_SIZES[0]
    votes = train_df.groupBy(
        *_pickup_cell_columns(finest_size), "pickup_borough"
    ).count()
    cell_cols = [
        geo.grid_cell_index(F.col(axis) * finest_size, F.col("side")).alias(axis)
        for axis in "yx"
    ]
    votes_by_level = votes.withColumn("side", F.explode(F.lit(list(CELL_SIZES))))
    totals = votes_by_level.groupBy("side", *cell_cols, "pickup_borough").agg(
        F.sum("count").alias("votes")
    )
    top_borough = most_frequent_label("pickup_borough", "votes").alias("borough")
    return staged(
        totals.groupBy("side", "y", "x").agg(top_borough, F.max("votes").alias("votes"))
    )


def with_predicted_borough(pickups: DataFrame, cell_labels: DataFrame) -> DataFrame:
    """Add ``predicted_borough``, falling back to the borough with the most votes if no labelled ride is nearby."""
    totals = (
        cell_labels.filter(F.col("side") == CELL_SIZES[-1])
        .groupBy("borough")
        .agg(F.sum("votes").alias("votes"))
    )
    fallback = F.lit(
        totals.agg(most_frequent_label("borough", "votes")).first()[0]
    ).cast("string")
    lookup = broadcast_if_small(
        cell_labels.filter(
            (F.col("votes") >= MIN_VOTES) | (F.col("side") == CELL_SIZES[-1])
        )
    )
    joined = pickups
    for size in CELL_SIZES:
        level = lookup.filter(F.col("side") == size).select(
            "y", "x", F.col("borough").alias(f"vote_{size}")
        )
        joined = (
            joined.select("*", *_pickup_cell_columns(size))
            .join(level, ["y", "x"], "left")
            .drop("y", "x")
        )
    prediction = F.coalesce(*(f"vote_{size}" for size in CELL_SIZES), fallback)
    return joined.select(*pickups.columns, prediction.alias("predicted_borough"))


def propose_boroughs(
    rides: DataFrame, boroughs: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Predict a borough for pickups with a null or unknown label, and for all created at or after ``holdout_start``."""
    known_boroughs = boroughs.select(
        F.col("borough").alias("pickup_borough"), F.lit(True).alias("is_known")
    )
    rides_with_coords = rides.dropna(subset=["pickup_latitude", "pickup_longitude"])
    pickups = rides_with_coords.join(
        broadcast_if_small(known_boroughs), "pickup_borough", "left"
    )
    is_train = F.isnotnull("is_known") & (
        F.col("created_at") < timestamp_literal(holdout_start)
    )
    scored = with_predicted_borough(
        pickups.filter(~is_train), train_borough_votes(pickups.filter(is_train))
    )
    return scored.select("ride_id", "created_at", "pickup_borough", "predicted_borough")


def missing_borough_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unknown pickup boroughs, and predict the last week's boroughs for validation."""
    boroughs = read_table(spark, data_dir, "boroughs")
    return propose_boroughs(
        read_rides(spark, data_dir), boroughs, cutoffs.LAST_WEEK_START
    )


def _pickup_cell_columns(size: int) -> list[Column]:
    return [
        geo.grid_cell_index(coord, size).alias(axis)
        for axis, coord in zip("yx", geo.endpoint_location("pickup"))
    ]

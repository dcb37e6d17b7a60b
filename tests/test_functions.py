import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.builders import BASE_TIME, RATES, make_df
from tests.odd_rows import DST_GAP_TIME, TICK
from tripflow.functions import clock, exact, geo, labels, tariff
from tripflow.sources.schemas import (
    DOUBLE,
    LONG,
    RATE_CARD,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripflow.sources.tables import create_local_df


def make_single_column_df(spark, values, data_type):
    return create_local_df(
        spark, [(value,) for value in values], build_schema(x=data_type)
    )


def evaluate(spark, expression, values, data_type):
    return [
        result
        for (result,) in make_single_column_df(spark, values, data_type)
        .select(expression)
        .collect()
    ]


def test_coordinate_rounding_matches_decimal_half_up(spark):
    rng = random.Random(1)
    midpoints = [
        float(f"{rng.randint(-180, 180)}.{rng.randrange(10**6):06d}5")
        for _ in range(3000)
    ]
    values = [
        0.0,
        5e-7,
        -5e-7,
        4.9e-7,
        *(midpoint + delta for midpoint in midpoints for delta in (-3e-14, 0, 3e-14)),
    ]
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(spark, geo.round_coordinate("x"), values, DOUBLE) == expected


def test_grid_cell_index_uses_exact_decimal_boundaries(spark):
    cell = geo.grid_cell_index(geo.to_microdegrees("x"), geo.DISTRICT_CELL_SIZE)
    assert evaluate(
        spark, cell, [0.145, 0.144999, -0.005, -0.005001, None], DOUBLE
    ) == [29, 28, -1, -2, None]


def test_floor_div_rounds_down_and_round_div_rounds_to_nearest(spark):
    values = [-7, -6, -5, 0, 5, 6, 2**60 - 1]
    assert evaluate(spark, exact.floor_div(F.col("x"), 4), values, LONG) == [
        value // 4 for value in values
    ]
    assert evaluate(spark, exact.round_div(F.col("x"), F.lit(4)), values, LONG) == [
        -2,
        -2,
        -1,
        0,
        1,
        2,
        2**58,
    ]


def test_sum_of_doubles_is_exact_across_decimal_scales(spark):
    df = make_single_column_df(spark, [0.1] * 10 + [1.005, 1e-9, None], DOUBLE)
    assert df.agg(exact.exact_sum("x")).first()[0] == Decimal("2.005000001")


def test_mean_rounds_half_away_from_zero(spark):
    mean = exact.rounded_mean(exact.exact_sum("x"), F.count("x"))
    assert evaluate(spark, mean, [-1.0, -1.01], DOUBLE) == [-1.01]
    assert evaluate(spark, mean, [None], DOUBLE) == [None]


def test_time_buckets_and_scheduled_runs_use_wall_clock_time(spark):
    times = [DST_GAP_TIME, DST_GAP_TIME + TICK, datetime(1969, 12, 31, 23, 55)]
    hour_start = clock.time_bucket_start(
        clock.time_bucket_index("x", clock.HOUR), clock.HOUR
    )
    assert evaluate(spark, hour_start, times, TIMESTAMP_NTZ) == [
        time.replace(minute=0, microsecond=0) for time in times
    ]
    run_start = clock.time_bucket_start(
        clock.scheduled_run_index("x"), clock.RUN_INTERVAL
    )
    expected = [
        DST_GAP_TIME,
        DST_GAP_TIME + timedelta(minutes=10),
        datetime(1970, 1, 1),
    ]
    assert evaluate(spark, run_start, times, TIMESTAMP_NTZ) == expected


def test_peak_rate_includes_full_end_hour_and_airport_rate_takes_precedence(spark):
    times = [
        BASE_TIME.replace(hour=hour, minute=59)
        for hour in (6, 7, 9, 10, 16, 17, 19, 20)
    ] + [None]
    non_airport_rate = tariff.rate_class(
        "x", F.lit("airport lane"), F.lit(None).cast("string")
    )
    assert evaluate(spark, non_airport_rate, times, TIMESTAMP_NTZ) == [
        "standard",
        "peak_hours",
        "peak_hours",
        "standard",
    ] * 2 + [None]
    assert set(
        evaluate(
            spark,
            tariff.rate_class("x", F.lit(""), F.lit("Old Airport")),
            times,
            TIMESTAMP_NTZ,
        )
    ) == {"airport"}


def test_fares_for_two_miles_and_ten_minutes(spark):
    metered_amount = tariff.metered_amount(F.lit(Decimal(2)), F.lit(10))
    fares = [
        tariff.charged_fare(metered_amount, tip)
        for tip in (Decimal(0), Decimal("0.25"))
    ]
    actual = [
        tuple(map(str, row))
        for row in make_df(spark, RATES, RATE_CARD).select(*fares).collect()
    ]
    assert actual == [("13.50", "16.88"), ("17.28", "21.60"), ("18.36", "22.95")]


def test_billable_minutes_are_truncated_with_minimum_of_five(spark):
    assert evaluate(
        spark, tariff.billable_minutes("x"), [-1e12, 4.9, 5.999, 1440.5], DOUBLE
    ) == [5, 5, 5, 1440]


def test_list_round_trip_removes_duplicates_and_empty_items(spark):
    normalised = labels.join_list(labels.split_list("x"))
    assert evaluate(spark, normalised, [", b, a, , b", "", "a,b"], STRING) == [
        "a, b",
        "",
        "a,b",
    ]


def test_label_folding_normalises_case_spaces_and_unicode_but_preserves_accents(spark):
    texts = ["  ISLE  of  Man ", "Café", "Ｃａｓｈ", "tab\t", None]
    assert evaluate(spark, labels.folded("x"), texts, STRING) == [
        "isle of man",
        "café",
        "cash",
        "tab\t",
        None,
    ]

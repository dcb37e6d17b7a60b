import os
from datetime import timedelta

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.builders import time_at, make_df, ride, write_file
from tests.comparing import assert_same_rows
from tests.odd_rows import TICK
from tripflow.operators import summary
from tripflow.operators.batches import get_next_batch
from tripflow.sources.schemas import SUMMARY

RIDES = st.builds(
    ride,
    pickup_borough=st.sampled_from([None, "", "North"]),
    taxi_company=st.sampled_from([None, "A", "B"]),
    payment_method=st.sampled_from([None, "", "Cash", "Card"]),
    trip_status=st.sampled_from(["completed", "completed", "cancelled"]),
    trip_distance=st.none() | st.integers(-500, 5000).map(lambda n: n / 1000),
    fare_amount=st.none() | st.decimals(-10, 500, places=2),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    batches=st.lists(st.lists(RIDES, min_size=5, max_size=25), min_size=3, max_size=3)
)
def test_merging_batches_in_any_grouping_matches_single_pass(spark, batches):
    def compute_totals(rides):
        return summary.merge_by_company(
            summary.with_run_metadata(
                summary.aggregate_ride_totals(make_df(spark, rides)), 1, None
            )
        )

    first, second, third = map(compute_totals, batches)
    merged = summary.merge_by_company(
        summary.merge_by_company(third.unionByName(first)).unionByName(second)
    )
    single_pass = compute_totals([row for batch in batches for row in batch])
    assert_same_rows(
        summary.merge_by_pair(merged).collect(),
        summary.merge_by_pair(single_pass).collect(),
        0,
    )


def test_batch_excludes_lower_bound_and_includes_upper_bound(spark):
    timestamps = [
        time_at(0),
        time_at(0) + TICK,
        time_at(5),
        time_at(5) + TICK,
        time_at(15),
    ]
    rides = make_df(
        spark,
        [
            ride(ride_id, created_at=timestamp)
            for ride_id, timestamp in enumerate(timestamps)
        ],
    )
    batch = get_next_batch(rides, time_at(0), lag=timedelta(minutes=10))
    assert (
        sorted(row.ride_id for row in batch.rides.collect()),
        batch.row_count,
        batch.mark,
    ) == ([1, 2], 2, time_at(5))
    lagged_batch = get_next_batch(rides, time_at(5), lag=timedelta(hours=1))
    assert (lagged_batch.rides.count(), lagged_batch.mark) == (0, time_at(5))


def test_batch_skips_files_outside_its_modification_time_range(spark, tmp_path):
    for file_index, minutes in enumerate([(1, 2), (3, 11), (12, 4), (30, 31)]):
        path = write_file(
            tmp_path / f"{file_index}.parquet",
            [ride(minute, created_at=time_at(minute)) for minute in minutes],
        )
        os.utime(path, (1000 + file_index, 1000 + file_index))
    batch = get_next_batch(
        spark.read.parquet(str(tmp_path)), time_at(10), cutoff=time_at(20)
    )
    # Corrupt the files that should be skipped, so reading either one fails the test.
    for file_index in (0, 3):
        (tmp_path / f"{file_index}.parquet").write_text("not Parquet")
    assert sorted(row.ride_id for row in batch.rides.collect()) == [11, 12]

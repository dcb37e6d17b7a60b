"""Test table maintenance: refreshes, corrections, batch extracts, compaction and cleaning."""

import json
import re
import unicodedata
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.builders import time_at, make_df, ride, make_summary_row, write_file
from tests.comparing import assert_same_rows, fetch
from tripflow.plans import cleaning, corrections, housekeeping
from tripflow.plans.compaction import prepare_compaction
from tripflow.plans.expiry import ExpiryReport, expire_versions
from tripflow.plans.partitioned_totals import DAILY_TOTALS
from tripflow.session import overridden
from tripflow.sources import filesystem
from tripflow.sources.schemas import PAIR_COLUMNS, RIDES, SUMMARY
from tripflow.sources.tables import read_rides, read_table
from tripflow.sources.versioned import (
    SINGLE_WRITER_SETTING,
    ExpiredVersionError,
    StaleBaseError,
    VersionedTable,
)

MINUTES_PER_DAY = 24 * 60


def test_late_arriving_ride_rewrites_only_its_partition_once(spark, table):
    rides = make_df(
        spark,
        [
            ride(1),
            ride(2, pickup_datetime=time_at(MINUTES_PER_DAY)),
            ride(3, created_at=time_at(9 * MINUTES_PER_DAY)),
        ],
    )
    initial = DAILY_TOTALS.refresh(table, rides, time_at(MINUTES_PER_DAY))
    refreshed = DAILY_TOTALS.refresh(table, rides)
    assert DAILY_TOTALS.refresh(table, rides).number == refreshed.number

    changes_df = DAILY_TOTALS.read_changes(initial, refreshed)
    assert_same_rows(
        changes_df.select("trips", "new_trips", "rewritten").collect(),
        [(2, 1, True), (1, 0, False)],
    )
    shared_files = set(initial.read(DAILY_TOTALS.dataset).inputFiles()) & set(
        changes_df.inputFiles()
    )
    assert [Path(file).parent.name for file in shared_files] == [
        "pickup_day=2026-02-04"
    ]


def test_correction_reassigns_aggregated_ride_and_drops_empty_od_pair(spark, table):
    rides = make_df(
        spark,
        [ride(1, pickup_borough="Wrong"), ride(2), ride(1, created_at=time_at(99))],
    )
    before, after = (
        corrections.apply_corrections(table, rides, cutoff)
        for cutoff in (time_at(50), None)
    )

    def get_trip_counts(version):
        return {
            row.pickup_borough: row.total_trips
            for row in version.read(corrections.CORRECTED_SUMMARY).collect()
        }

    assert (get_trip_counts(before), get_trip_counts(after)) == (
        {"Wrong": 1, "North": 1},
        {"North": 2},
    )
    assert set(before.folders["current_rides"]) < set(after.folders["current_rides"])
    assert (
        after.read_appended_after(corrections.CURRENT_RIDES, before.number).count() == 1
    )
    prepare_compaction(table).publish()
    compacted = table.current().read(corrections.CURRENT_RIDES).collect()
    assert_same_rows(compacted, rides.collect()[1:])
    assert_same_rows(compacted, corrections.read_current_rides(after).collect())


def test_expiry_retains_shared_files_and_invalidates_pending_draft(spark, table):
    late_rides = [
        ride(day, created_at=time_at(day * MINUTES_PER_DAY)) for day in (3, 4)
    ]
    rides = make_df(
        spark, [ride(1), ride(2, pickup_datetime=time_at(MINUTES_PER_DAY)), *late_rides]
    )
    first, second = (
        DAILY_TOTALS.refresh(table, rides, time_at(day * MINUTES_PER_DAY))
        for day in (2, 3)
    )
    pending_draft = DAILY_TOTALS.prepare(second, rides)
    orphan_file = Path(
        write_file(
            Path(table.path) / "data" / "totals" / "1-other" / "rows.parquet", []
        )
    )

    report = expire_versions(table, keep=1)
    assert (report.versions, report.files, report.unused) == (
        [1],
        2,
        [str(orphan_file.parent)],
    )
    assert (
        expire_versions(table, keep=1) == ExpiryReport([], 0, 0, report.unused)
        and orphan_file.exists()
    )
    with pytest.raises(ExpiredVersionError):
        table.version(1)
    with pytest.raises(AnalysisException):
        first.read(DAILY_TOTALS.dataset)
    with pytest.raises(StaleBaseError):
        pending_draft.publish()
    totals = DAILY_TOTALS.refresh(table, rides).read(DAILY_TOTALS.dataset)
    assert sorted(row.trips for row in totals.collect()) == [1, 3]


def test_filesystem_without_mutual_exclusion_requires_single_writer_setting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "_EXCLUSIVE_SCHEMES", {"hdfs"})
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(PermissionError, match=SINGLE_WRITER_SETTING):
        table.current().draft()
    with overridden(spark, SINGLE_WRITER_SETTING, "true"):
        assert table.current().draft().publish().number == 1


def test_consecutive_batches_have_no_overlaps_or_gaps(spark, table):
    rides = [ride(minute, created_at=time_at(minute)) for minute in range(0, 60, 5)]
    batches = [
        housekeeping.extract_batch(table, make_df(spark, rides[:num_rows]), time_at(0))
        for num_rows in (2, 6, 6, 4, 12)
    ]
    extracted_ids = [
        sorted(row.ride_id for row in batch.collect()) for batch in batches
    ]
    assert extracted_ids == [[], [5, 10, 15], [], [], [20, 25, 30, 35, 40, 45]]
    assert (
        housekeeping.read_recorded_batch(
            table.version(1), make_df(spark, rides)
        ).count()
        == 3
    )


def test_summary_compaction_is_idempotent_except_for_rows_found(spark, table):
    summary_rows = [
        make_summary_row(payment_methods="Cash, , Card, Cash"),
        make_summary_row(total_trips=9),
    ]
    compacted_df = housekeeping.compact_summaries(
        make_df(spark, summary_rows, SUMMARY), table
    )
    recompacted_df = housekeeping.compact_summaries(compacted_df, table)
    assert compacted_df.first().asDict() == make_summary_row(
        payment_methods="Card, Cash", rows_found=2
    )
    assert recompacted_df.first().asDict() == make_summary_row(
        payment_methods="Card, Cash", rows_found=1
    )


def test_clean_table_and_quarantine_contain_every_row_exactly_once(
    spark, odd_city, table
):
    rides = read_rides(spark, odd_city)
    cleaning.split_by_rules(rides, read_table(spark, odd_city, "code_lists"), table)
    clean, quarantine = (
        table.current().read(dataset)
        for dataset in (cleaning.CLEAN_RIDES, cleaning.QUARANTINE)
    )
    assert_same_rows(
        clean.collect() + quarantine.select(*RIDES.names).collect(), rides.collect(), 0
    )


def test_label_repairs_match_brute_force(spark, odd_city, table):
    def normalize_label(text):
        return re.sub(" +", " ", unicodedata.normalize("NFKC", text).lower().strip(" "))

    allowed = fetch(odd_city, "SELECT * FROM code_lists")
    allowed += [
        (field, name)
        for field in PAIR_COLUMNS
        for (name,) in fetch(odd_city, "SELECT borough FROM boroughs")
    ]
    rides = read_rides(spark, odd_city).unionByName(
        make_df(spark, [ride(taxi_company=" acme  cabs")])
    )
    rows = rides.collect()
    label_counts = Counter(
        (field, row[field])
        for row in rows
        for field in cleaning.REPAIRABLE_FIELDS
        if row[field] is not None
    )
    repairs = {
        (field, raw): min(
            (
                value
                for f, value in allowed
                if f == field and normalize_label(value) == normalize_label(raw)
            ),
            default=None,
        )
        for field, raw in label_counts.keys() - set(allowed)
    }
    assert repairs["taxi_company", " acme  cabs"] == "ACME CABS"

    allowed_df = cleaning.get_allowed_labels(
        read_table(spark, odd_city, "code_lists"),
        read_table(spark, odd_city, "boroughs"),
    )
    cleaning.repair_labels(rides, allowed_df, table)
    expected = [
        (*label, repaired, label_counts[label]) for label, repaired in repairs.items()
    ]
    assert_same_rows(table.current().read(cleaning.REPAIRS).collect(), expected)
    repaired_rows = [
        tuple(repairs.get(item) or item[1] for item in row.asDict().items())
        for row in rows
    ]
    assert_same_rows(
        table.current().read(cleaning.CLEAN_RIDES).collect(), repaired_rows, 0
    )

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, time_at, make_df, ride
from tests.comparing import assert_same_rows
from tests.odd_rows import EDGE_CASE_ROWS
from tripflow.operators.batches import filter_created_between
from tripflow.sources import scratch
from tripflow.sources.archive import export_days, read_archive
from tripflow.sources.schemas import LONG, RIDES, STRING, build_schema
from tripflow.sources.tables import create_local_df
from tripflow.sources.versioned import Dataset, Partitioning, StaleBaseError

NUMBERS = Dataset("numbers", build_schema(id=LONG))
COUNTS = Dataset(
    "counts", build_schema(key=STRING, n=LONG), Partitioning("initial", "left(key, 1)")
)
MINUTES_PER_DAY = 24 * 60


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.current().number == 0
    assert table.current().read(COUNTS).dtypes == [("key", "string"), ("n", "bigint")]
    assert table.current().read(COUNTS).collect() == []


def test_draft_is_isolated_until_published_and_old_versions_remain_readable(
    spark, table
):
    with table.change() as first_draft:
        first_draft.replace(NUMBERS, spark.range(2))
    second_draft = table.current().draft()
    assert second_draft.append(NUMBERS, spark.range(5, 7)) == 2
    assert ids(table.current().read(NUMBERS)) == [0, 1]
    second_draft.publish(mark=BASE_TIME)
    assert (ids(table.current().read(NUMBERS)), table.current().mark) == (
        [0, 1, 5, 6],
        BASE_TIME,
    )
    assert ids(table.current().read_appended_after(NUMBERS, 1)) == [5, 6]
    assert ids(table.version(1).read(NUMBERS)) == [0, 1]


def test_failed_or_empty_change_publishes_no_version(spark, table):
    with pytest.raises(ZeroDivisionError), table.change() as draft:
        draft.replace(NUMBERS, spark.range(2))
        raise ZeroDivisionError
    with table.change() as draft:
        draft.append(NUMBERS, spark.range(0))
    assert table.current().number == 0


def test_exactly_one_concurrent_publish_succeeds(table):
    def try_publish(draft):
        try:
            return draft.publish().number
        except StaleBaseError:
            return None

    for version_number in range(1, 12):
        with ThreadPoolExecutor(6) as pool:
            outcomes = list(
                pool.map(try_publish, [table.current().draft() for _ in range(6)])
            )
        assert (
            list(filter(None, outcomes)) == [version_number] == [table.current().number]
        )


def test_write_resolves_columns_by_name_and_rejects_missing_columns(spark, table):
    draft = table.current().draft()
    draft.replace(
        COUNTS, create_local_df(spark, [(1, "a")], build_schema(n=LONG, key=STRING))
    )
    assert_same_rows(draft.read(COUNTS).collect(), [("a", 1)])
    with pytest.raises(AnalysisException):
        draft.replace(
            COUNTS, create_local_df(spark, [("a",)], build_schema(key=STRING))
        )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    for rows in ([("ant", 1), ("ape", 1), ("bee", 1)], [("ant", 2), ("cat", 5)]):
        with table.change() as draft:
            changes = create_local_df(spark, rows, COUNTS.schema)
            draft.upsert(
                COUNTS,
                changes,
                lambda combined_df: combined_df.groupBy("key").agg(
                    F.sum("n").alias("n")
                ),
            )
    before = table.version(1).read(COUNTS)
    after = table.version(2).read(COUNTS)
    assert_same_rows(after.collect(), [("ant", 3), ("ape", 1), ("bee", 1), ("cat", 5)])
    assert [
        Path(file).parent.name
        for file in set(before.inputFiles()) & set(after.inputFiles())
    ] == ["initial=b"]


def test_archive_round_trip_preserves_rows(spark, tmp_path):
    rides = make_df(spark, EDGE_CASE_ROWS["rides"])
    export_days(rides, tmp_path.as_uri())
    assert_same_rows(
        read_archive(spark, tmp_path.as_uri()).select(*RIDES.names).collect(),
        rides.collect(),
        0,
    )


def test_reexport_overwrites_only_matching_date_partition(spark, tmp_path):
    export_days(
        make_df(spark, [ride(1), ride(2, created_at=time_at(MINUTES_PER_DAY))]),
        str(tmp_path),
    )
    first_day_files = set(tmp_path.glob("ingest_date=2026-02-03/*"))
    export_days(
        make_df(spark, [ride(3, created_at=time_at(MINUTES_PER_DAY))]), str(tmp_path)
    )
    assert set(tmp_path.glob("ingest_date=2026-02-03/*")) == first_day_files
    assert sorted(
        row.ride_id for row in read_archive(spark, str(tmp_path)).collect()
    ) == [1, 3]


def test_missing_files_are_skipped_only_on_request_or_by_partition_pruning(
    spark, tmp_path
):
    export_days(
        make_df(spark, [ride(1), ride(2, created_at=time_at(MINUTES_PER_DAY))]),
        str(tmp_path),
    )
    strict_df, lenient_df = (
        read_archive(spark, str(tmp_path), skip_missing)
        for skip_missing in (False, True)
    )
    for file in tmp_path.glob("ingest_date=2026-02-03/*.parquet"):
        file.unlink()
    assert [row.ride_id for row in lenient_df.collect()] == [2]
    assert [
        row.ride_id
        for row in filter_created_between(
            strict_df, time_at(MINUTES_PER_DAY - 1), None
        ).collect()
    ] == [2]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        strict_df.collect()


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(mock_session_without_checkpoint_dir("yarn"))
    cluster_session = mock_session_without_checkpoint_dir("yarn")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.shared_root(cluster_session) == "hdfs:///shared"
    assert Path(
        scratch.shared_root(mock_session_without_checkpoint_dir("local[2]"))
    ).is_dir()

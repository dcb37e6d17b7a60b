import os
import shutil
import subprocess
import sys
import textwrap
import zipfile
from pathlib import Path

import pytest

from tests.builders import (
    time_at,
    make_message,
    make_payload,
    ride,
    make_summary_row,
    write_file,
)
from tripflow.cli import main
from tripflow.plans.cleaning import CLEAN_RIDES
from tripflow.queries import QUERIES
from tripflow.sources.schemas import METER_TRIPS, RIDE_FEED, SUMMARY
from tripflow.sources.versioned import VersionedTable


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns the captured stdout."""

    def run_command(command: str) -> str:
        main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_summarise_reports_new_rows_and_finds_none_on_rerun(run, tmp_path):
    write_file(
        tmp_path / "rides.parquet",
        [ride(1), ride(2, trip_status="cancelled"), ride(3, created_at=time_at(30))],
    )
    write_file(tmp_path / "old.parquet", [make_summary_row()], SUMMARY)
    command = "summarise --source @rides.parquet --target @summary --adopt @old.parquet --lag-minutes 10"
    output = run(command)
    assert (
        "2 new rows, 1 new completed trips, 1 borough pairs" in output
        and "|11 " in output
    )
    assert "0 new rows" in run(command)
    assert "agrees" in run("reconcile --source @rides.parquet --target @summary")


def test_reconcile_detects_late_ride_behind_watermark(run, tmp_path):
    write_file(tmp_path / "rides" / "1.parquet", [ride(1)])
    run("summarise --source @rides --target @summary")
    write_file(tmp_path / "rides" / "2.parquet", [ride(2, created_at=time_at(99))])
    assert "agrees" in run("reconcile --source @rides --target @summary")
    write_file(
        tmp_path / "rides" / "3.parquet",
        [ride(3, created_at=time_at(0), pickup_borough=None)],
    )
    with pytest.raises(SystemExit, match="1 borough pairs differ"):
        run("reconcile --source @rides --target @summary")


def test_refresh_includes_late_arriving_rides(spark, run, tmp_path):
    dataset_by_kind = {
        "zone-pairs": "totals",
        "daily": "totals",
        "corrected": "summary",
    }
    for version, minute in ((1, 0), (2, -30)):
        write_file(
            tmp_path / f"{version}.parquet",
            [make_message(version, make_payload(), time_at(minute))],
            RIDE_FEED,
        )
        run(f"ingest --feed @{version}.parquet --target @raw")
        for kind in dataset_by_kind:
            assert f"source version {version}" in run(
                f"refresh {kind} --source @raw --target @{kind}"
            )
    for kind, dataset in dataset_by_kind.items():
        assert "27.00" in run(f"read --target @{kind} --dataset {dataset}")


def test_archive_catches_up_across_midnight(spark, run, tmp_path):
    midnight = 12 * 60
    for minutes in ([midnight - 10], [midnight - 5, midnight + 5]):
        write_file(
            tmp_path / "rides" / f"{minutes[0]}.parquet",
            [ride(n, created_at=time_at(n)) for n in minutes],
        )
        run("archive --source @rides --target @archive --latest-day")
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 3


def test_database_commands_load_jdbc_driver_from_spark_jars(tmp_path):
    if not shutil.which("javac"):
        pytest.skip("building the test's driver needs a Java compiler")
    subprocess.run(
        ["javac", "-d", tmp_path, Path(__file__).with_name("RelayDriver.java")],
        check=True,
    )
    with zipfile.ZipFile(tmp_path / "relay.jar", "w") as jar:
        jar.write(tmp_path / "RelayDriver.class", "RelayDriver.class")
    (tmp_path / "connection.json").write_text('{"driver": "RelayDriver"}')
    write_file(tmp_path / "rides.parquet", [ride()])
    connection_args = f"--url jdbc:derby-relay:{tmp_path}/database --properties connection.json --rides-table rides"
    script = f"""
        from tripflow.cli import main
        from tripflow.plans.database_load import create_ride_table
        from tripflow.session import build_session
        from tripflow.sources.database import Database

        spark = build_session(master="local[2]", settings={{"spark.jars": "relay.jar"}})
        create_ride_table(Database(spark, "jdbc:derby:{tmp_path}/database;create=true"), "rides")
        main("load-database {connection_args} --source rides.parquet --load-id first".split())
        main("summarise-database {connection_args} --summary-table od".split())
    """
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-c", textwrap.dedent(script)]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        timeout=300,
        check=False,
    )
    assert (
        b"1 new rows, 1 new completed trips" in result.stdout
    ), result.stderr.decode()[-3000:]


def test_clean_refresh_and_archive_run_end_to_end(spark, run, tmp_path, odd_city):
    write_file(
        tmp_path / "rides.parquet",
        [ride(1, payment_method="cash "), ride(2, passenger_count=0)],
    )
    run(f"repair --source @rides.parquet --lookups {odd_city} --target @repaired")
    run(f"quarantine --source @repaired --lookups {odd_city} --target @clean")
    assert (
        VersionedTable(spark, str(tmp_path / "clean"))
        .current()
        .read(CLEAN_RIDES)
        .first()
        .ride_id
        == 1
    )
    assert "1 new completed trips" in run("summarise --source @clean --target @summary")
    assert "Version 1" in run("refresh daily --source @clean --target @daily")
    assert "2026-02-03" in run("archive --source @clean --target @archive")


def test_query_writes_full_result(spark, run, tmp_path, odd_city):
    run(f"query top_routes_report --data {odd_city} --output @report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 5


def test_every_query_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in readme
    ] == []

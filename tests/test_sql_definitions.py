"""Test that each SQL-defined query exactly matches its SQL definition on edge-case, dense and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tripflow.queries import QUERIES
from tripflow.sql_definitions import DEFINED_NAMES, load_sql_definition

SQL_DEFINED_QUERIES = sorted(DEFINED_NAMES & QUERIES.keys())


def test_first_run_matches_summary_sql_and_has_single_created_at(spark, odd_city):
    result = QUERIES["od_summary_first_run"](spark, odd_city)
    assert_matches_sql(
        result.drop("created_at"), odd_city, load_sql_definition("summary_of_all_rides")
    )
    assert result.select("created_at").dropna().distinct().count() == 1

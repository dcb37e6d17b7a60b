"""Data quality rules for ride records. A rule fails if any of its input columns is null."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import MIN_TRIP_MILES
from tripflow.functions.labels import true_condition_names
from tripflow.functions.tariff import MIN_BILLABLE_MINUTES
from tripflow.operators.keyed import broadcast_if_small
from tripflow.sources.schemas import CODED_FIELDS


class Rule(NamedTuple):
    """A SQL ``condition`` that a valid ride must satisfy, with its input columns listed in ``needs``."""

    name: str
    needs: tuple[str, ...]
    condition: str

    def fails(self) -> Column:
        """Return a non-null boolean that is true if the row fails this rule. Apply ``with_code_checks`` first."""
        return F.expr(f"({self.condition}) IS NOT TRUE")

    def lacks_input(self) -> Column:
        return F.expr(" OR ".join(f"{column} IS NULL" for column in self.needs))


RULES = (
    Rule("distance", ("trip_distance",), f"trip_distance >= {MIN_TRIP_MILES}"),
    Rule(
        "duration",
        ("trip_duration_minutes",),
        f"trip_duration_minutes >= {MIN_BILLABLE_MINUTES}",
    ),
    Rule(
        "end_time",
        ("pickup_datetime", "dropoff_datetime", "trip_duration_minutes"),
        "dropoff_datetime = timestampadd(MINUTE, trip_duration_minutes, pickup_datetime)",
    ),
    Rule("passengers", ("passenger_count",), "passenger_count BETWEEN 1 AND 6"),
    Rule("fare", ("fare_amount",), "fare_amount > 0"),
    *(Rule(field, (field,), f"_listed_{field} IS NOT NULL") for field in CODED_FIELDS),
)
RULE_INPUTS = sorted({column for rule in RULES for column in rule.needs})


def with_code_checks(rides: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Left join each coded field to its allowed values, so that every rule can be evaluated per row."""
    codes = broadcast_if_small(code_lists)
    for field in CODED_FIELDS:
        allowed_values = codes.filter(F.col("field_name") == field).select(
            F.col("allowed_value").alias(f"_listed_{field}")
        )
        rides = rides.join(
            allowed_values, F.col(field) == F.col(f"_listed_{field}"), "left"
        )
    return rides


def fails_any_rule() -> Column:
    return F.expr(f"({' AND '.join(rule.condition for rule in RULES)}) IS NOT TRUE")


def failed_rules() -> Column:
    """Return the sorted names of the rules that a row fails."""
    return true_condition_names({rule.name: rule.fails() for rule in RULES})

"""Rate classes and fares. Amounts are exact decimals, rounded only once at the end."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.exact import AMOUNT_TYPE
from tripflow.functions.labels import is_airport_zone

# Fixed tariff parameters; per-trip, per-mile and per-minute prices come from the rate card.
STANDARD, PEAK, AIRPORT = RATE_TYPES = ("standard", "peak_hours", "airport")
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
MIN_BILLABLE_MINUTES = 5
TAX_RATE = Decimal("0.08")
MAX_TYPICAL_TIP_RATE = Decimal("0.25")

# Minutes per mile on a clear road and in the heaviest traffic.
FASTEST_PACE = Decimal("1.6")
SLOWEST_PACE = Decimal("16")


def is_peak(timestamp: ColumnOrName) -> Column:
    return F.hour(timestamp).isin(*PEAK_HOURS)


def rate_class(
    pickup_time: ColumnOrName, pickup_zone: ColumnOrName, dropoff_zone: ColumnOrName
) -> Column:
    """Return ``AIRPORT`` if either zone is an airport; otherwise classify by pickup hour (null if unknown)."""
    is_peak_hour = is_peak(pickup_time)
    is_airport_trip = is_airport_zone(pickup_zone) | is_airport_zone(dropoff_zone)
    return (
        F.when(is_airport_trip, AIRPORT)
        .when(is_peak_hour, PEAK)
        .when(~is_peak_hour, STANDARD)
    )


def billable_minutes(metered_minutes: ColumnOrName) -> Column:
    """Return the whole metered minutes, with a minimum of ``MIN_BILLABLE_MINUTES``."""
    return F.greatest(metered_minutes, F.lit(MIN_BILLABLE_MINUTES)).cast("int")


def metered_amount(
    miles: ColumnOrName, minutes: ColumnOrName, trip_count: Column | int = 1
) -> Column:
    """Compute the fare before tip and tax. The row must include the rate card columns.

    The formula is linear, so it also applies to miles and minutes summed over ``trip_count`` trips.
    """
    per_trip = F.col("base_fare") + F.coalesce("airport_surcharge", F.lit(Decimal(0)))
    usage_charge = F.col("per_mile") * as_column(miles) + F.col(
        "per_minute"
    ) * as_column(minutes)
    return per_trip * trip_count + usage_charge


def charged_fare(metered_fare: Column, tip_rate: Column | Decimal) -> Column:
    """Compute the total fare. The tip is a fraction of the metered fare, and tax applies to both."""
    return F.round(metered_fare * (F.lit(tip_rate) + 1) * F.lit(1 + TAX_RATE), 2).cast(
        AMOUNT_TYPE
    )


def included_tax(charged_amount: ColumnOrName) -> Column:
    """Return the tax included in a charged amount, rounded to two decimal places."""
    return F.round(as_column(charged_amount) * F.lit(TAX_RATE) / F.lit(1 + TAX_RATE), 2)

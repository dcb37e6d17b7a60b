"""Enrich meter uploads into full ride records with location labels, distance, duration, rate class and fare."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import add_minutes
from tripflow.functions.exact import AMOUNT_TYPE, from_hundredths
from tripflow.functions.geo import (
    COORDINATE_COLUMNS,
    TRIP_ENDPOINTS,
    endpoint_location,
    round_coordinate,
    trip_mile_hundredths,
)
from tripflow.functions.labels import STREET_ZONE, true_condition_names
from tripflow.functions.tariff import (
    billable_minutes,
    charged_fare,
    metered_amount,
    rate_class,
)
from tripflow.operators.keyed import broadcast_if_small
from tripflow.operators.places import PlaceCatalogue
from tripflow.sources.schemas import (
    METER_TRIPS,
    RIDE_FIELDS,
    STRING_ARRAY,
    build_schema,
)

REQUIRED_FIELDS = sorted(["pickup_datetime", "metered_minutes", *COORDINATE_COLUMNS])
INCOMPLETE_UPLOADS = build_schema(METER_TRIPS, missing_fields=STRING_ARRAY)


def find_incomplete_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that cannot be rated, with their null required fields listed in ``missing_fields``."""
    incomplete = uploads.filter(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    )
    return incomplete.withColumn(
        "missing_fields",
        true_condition_names({name: F.isnull(name) for name in REQUIRED_FIELDS}),
    )


class TripRater:
    """Prices trips using a place catalogue and a rate card."""

    def __init__(self, boroughs: DataFrame, rate_card: DataFrame):
        self._places = PlaceCatalogue(boroughs)
        self._rate_card = broadcast_if_small(rate_card)

    def rate(self, uploads: DataFrame) -> DataFrame:
        """Return ``trip_id`` and the ride fields for each complete upload, computed per row without a shuffle.

        Coordinates are rounded to six decimal places and labelled from the catalogue. Distance is measured along
        the street grid and duration in whole metered minutes, and both are at least the billable minimum.
        The fare is the rate class's price for that distance and duration, plus any tip and tax.
        """
        trips = uploads.dropna(subset=REQUIRED_FIELDS).withColumns(
            {c: round_coordinate(c) for c in COORDINATE_COLUMNS}
        )
        for endpoint in TRIP_ENDPOINTS:
            trips = self._label(trips, endpoint)
        enriched = trips.withColumns(
            {
                "_hundredths": trip_mile_hundredths(),
                "trip_duration_minutes": billable_minutes("metered_minutes"),
                "rate_type": rate_class(
                    "pickup_datetime", "pickup_zone", "dropoff_zone"
                ),
            }
        )
        metered_fare = metered_amount(
            from_hundredths("_hundredths", AMOUNT_TYPE), "trip_duration_minutes"
        )
        priced = enriched.join(self._rate_card, "rate_type", "left").withColumns(
            {
                "trip_distance": F.col("_hundredths") / 100,
                "dropoff_datetime": add_minutes(
                    "pickup_datetime", "trip_duration_minutes"
                ),
                "fare_amount": charged_fare(
                    metered_fare, F.coalesce("tip_pct", F.lit(Decimal(0)))
                ),
            }
        )
        return priced.select("trip_id", *RIDE_FIELDS.names)

    def _label(self, trips: DataFrame, endpoint: str) -> DataFrame:
        """Label an endpoint from the nearest hotspot in range, falling back to the first bounding box containing it."""
        location = endpoint_location(endpoint)
        matched = self._places.with_boxes(
            self._places.with_hotspots_in_reach(trips, location, "_spots"),
            location,
            "_boxes",
        )
        nearest_hotspot = F.get("_spots", 0)
        labels = {
            f"{endpoint}_zone": F.coalesce(
                nearest_hotspot["hotspot"], F.lit(STREET_ZONE)
            ),
            f"{endpoint}_borough": F.coalesce(
                nearest_hotspot["borough"], F.get("_boxes", 0)
            ),
        }
        return matched.withColumns(labels).drop("_spots", "_boxes")

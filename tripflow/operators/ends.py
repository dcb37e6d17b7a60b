"""Unpivot the pickup and dropoff columns of a trip into one row per endpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import TRIP_ENDPOINTS


def explode_trip_ends(
    trips: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return two rows per trip in one scan, with the ``keep`` columns, ``trip_end`` and that endpoint's ``fields``.

    A field such as ``zone`` is read from ``pickup_zone`` or ``dropoff_zone``.
    """
    endpoint_structs = [
        F.struct(
            F.lit(endpoint).alias("trip_end"),
            *(F.col(f"{endpoint}_{field}").alias(field) for field in fields),
        )
        for endpoint in TRIP_ENDPOINTS
    ]
    return trips.select(*keep, F.inline(F.array(*endpoint_structs)))

"""The delivery feed of trips: one current row per source trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.features import RAW_COLUMNS


def settle_trip_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per trip_id with its latest values, how often it came, and how many trips look alike.

    ``deliveries`` counts distinct load times, ``versions`` distinct values over all of
    them, ``look_alikes`` the other trips whose current values are all equal; NULL equals NULL
    in both.  A later NULL replaces an earlier value.  Every count is an aggregate with a
    map-side step, so neither a trip sent again and again nor a value shared by many trips
    lands whole in one task.
    """
    values = F.struct(*RAW_COLUMNS).alias("trip")
    versions = deliveries.groupBy("trip_id", values).agg(F.max("delivered_at").alias("last"))
    current = versions.groupBy("trip_id").agg(F.max_by("trip", "last").alias("trip"), F.count(F.lit(1)).alias("versions"))
    loads = (deliveries.groupBy("trip_id", "delivered_at").agg(F.lit(1).alias("one"))
             .groupBy("trip_id").agg(F.count(F.lit(1)).alias("deliveries")))
    alike = current.groupBy("trip").agg((F.count(F.lit(1)) - 1).alias("look_alikes"))
    return (current.join(loads, "trip_id").join(alike, "trip")
            .select("trip_id", *[F.col(f"trip.{c}").alias(c) for c in RAW_COLUMNS], "deliveries", "versions", "look_alikes"))

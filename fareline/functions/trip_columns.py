"""Scalar expressions that turn one raw trip into its key and calendar features.

All of them run inside the JVM as Catalyst expressions.  Pickup and dropoff are
``TIMESTAMP_NTZ`` wall-clock values, so none of the results depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_key(dropoff_zip: Column | str = "dropoff_zip", pickup_zip: Column | str = "pickup_zip",
             pickup: Column | str = PICKUP) -> Column:
    """Lower-case hex SHA-256 of ``dropoff_zip-pickup_zip-pickup``.

    The pickup is written as ``yyyy-MM-dd HH:mm:ss`` with the fraction of a second,
    trailing zeros removed, when it is not zero; that is how Spark casts a
    ``TIMESTAMP_NTZ`` to text.  ``concat`` (not ``concat_ws``) makes a NULL part give
    a NULL key.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in (dropoff_zip, pickup_zip, pickup)]
    text = F.concat(parts[0].cast("string"), F.lit("-"), parts[1].cast("string"), F.lit("-"),
                    parts[2].cast("string"))
    return F.sha2(text, 256)


def trip_month(pickup: str = PICKUP) -> Column:
    return F.month(pickup)


def trip_day(pickup: str = PICKUP) -> Column:
    return F.dayofmonth(pickup)


def trip_dow(pickup: str = PICKUP) -> Column:
    """Weekday of the pickup, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(pickup)


def trip_pickup_hour(pickup: str = PICKUP) -> Column:
    return F.hour(pickup)


def trip_duration(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """Elapsed whole minutes from pickup to dropoff, truncated toward zero.

    The wall-clock times are subtracted as they stand, so the session's time zone and its
    clock changes play no part.  80 seconds give 1 and -80 seconds give -1.  A NULL
    dropoff gives NULL.
    """
    return F.expr(f"CAST(CAST(`{dropoff}` - `{pickup}` AS INTERVAL MINUTE) AS BIGINT)")

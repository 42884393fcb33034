"""One entry per query of the fare service: ``f(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``.  Each entry runs the
library's operators over the whole tables; anything it persists goes to a fresh
database below the shared checkpoint folder, so entries never interfere.
"""

from __future__ import annotations

import datetime as dt
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.trip_columns import PICKUP
from fareline.operators import attribution as attr
from fareline.operators import deliveries, feature_history
from fareline.operators import registry_ops, sampling, scoring
from fareline.plans import jobs
from fareline.sources import registry
from fareline.sources.tables import append_by_name, overwrite_table
from fareline.sources.trips import scan_trips as read_trips

V2_MODEL = "ml_dev.fare_models.taxi_fare_regressor_v2"
MERGE_CUTOFF = "2026-03-01 00:00:00"
# Training runs on the first Monday of a month at 08:37:44 in New York.
TRAINING_TIMES = [dt.datetime(2026, 2, 2, 8, 37, 44), dt.datetime(2026, 3, 2, 8, 37, 44)]
LIFECYCLE_TIMES = [dt.datetime(2026, month, day, 8, 37, 44, tzinfo=ZoneInfo("America/New_York")) for month, day in ((3, 2), (4, 6))]


# ---- trips and features --------------------------------------------------------------------

def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, f"{folder}/trips.parquet")


# ---- split and sampling ---------------------------------------------------------------------


# ---- scoring ----------------------------------------------------------------------------------


# ---- training and evaluation -----------------------------------------------------------------


# ---- attributions and explanations -----------------------------------------------------------


# ---- jobs ---------------------------------------------------------------------------------------


# ---- registry --------------------------------------------------------------------------------


# ---- prediction log -----------------------------------------------------------------------------


# ---- streams -----------------------------------------------------------------------------------


def settle_trip_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.settle_trip_deliveries(spark.read.parquet(f"{folder}/trip_deliveries.parquet"))

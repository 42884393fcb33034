import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from fareline.session import new_database
from fareline.sources.tables import SchemaConflict, append_by_name
from fareline.sources.trips import SchemaMismatch, scan_trips

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def test_scan_rejects_mismatched_types(spark, scratch):
    path = f"{scratch}/trips.parquet"
    (spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                           F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
                           F.lit(1.0).alias("trip_distance"), F.lit(1.0).alias("fare_amount"),
                           F.lit(1).cast("bigint").alias("pickup_zip"), F.lit(1).alias("dropoff_zip"))
     .write.parquet(path))
    with pytest.raises(SchemaMismatch):
        scan_trips(spark, path)


def test_append_grows_schema_and_fills_nulls(spark):
    db = new_database(spark, "test_append")
    name = f"{db}.log_{uuid.uuid4().hex[:6]}"
    append_by_name(spark, spark.createDataFrame([(1,)], "id int"), name)
    append_by_name(spark, spark.createDataFrame([(2, 5)], "id int, n int"), name)
    append_by_name(spark, spark.createDataFrame([(3,)], "id int"), name)
    rows = sorted(spark.table(name).collect())
    assert spark.table(name).columns == ["id", "n"]
    assert [tuple(r) for r in rows] == [(1, None), (2, 5), (3, None)]
    with pytest.raises(SchemaConflict):
        append_by_name(spark, spark.createDataFrame([("x",)], "id string"), name)

"""The raw trips table, read with its declared schema."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("pickup_zip", T.IntegerType()),
    T.StructField("dropoff_zip", T.IntegerType()),
])


class SchemaMismatch(ValueError):
    """The stored column types differ from the declared schema."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless every declared column is present with exactly the declared type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def check_trip_files(spark: SparkSession, path: str) -> None:
    """Raise unless every file's columns have the declared types."""
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        raise SchemaMismatch(f"trips at {path}: files differ in their column types") from error
    check_schema(found, TRIPS_SCHEMA, f"trips at {path}")


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Every stored trip row, repeats and dirty values kept, in the declared schema.

    The stored types of all files are checked against ``TRIPS_SCHEMA`` first, from the
    Parquet footers only, so a file with, say, a ``BIGINT`` ZIP or a zoned timestamp fails
    instead of being silently widened or shifted.  Both times stay ``TIMESTAMP_NTZ``.
    """
    check_trip_files(spark, path)
    return spark.read.schema(TRIPS_SCHEMA).parquet(path)

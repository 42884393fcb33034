"""Intermediate tables in the folder that all executors share, and null-safe joins."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.session import shared_root, ship_package
from fareline.sources.tables import likely_in

__all__ = ["keep", "left_join", "likely_in", "map_arrow"]


def map_arrow(table: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """table.mapInArrow, with this package made importable on the executors first."""
    shared_root(table.sparkSession)
    ship_package(table.sparkSession)
    return table.mapInArrow(function, schema)


def keep(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back: lost executors then cost no rerun.

    The files stay until the folder is cleared, because the returned table is read lazily.
    Shuffle files are deleted once the driver's JVM has collected the plans that own them;
    asking for that here keeps the disk use of a long job at that of its largest step.
    """
    spark = table.sparkSession
    path = f"{shared_root(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(table.schema).parquet(path)


def left_join(table: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Attach the other columns of `found` (one row per key) to every row; a null key finds null."""
    other = found.withColumnRenamed(key, "_found_key")
    return table.join(other, table[key].eqNullSafe(F.col("_found_key")), "left").drop("_found_key")

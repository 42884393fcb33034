"""How the feature table changed from one training run to the next, without building any of the tables.

A key is in the feature table from the load that first brings it until the load that first
brings a different feature row under it.  Those two times per key tell in which runs' tables
it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.operators.features import FEATURES, KEY


def key_validity(features: DataFrame, delivered: str = "delivered_at") -> DataFrame:
    """Per non-NULL key: ``appeared``, and ``contradicted``, NULL while all its feature rows agree.

    Repeats fold into the first load of each different row.  Of those rows only the two earliest of a key matter;
    Spark drops the others before it shuffles them, so a key with very many rows fills no task.
    """
    different = features.where(F.col(KEY).isNotNull()).groupBy(KEY, *FEATURES).agg(F.min(delivered).alias("first"))
    order = F.row_number().over(Window.partitionBy(KEY).orderBy("first"))
    earliest = different.select(KEY, "first", order.alias("nth")).where("nth <= 2")
    return earliest.groupBy(KEY).agg(F.min("first").alias("appeared"), F.max(F.when(F.col("nth") == 2, F.col("first"))).alias("contradicted"))


def feature_table_history(features: DataFrame, versions: DataFrame, delivered: str = "delivered_at") -> DataFrame:
    """Per training run: keys its feature table gained, lost to conflicts and kept since the run before.

    ``features`` are ``trip_features`` rows with the time of their load; a run's table is built from all rows
    loaded up to its earliest ``created_at`` in ``versions``.  Runs follow each other by that time, then by run_id.
    The runs of one model are few; their times reach the Spark driver.
    """
    # Microseconds, so that no time zone of the Spark driver takes part.
    trained = versions.groupBy("run_id").agg(F.unix_micros(F.min("created_at")).alias("at"))
    runs = sorted((r["at"], r["run_id"]) for r in trained.collect())
    numbered = features.sparkSession.createDataFrame([(i, run_id, at) for i, (at, run_id) in enumerate(runs)], "run int, run_id string, at long")
    times = F.array(*[F.lit(at) for at, _ in runs]).cast("array<bigint>")

    spans = key_validity(features, delivered).groupBy("appeared", "contradicted").agg(F.count(F.lit(1)).alias("keys"))
    first = F.size(F.filter(times, lambda t: t < F.unix_micros("appeared")))
    after = F.when(F.col("contradicted").isNull(), len(runs)).otherwise(F.size(F.filter(times, lambda t: t < F.unix_micros("contradicted"))))
    held = spans.select(first.alias("first"), after.alias("after"), "keys").where("first < after")
    per_run = held.select("*", F.explode(F.sequence("first", "after")).alias("run")).groupBy("run").agg(
        F.sum(F.when(F.col("run") == F.col("first"), F.col("keys"))).alias("gained"),
        F.sum(F.when(F.col("run") == F.col("after"), F.col("keys"))).alias("lost_to_conflicts"),
        F.sum(F.when((F.col("run") > F.col("first")) & (F.col("run") < F.col("after")), F.col("keys"))).alias("kept"))
    return numbered.join(per_run, "run", "left").select(
        "run_id", F.timestamp_micros("at").alias("trained_at"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gained", "lost_to_conflicts", "kept")])

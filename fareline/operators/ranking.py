"""Global row numbers without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into one
task.  Instead the rows are range-partitioned on the sort key, sorted within each
range, and numbered by position; a per-range count (one row per partition) gives
each range its offset.  The ranged rows are written to the shared folder so
that the range bounds, which Spark samples at run time, are fixed between counting
and numbering, and so that the lineage is cut.  They are stored as compressed columns,
which take a fraction of a checkpoint's space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.session import new_run_folder

MAX_BROADCAST_GROUPS = 100_000


@dataclass
class Ranked:
    rows: DataFrame
    total: int


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def stored(df: DataFrame, label: str = "ranked") -> DataFrame:
    """The rows, written to the shared folder as compressed columns and read from there."""
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_rank(df: DataFrame, order_by: list[Column], rank_col: str = "rank",
                partitions: int | None = None, spread_ties: bool = False) -> Ranked:
    """Number rows 1..n in the order ``order_by``.

    Rows equal in every sort key get consecutive numbers in an unspecified order.
    With ``spread_ties``, a random tie-breaker is appended to the sort key so that
    a heavily repeated value is split across ranges instead of filling one task;
    use it only when tied rows are interchangeable.
    """
    n_parts = _partitions(df, partitions)
    keys = list(order_by)
    if spread_ties:
        df = df.withColumn("__tie", F.rand(17))
        keys.append(F.col("__tie").asc())
    ordered = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    tagged = stored(ordered.withColumn("__part", part)
                     .withColumn("__pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["__part"]):
        offsets.append((int(row["__part"]), running))
        running += int(row["__n"])
    spark = df.sparkSession
    offset_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField("__part", T.IntegerType()),
                               T.StructField("__offset", T.LongType())]))
    ranked = (tagged.join(F.broadcast(offset_df), "__part")
              .withColumn(rank_col, F.col("__offset") + F.col("__pos") + 1)
              .drop("__part", "__pos", "__offset", "__tie"))
    return Ranked(ranked, running)


def rank_within_groups(df: DataFrame, groups: list[str], order_by: list[Column],
                       rank_col: str = "rank", size_col: str | None = None,
                       partitions: int | None = None, spread_ties: bool = False) -> DataFrame:
    """Number rows 1..n within each group, the groups being of any size.

    The global rank over (groups, order) minus the group's first global rank.  The
    per-group first ranks (one row per group) are broadcast up to ``MAX_BROADCAST_GROUPS``
    groups, so that a few large groups are not shuffled to a few tasks; with more groups
    the join is left to Spark.  ``spread_ties`` is that of ``global_rank``.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    ranked = global_rank(df, keys, "__global", partitions, spread_ties).rows
    agg = [F.min("__global").alias("__first")]
    if size_col:
        agg.append(F.count(F.lit(1)).alias(size_col))
    starts = ranked.groupBy(*groups).agg(*agg).checkpoint()
    if starts.count() <= MAX_BROADCAST_GROUPS:
        starts = F.broadcast(starts)
    starts, rows = starts.alias("__s"), ranked.alias("__r")
    joined = rows.join(starts, [F.col(f"__r.{g}").eqNullSafe(F.col(f"__s.{g}")) for g in groups])
    out_cols = [F.col(f"__r.{c}").alias(c) for c in df.columns]
    extra = [(F.col("__r.__global") - F.col("__s.__first") + 1).alias(rank_col)]
    if size_col:
        extra.append(F.col(f"__s.{size_col}").alias(size_col))
    return joined.select(*out_cols, *extra)

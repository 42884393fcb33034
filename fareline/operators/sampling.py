"""Reproducible split, example rows and column-wise resampling."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.functions.casts import checked_int
from fareline.functions.hashing import seeded_hash
from fareline.operators.features import FEATURES, KEY, LABEL
from fareline.operators.ranking import global_rank, stored

TEST = "test"
TRAIN = "train"

# The seeded hash has 60 bits; its first 12 deal the rows into 4,096 ranges of about equal size.
HASH_BITS, RANGE_BITS = 60, 12
RANKED_TOGETHER = 200_000  # rows around the cut that one task sorts
# So many first characters of a key, hexadecimal digits, deal the keys into 65,536 ranges.
KEY_PREFIX = 4


def train_test_split(training: DataFrame, seed: str = "42", fraction: float = 0.2,
                     key: str = KEY, label: str = LABEL) -> DataFrame:
    """Label each row with a non-NULL label 'test' or 'train'.

    Rows are ordered by ``h(seed, key)`` (a NULL key hashed as ''), then by every
    column ascending with NULLs first; the first ``ceil(fraction * n)`` rows are the
    test set.  The order depends only on row values, so the split is the same for
    any partitioning, and identical rows are interchangeable.

    Nothing but the rows around the cut is sorted: counts per range of hashes tell on which side
    each other range lies.  The rows are stored once, with their hash, as compressed columns in the shared
    folder.  The result reads them from there, so later steps can use it again without storing it.
    """
    labelled = stored(training.where(F.col(label).isNotNull()).withColumn("__hash", seeded_hash(seed, F.col(key))), "split")
    hashes = F.shiftright("__hash", HASH_BITS - RANGE_BITS)
    counts = sorted(tuple(r) for r in labelled.groupBy(hashes.alias("range")).count().collect())
    missing = math.ceil(Fraction(str(fraction)) * sum(n for _, n in counts))
    cut, n = 1 << RANGE_BITS, 0
    for number, n in counts:
        if n > missing:
            cut = number
            break
        missing -= n
    sides = labelled.withColumn("split", F.when(hashes < cut, F.lit(TEST)).otherwise(F.lit(TRAIN)))
    if missing:
        order = [F.col("__hash").asc()] + [F.col(c).asc_nulls_first() for c in training.columns]
        ranked = global_rank(labelled.where(hashes == cut), order, "__rank", 1 + n // RANKED_TOGETHER, spread_ties=True).rows
        around = ranked.withColumn("split", F.when(F.col("__rank") <= missing, F.lit(TEST)).otherwise(F.lit(TRAIN)))
        sides = sides.where(hashes != cut).unionByName(around.drop("__rank"))
    return sides.select(*training.columns, "split")


def input_example(split: DataFrame, n: int = 5, key: str = KEY,
                  features: list[str] = FEATURES) -> DataFrame:
    """The first ``n`` train rows by key (NULL last), then by the other columns: a top-k."""
    train = split.where(F.col("split") == TRAIN).select(key, *features)
    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in features]
    return train.orderBy(*order).limit(n)


def resample_columns(source: DataFrame, n: int = 2, seed: str = "42", key: str = KEY,
                     features: list[str] = FEATURES) -> DataFrame:
    """``n`` synthetic rows whose cells are drawn independently from their columns.

    The N source rows are numbered 0..N-1 by key.  Cell (i, c) takes column c of row
    ``h(seed, c ':' i) mod N``.  Each column keeps its own distribution, NULLs
    included; the links between columns are lost.

    Rows are found by position without numbering the table: counts per key prefix, at most 65,536 for
    keys of hexadecimal digits, tell which prefix holds a position, and only rows under such
    prefixes are numbered.  Equal keys are numbered in no particular order.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    spark = source.sparkSession
    prefix = F.substring(key, 1, KEY_PREFIX)
    counts = source.groupBy(prefix.alias("__prefix")).count().collect()
    ranges, total = [], 0
    for r in sorted(counts, key=lambda r: (r["__prefix"] is None, r["__prefix"])):
        ranges.append((r["__prefix"], total, total + r["count"]))
        total += r["count"]
    if total == 0:
        raise ValueError("cannot resample from an empty table")
    names = F.array(*[F.lit(c) for c in features])
    cells = (spark.range(n).withColumnRenamed("id", "mock_row")
             .select("mock_row", F.posexplode(names).alias("__col", "__name"))
             .withColumn("__row", F.pmod(
                 seeded_hash(seed, F.concat(F.col("__name"), F.lit(":"), F.col("mock_row").cast("string"))),
                 F.lit(total))))
    bounds = spark.createDataFrame(ranges, "__prefix string, __from long, __to long")
    drawn = F.broadcast(bounds).join(cells.select("__row").distinct(), (F.col("__row") >= F.col("__from")) & (F.col("__row") < F.col("__to")), "left_semi")
    held = (source.select(key, *features).join(F.broadcast(drawn.checkpoint()), prefix.eqNullSafe(F.col("__prefix"))))
    place = F.row_number().over(Window.partitionBy("__prefix").orderBy(key))
    values = held.select((F.col("__from") + place - 1).alias("__row"), F.array(*[F.col(c).cast("double") for c in features]).alias("__vals"))
    picked = cells.join(values, "__row").select(
        "mock_row", "__col", F.element_at("__vals", F.col("__col") + 1).alias("__v"))
    wide = picked.groupBy("mock_row").agg(
        *[F.max(F.when(F.col("__col") == i, F.col("__v"))).alias(c) for i, c in enumerate(features)])
    types = {f.name: f.dataType for f in source.schema.fields}
    out = [checked_int(F.col("mock_row"), "mock_row").alias("mock_row")]
    for c in features:
        if types[c].typeName() in ("integer", "long", "short", "byte"):
            out.append(checked_int(F.col(c), c).alias(c))
        else:
            out.append(F.col(c).cast(types[c]).alias(c))
    return wide.select(*out)

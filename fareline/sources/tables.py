"""Catalog tables that jobs write: overwrite, append with schema growth, checked keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A column exists on both sides of an append with different types."""


_NEXT = "__next_"
ID_BITMAPS, BITMAP_BITS = 2048, 32768  # 8 MB at most; a bitmap's size is fixed by Spark


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table exists, after finishing a replacement that stopped half-way."""
    if spark.catalog.tableExists(name):
        return True
    waiting = _new_versions(spark, name)
    if waiting:
        # Only a complete new version is in the catalog, and the old one was dropped for it.
        spark.sql(f"ALTER TABLE {waiting[0]} RENAME TO {name}")
    return bool(waiting)


def _new_versions(spark: SparkSession, name: str) -> list[str]:
    """Complete new versions of a table that have not taken its name yet."""
    database, _, table = name.rpartition(".")
    if database and not spark.catalog.databaseExists(database):
        return []
    found = spark.sql(f"SHOW TABLES{f' IN {database}' if database else ''} LIKE '{table.lower()}{_NEXT}*'").collect()
    return [f"{database}.{r['tableName']}" if database else r["tableName"] for r in found]


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a table's content (and schema) with ``df``.

    The new version is written beside the old one and takes its name when complete, so
    a failed write leaves the old table as it was.  A stop between dropping the old table and
    renaming the new one is made good by the next ``table_exists``.
    """
    spark = df.sparkSession
    new = f"{name}{_NEXT}{uuid.uuid4().hex[:12]}"
    # Keys are hexadecimal text, which this codec halves and the default one does not.
    df.write.format("parquet").option("compression", "zstd").saveAsTable(new)
    for version in _new_versions(spark, name):
        if version.lower() != new.lower():
            spark.sql(f"DROP TABLE {version}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    spark.catalog.refreshTable(name)


def with_key_guard(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fail the writing job on a NULL key or on a key that occurs twice.

    The check is a ``groupBy`` on the key.  When ``df`` already comes out of an
    aggregation on the same key, Spark reuses that partitioning and adds no shuffle,
    so the check costs one hash aggregate in the writing stage.
    """
    rest = [c for c in df.columns if c not in keys]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"),
                                     *[F.first(c).alias(f"__v_{c}") for c in rest])
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    guard = (F.when(key_null, F.raise_error(F.lit(f"NULL key in ({', '.join(keys)})")))
             .when(F.col("__rows") > 1,
                   F.raise_error(F.concat(F.lit(f"repeated key in ({', '.join(keys)}): "),
                                          F.to_json(F.struct(*keys)))))
             .otherwise(F.lit(True)))
    return counted.where(guard).select(*keys, *[F.col(f"__v_{c}").alias(c) for c in rest])


def write_keyed_table(df: DataFrame, keys: list[str], name: str) -> None:
    """Overwrite ``name`` with ``df`` after checking that ``keys`` are unique and not NULL."""
    overwrite_table(with_key_guard(df, keys), name)


def append_by_name(spark: SparkSession, batch: DataFrame, name: str) -> None:
    """Append ``batch`` to table ``name``, matching columns by name.

    The table is created from the batch when it is missing.  Columns only the batch
    has are added to the table first (old rows read them as NULL); columns only the
    table has are NULL in the new rows.  A column present on both sides with
    different types raises before anything is written.  Appending the same batch
    twice adds its rows twice.  ``ALTER TABLE`` followed by the insert is not one
    transaction, so a table should have one writer at a time.
    """
    if not table_exists(spark, name):
        batch.write.format("parquet").saveAsTable(name)
        return
    current = {f.name: f.dataType for f in spark.table(name).schema.fields}
    conflicts = [f"{f.name}: table {current[f.name].simpleString()}, batch {f.dataType.simpleString()}"
                 for f in batch.schema.fields
                 if f.name in current and current[f.name] != f.dataType]
    if conflicts:
        raise SchemaConflict(f"cannot append to {name}: " + "; ".join(conflicts))
    added = [f for f in batch.schema.fields if f.name not in current]
    if added:
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
        spark.catalog.refreshTable(name)
    target = spark.table(name).schema
    present = set(batch.columns)
    aligned = batch.select([
        (F.col(quote(f.name)) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ])
    aligned.write.insertInto(name)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def likely_in(table: DataFrame, ids: DataFrame, *key: str) -> DataFrame:
    """Rows whose key is in `ids`, and a few others: keeps needless rows out of a join's shuffle.

    Each id sets one of 67 million bits, so what is broadcast has a fixed size.  With more ids than
    that most rows pass, and the join that follows drops them.
    """
    return _with_bits(table, ids, key, "inner").filter(F.expr(_BIT_IS_SET)).select(*table.columns)


def surely_not_in(table: DataFrame, ids: DataFrame, *key: str) -> DataFrame:
    """The rows that ``likely_in`` leaves out."""
    return _with_bits(table, ids, key, "left").filter(~F.coalesce(F.expr(_BIT_IS_SET), F.lit(False))).select(*table.columns)


# Bitmaps are looked up as arrays of 32-bit words, whose first byte is the highest.
_WORDS = (f"transform(sequence(0, {BITMAP_BITS // 32 - 1}), i -> CAST(shiftright(shiftleft("
          "CAST(conv(hex(substring(_bits, 4 * i + 1, 4)), 16, 10) AS BIGINT), 32), 32) AS INT))")
_BIT_IS_SET = f"getbit(_words[CAST(_place % {BITMAP_BITS} AS INT) DIV 32], CAST(_place % 8 + 24 - (_place & 24) AS INT)) = 1"


def _with_bits(table: DataFrame, ids: DataFrame, key: tuple[str, ...], how: str) -> DataFrame:
    """The table with the place of each row's bit and the bitmap of `ids` that holds it."""
    place = F.pmod(F.xxhash64(*key), F.lit(ID_BITMAPS * BITMAP_BITS))
    bitmaps = (ids.select(place.alias("_place")).groupBy(F.expr(f"_place DIV {BITMAP_BITS}").alias("_bitmap"))
               .agg(F.bitmap_construct_agg(F.col("_place") % BITMAP_BITS).alias("_bits")).select("_bitmap", F.expr(_WORDS).alias("_words")))
    return (table.withColumn("_place", place).withColumn("_bitmap", F.expr(f"_place DIV {BITMAP_BITS}"))
            .join(F.broadcast(bitmaps), "_bitmap", how))

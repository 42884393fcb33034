import os
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareline.functions.hashing import seeded_hash
from fareline.operators.ranking import global_rank, rank_within_groups
from fareline.operators.sampling import resample_columns, train_test_split


def _training(spark, n, partitions=3):
    rows = [(f"k{i % 7}" if i % 5 else None, float(i % 4), i, i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "trip_sk string, fare_amount double, dropoff_zip int, pickup_zip int") \
        .repartition(partitions)


def test_eleven_rows_give_three_test_rows(spark):
    split = train_test_split(_training(spark, 11))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 3, "train": 8}


def test_split_takes_the_first_rows_of_the_whole_order(spark):
    # One key holds most rows, and ranges differ in size, so that the cut falls inside, between and after them.
    rows = _training(spark, 400).unionByName(_training(spark, 40).withColumn("trip_sk", F.concat(F.lit("x"), "dropoff_zip")))
    order = [seeded_hash("42", F.col("trip_sk")), *[F.col(c).asc_nulls_first() for c in rows.columns]]
    ordered = [tuple(r) for r in rows.orderBy(*order).collect()]
    for fraction in (0, 0.003, 0.2, 0.5, 0.77, 1):
        split = train_test_split(rows, fraction=fraction).collect()
        n = math.ceil(Fraction(str(fraction)) * len(ordered))
        assert sorted((tuple(r)[:-1] for r in split if r.split == "test"), key=repr) == sorted(ordered[:n], key=repr)
        assert len(split) == len(ordered)


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    a = sorted((tuple(r) for r in train_test_split(_training(spark, 200, 1)).collect()), key=repr)
    b = sorted((tuple(r) for r in train_test_split(_training(spark, 200, 9)).collect()), key=repr)
    assert a == b
    assert len(a) == 200
    assert sum(1 for r in a if r[-1] == "test") == math.ceil(0.2 * 200)


def test_rows_with_null_label_are_not_split(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "trip_sk string, fare_amount double")
    assert train_test_split(df).count() == 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=6))
def test_global_rank_matches_row_number(spark, values, partitions):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    ranked = global_rank(df, [F.col("v").asc(), F.col("i").asc()], "r", partitions=partitions)
    got = sorted((r.i, r.r) for r in ranked.rows.collect())
    want = sorted((r.i, r.r) for r in df.withColumn("r", F.row_number().over(Window.orderBy("v", "i"))).collect())
    assert got == want and ranked.total == len(values)


def test_rank_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), (None, 5), (None, 4)], "g string, v int")
    got = sorted(((r.g or "", r.v, r.r, r.n) for r in rank_within_groups(df, ["g"], [F.col("v").asc()], "r", "n")
                  .collect()))
    assert got == [("", 4, 1, 2), ("", 5, 2, 2), ("a", 1, 1, 2), ("a", 3, 2, 2), ("b", 2, 1, 1)]


def test_resample_draws_each_cell_from_its_column(spark):
    src = spark.createDataFrame([(f"k{i}", i, None if i == 2 else float(i)) for i in range(5)],
                                "trip_sk string, dropoff_zip int, trip_distance double")
    rows = resample_columns(src, 20, "7", features=["dropoff_zip", "trip_distance"]).collect()
    assert len(rows) == 20 and sorted(r.mock_row for r in rows) == list(range(20))
    assert all(r.dropoff_zip in range(5) for r in rows)
    assert all(r.trip_distance is None or r.trip_distance in {0.0, 1.0, 3.0, 4.0} for r in rows)


def test_ranked_rows_take_little_space(spark, scratch, monkeypatch):
    monkeypatch.setattr("fareline.operators.ranking.new_run_folder", lambda session, label: f"{scratch}/{label}")
    rows = spark.range(20_000).select("id", F.lit("the same long text " * 20).alias("text"))
    ranked = global_rank(rows, [F.col("id").desc()]).rows
    assert ranked.where(F.col("rank") + F.col("id") != 20_000).isEmpty() and ranked.count() == 20_000
    size = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(scratch) for name in names)
    assert 0 < size < 1_000_000


def test_split_rows_are_stored_as_columns(spark):
    split = train_test_split(_training(spark, 40), fraction=0)
    assert split.inputFiles() and split.where("split = 'train'").count() == 40

"""Registry rules, saved-model checks, table replacement, schema checks and lasting databases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.functions.trip_columns import trip_duration
from fareline.operators import registry_ops
from fareline.operators.ensemble import TreeEnsemble
from fareline.operators.scoring import batch_predict
from fareline.plans import jobs
from fareline.session import new_database, new_run_folder
from fareline.sources.registry import collect_run_nodes
from fareline.sources.tables import likely_in, overwrite_table, surely_not_in, table_exists
from fareline.sources.trips import SchemaMismatch, scan_trips

VERSION = "model_name string, version string, run_id string, source string, aliases array<string>, feature_names array<string>, created_at timestamp, status string, description string"
NODE = "run_id string, tree_id int, node_id int, tree_weight double, prediction double, impurity double, raw_count bigint, left_child int, right_child int, split struct<feature_index:int,threshold:double>"


def version(name, number, aliases, run="r"):
    return (name, number, run, "", aliases, ["a"], None, "READY", None)


def test_only_decided_models_change_their_aliases(spark):
    versions = spark.createDataFrame([version("x", "1", ["champion"]), version("x", "2", ["challenger"]), version("x", "3", []),
                                      version("y", "1", ["challenger"]), version("z", "1", ["champion"]), version("z", "2", ["challenger"])], VERSION)
    decisions = registry_ops.assign_model_aliases(versions.where("model_name = 'x'"))
    found = {(r.model_name, r.version): r.aliases for r in registry_ops.apply_model_aliases(versions, decisions).collect()}
    assert found == {("x", "1"): ["champion"], ("x", "2"): [], ("x", "3"): ["challenger"], ("y", "1"): ["challenger"],
                     ("z", "1"): ["champion"], ("z", "2"): ["challenger"]}


def chain(run, depth, back_to=None):
    """A tree whose every inner node has a leaf and one more inner node; its last may point back."""
    rows = []
    for d in range(depth):
        right = 2 * d + 2 if d < depth - 1 or back_to is None else back_to
        rows += [(run, 0, 2 * d, 1.0, 0.0, 0.0, depth - d + 1, 2 * d + 1, right, (0, 1.0)), (run, 0, 2 * d + 1, 1.0, 0.0, 0.0, 1, -1, -1, None)]
    return rows + ([(run, 0, 2 * depth, 1.0, 0.0, 0.0, 1, -1, -1, None)] if back_to is None else [])


def test_saved_model_check_has_no_depth_limit_and_finds_cycles(spark):
    versions = spark.createDataFrame([version("x", str(i), [], run) for i, run in enumerate(["deep", "cyclic", "childless", "none"])], VERSION)
    broken = [("childless", 0, 0, 1.0, 0.0, 0.0, 2, 1, 2, (0, 1.0)), ("childless", 0, 1, 1.0, 0.0, 0.0, 1, -1, -1, None)]
    nodes = spark.createDataFrame(chain("deep", 9) + chain("cyclic", 3, back_to=0) + broken, NODE)
    found = {r.run_id: (r.max_depth, r.valid) for r in registry_ops.saved_model_check(versions, nodes).collect()}
    assert found["deep"] == (9, True)
    assert found["childless"] == (1, False) and found["none"] == (None, False)
    assert not found["cyclic"][1]
    with pytest.raises(ValueError):
        collect_run_nodes(nodes, "deep", max_nodes=5)


def test_failed_or_stopped_replacement_keeps_a_table(spark):
    name = f"{new_database(spark, 'test_replace')}.t"
    overwrite_table(spark.range(3), name)
    with pytest.raises(Exception, match="broken"):
        overwrite_table(spark.range(5).select(F.raise_error(F.lit("broken")).alias("id")), name)
    assert spark.table(name).count() == 3
    # As if the job had stopped between dropping the old version and renaming the new one.
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__next_0")
    assert table_exists(spark, name) and spark.table(name).count() == 3


def test_every_trips_file_is_checked(spark, data_dir):
    folder = new_run_folder(spark, "mixed")
    trips = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet").limit(5)
    trips.write.parquet(folder)
    assert scan_trips(spark, folder).count() == 5
    trips.withColumn("fare_amount", F.col("fare_amount").cast("float")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        scan_trips(spark, folder)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_duration_ignores_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    start = "timestamp_ntz'2026-03-08 01:50:00'"
    rows = spark.sql(f"SELECT {start} AS tpep_pickup_datetime, {start} + make_dt_interval(0, 0, 0, s) AS tpep_dropoff_datetime FROM VALUES (1200), (80), (-80), (NULL) AS t(s)")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in rows.select(trip_duration()).collect()] == [20, 1, -1, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bitmap_divides_a_table_without_losing_rows(spark):
    rows = spark.range(3000).withColumn("part", F.when(F.col("id") % 5 > 0, F.col("id") % 7))
    wanted = rows.where("id % 3 = 0")
    likely, surely_not = likely_in(rows, wanted, "id", "part"), surely_not_in(rows, wanted, "id", "part")
    assert sorted(r.id for r in likely.unionByName(surely_not).collect()) == list(range(3000))
    assert {r.id for r in surely_not.collect()}.isdisjoint(range(0, 3000, 3)) and surely_not.count() > 1900
    assert surely_not_in(rows, wanted.where("id < 0"), "id").count() == 3000

"""Jobs that train, promote and look back over several runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.operators import registry_ops
from fareline.sources import registry


def test_decisions(spark):
    versions = spark.createDataFrame(
        [("tie", "1", "a", ["champion"]), ("tie", "2", "b", ["challenger"]), ("better", "9", "a", ["champion"]), ("better", "10", "c", ["challenger"]),
         ("same", "1", "a", ["champion", "challenger"]), ("none", "1", "c", []), ("broken", "1", "x", ["challenger"]), ("first", "3", "c", ["challenger"])],
        "model_name string, version string, run_id string, aliases array<string>").withColumn("feature_names", F.array(F.lit("f")))
    errors = spark.createDataFrame([("a", ["f"], 2.0), ("b", ["f"], 2.0), ("c", ["f"], 1.0), ("c", ["g"], 9.0)], "run_id string, feature_names array<string>, mean_squared_error double")
    found = registry_ops.decide_promotions(registry_ops.carried_versions(versions), errors)
    assert {r.model_name: (r.promoted, r.champion_after) for r in found.collect()} == {
        "tie": (False, "1"), "better": (True, "10"), "same": (False, "1"), "none": (False, None), "broken": (False, None), "first": (True, "3")}
    after = {(r.model_name, r.version): r.aliases for r in registry_ops.apply_promotions(versions, found).collect()}
    assert after["better", "9"] == [] and after["better", "10"] == ["challenger", "champion"] and after["tie", "1"] == ["champion"]


def test_too_many_nodes(spark):
    nodes = spark.createDataFrame([("r", 0, 0, 1.0, 2.0, 0.0, 1, -1, -1, None)], registry.NODES_SCHEMA)
    assert set(registry.collect_nodes(nodes, ["r", "q"])) == {"r"}
    with pytest.raises(ValueError):
        registry.collect_nodes(nodes.union(nodes), ["r"], max_nodes=1)

import itertools
import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.operators.attribution import attributions
from fareline.operators.ensemble import TreeEnsemble
from fareline.operators.scoring import (EnsemblePredictor, batch_predict, custom_predict, narrow_integers,
                                        score_with_fallback)
from fareline.sources.registry import ModelNotFound

NODE_SCHEMA = ("run_id string, tree_id int, node_id int, tree_weight double, prediction double, "
               "impurity double, raw_count bigint, left_child int, right_child int, "
               "split struct<feature_index:int, threshold:double>")


def small_tree_rows(run="r1"):
    # x0 <= 2 ? (x1 <= 10 ? 5 : 8) : 20, covers 10 / 6 / 4 / 2 / 4
    return [
        (run, 0, 0, 1.0, 11.6, 0.0, 10, 1, 4, (0, 2.0)),
        (run, 0, 1, 1.0, 6.0, 0.0, 6, 2, 3, (1, 10.0)),
        (run, 0, 2, 1.0, 5.0, 0.0, 4, -1, -1, None),
        (run, 0, 3, 1.0, 8.0, 0.0, 2, -1, -1, None),
        (run, 0, 4, 1.0, 20.0, 0.0, 4, -1, -1, None),
    ]


def ensemble(rows, names=("x0", "x1")):
    return TreeEnsemble.from_rows(rows[0][0], names, [dict(zip(
        ["run_id", "tree_id", "node_id", "tree_weight", "prediction", "impurity", "raw_count", "left_child",
         "right_child", "split"], r), feature_index=(r[9] or (None, None))[0],
        threshold=(r[9] or (None, None))[1]) for r in rows])


def test_hand_sized_tree_attributions(spark):
    model = ensemble(small_tree_rows())
    rows = spark.createDataFrame([("a", 1.0, 15.0), ("b", 3.0, 5.0)], "trip_sk string, x0 double, x1 double")
    got = {(r.row_id, r.feature): (r.shap_value, r.base_value) for r in attributions(rows, model, "m").collect()}
    assert got[("a", "x0")][0] == pytest.approx(-5.2) and got[("a", "x1")][0] == pytest.approx(1.6)
    assert got[("b", "x0")][0] == pytest.approx(8.7) and got[("b", "x1")][0] == pytest.approx(-0.3)
    assert got[("a", "x0")][1] == pytest.approx(11.6)


def random_tree(rng, run, tree_id, weight, n_features, depth):
    rows, counter = [], [0]

    def grow(level, count):
        node = counter[0]
        counter[0] += 1
        if level == depth or count < 2 or rng.random() < 0.2:
            rows.append((run, tree_id, node, weight, float(rng.normal()), 0.0, count, -1, -1, None))
            return node
        left_count = int(rng.integers(1, count))
        slot = len(rows)
        rows.append(None)
        left = grow(level + 1, left_count)
        right = grow(level + 1, count - left_count)
        rows[slot] = (run, tree_id, node, weight, 0.0, 0.0, count, left, right,
                      (int(rng.integers(0, n_features)), float(rng.integers(-2, 3))))
        return node

    grow(0, 100)
    return rows


def brute_force(model, x):
    """Shapley values by enumerating coalitions of the cover-weighted tree game."""
    n = len(model.feature_names)

    def value(known):
        total = 0.0
        for tree in model.trees:
            def walk(nid):
                left, right, f, t, v, c = tree.nodes[nid]
                if left < 0:
                    return v
                if f in known:
                    go_left = (not math.isnan(x[f])) and x[f] <= t
                    return walk(left if go_left else right)
                cl, cr = tree.nodes[left][5], tree.nodes[right][5]
                return (cl * walk(left) + cr * walk(right)) / (cl + cr)
            total += tree.weight * walk(0)
        return total

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi, value(set())


def test_attributions_match_brute_force_and_add_up():
    rng = np.random.default_rng(3)
    rows = []
    for t in range(3):
        rows += random_tree(rng, "r", t, 1.0 if t == 0 else 0.3, 4, 4)
    model = ensemble(rows, ("a", "b", "c", "d"))
    paths = model.leaf_paths()
    xs = np.array([[0.0, 1.0, -1.0, 2.0], [np.nan, -2.0, 0.5, np.nan], [2.0, 2.0, 2.0, -2.0]])
    phi = paths.shap(xs)
    for x, p in zip(xs, phi):
        want, base = brute_force(model, x)
        assert np.allclose(p, want, atol=1e-10)
        assert paths.base_value() == pytest.approx(base)
    assert np.allclose(paths.base_value() + phi.sum(axis=1), model.predict(xs), atol=1e-10)


def test_spark_and_custom_scores_agree_and_null_goes_right(spark):
    model = ensemble(small_tree_rows())
    rows = spark.createDataFrame([("a", 1.0, 15.0), ("b", None, 5.0), ("c", 2.0, None)],
                                 "trip_sk string, x0 double, x1 double").repartition(3)
    a = {r.trip_sk: r.predicted_fare for r in batch_predict(rows, model).collect()}
    b = {r.trip_sk: r.predicted_fare for r in custom_predict(rows, EnsemblePredictor(model), ["x0", "x1"]).collect()}
    assert a == b == {"a": 8.0, "b": 20.0, "c": 8.0}


def registry_frames(spark, champion_trees=True, has_champion=True):
    versions = spark.createDataFrame([
        ("m", "1", "r1", "runs:/r1/m", ["champion"] if has_champion else [], ["x0", "x1"], None, "READY", None),
        ("m", "2", "r2", "runs:/r2/m", ["challenger"], ["x0", "x1"], None, "READY", None),
    ], "model_name string, version string, run_id string, source string, aliases array<string>, "
       "feature_names array<string>, created_at timestamp, status string, description string")
    nodes = small_tree_rows("r2") + (small_tree_rows("r1") if champion_trees else [])
    return versions, spark.createDataFrame(nodes, NODE_SCHEMA)


def test_fallback_rules(spark, caplog):
    rows = spark.createDataFrame([("a", 1.0, 15.0)], "trip_sk string, x0 double, x1 double")
    versions, nodes = registry_frames(spark)
    assert score_with_fallback(rows, versions, nodes, "m").collect()[0].model_alias == "champion"
    versions, nodes = registry_frames(spark, has_champion=False)
    with caplog.at_level(logging.WARNING):
        row = score_with_fallback(rows, versions, nodes, "m").collect()[0]
    assert row.model_uri == "models:/m@challenger" and row.model_run_id == "r2"
    assert "falling back" in caplog.text
    versions, nodes = registry_frames(spark, champion_trees=False)
    with pytest.raises(ModelNotFound):
        score_with_fallback(rows, versions, nodes, "m")
    with pytest.raises(ModelNotFound):
        score_with_fallback(rows, versions.where("false"), nodes, "m")


def test_narrowing_fails_on_overflow(spark):
    df = spark.createDataFrame([(3000000000,)], "n bigint")
    with pytest.raises(Exception, match="32 bits"):
        narrow_integers(df).collect()
    ok = narrow_integers(spark.createDataFrame([(7,), (None,)], "n bigint"))
    assert ok.schema["n"].dataType.simpleString() == "int"
    assert sorted(ok.select(F.coalesce("n", F.lit(-1))).collect()) == [(-1,), (7,)]


def test_inner_node_without_split_sends_every_row_right(spark):
    rows = small_tree_rows()
    rows[1] = rows[1][:9] + (None,)  # node 1 keeps its children but loses its split
    model = ensemble(rows)
    xs = np.array([[1.0, 5.0], [1.0, 15.0], [np.nan, np.nan], [3.0, 0.0]])
    assert list(model.predict(xs)) == [8.0, 8.0, 20.0, 20.0]
    paths = model.leaf_paths()
    assert np.allclose(paths.base_value() + paths.shap(xs).sum(axis=1), model.predict(xs))


def test_attributions_look_up_what_each_leaf_contributes(monkeypatch):
    rng = np.random.default_rng(5)
    rows = [r for t in range(6) for r in random_tree(rng, "r", t, 0.3, 5, 6)]
    paths = ensemble(rows, ("a", "b", "c", "d", "e")).leaf_paths()
    xs = rng.integers(-3, 4, (500, 5)).astype(float)
    xs[rng.random(xs.shape) < 0.1] = np.nan
    calls = []
    compute = type(paths)._contributions
    monkeypatch.setattr(type(paths), "_contributions", lambda self, o: calls.append(o.shape[0]) or compute(self, o))
    found = paths.shap(xs)
    # The integrals are taken once per leaf and set of followed features, not once per row.
    assert set(calls) == {2 ** paths.feature.shape[1]} and len(calls) == len(paths.value)
    monkeypatch.setattr("fareline.operators.ensemble.TABLE_DEPTH", 0)
    assert np.allclose(found, paths.shap(xs), atol=1e-12)

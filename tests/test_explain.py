import numpy as np
import pytest

from fareline.operators import attribution

STACK_SCHEMA = ("model string, row_id string, feature string, feature_value double, shap_value double, "
                "base_value double")


def stacked(spark):
    # The two rows of the hand-sized tree: (x0, x1) = (1, 15) and (3, 5), base 11.6.
    return spark.createDataFrame([
        ("m", "a", "x0", 1.0, -5.2, 11.6), ("m", "a", "x1", 15.0, 1.6, 11.6),
        ("m", "b", "x0", 3.0, 8.7, 11.6), ("m", "b", "x1", 5.0, -0.3, 11.6),
    ], STACK_SCHEMA)


def test_stacked_models_keep_all_rows_under_their_labels(spark):
    one = stacked(spark)
    both = attribution.stack_models({"old": one, "new": one.limit(1).select(*reversed(one.columns))})
    assert {r.model: r["count"] for r in both.groupBy("model").count().collect()} == {"old": one.count(), "new": 1}
    assert both.where("model = 'old'").drop("model").exceptAll(one.drop("model").select(*both.drop("model").columns)).isEmpty()
    with pytest.raises(ValueError):
        attribution.stack_models({})

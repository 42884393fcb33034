"""Per-row tree Shapley attributions, computed in Arrow batches on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.ensemble import TreeEnsemble
from fareline.operators.scoring import _feature_matrix
from fareline.session import ship_package

ATTRIBUTION_COLUMNS = ["model", "row_id", "feature", "feature_value", "shap_value", "base_value"]


def attributions(rows: DataFrame, ensemble: TreeEnsemble, model: str, row_id: str = "trip_sk") -> DataFrame:
    """One row per (row, feature): the feature's value and its Shapley value.

    The game of a tree is its expected output when the known features follow the
    row's branch and every other split averages its children by ``raw_count``;
    ``base_value`` is the game with no feature known, and ``base_value`` plus a row's
    Shapley values equals its score.  The leaf paths of the ensemble (small, fixed by
    the model) travel with the task; rows are processed in Arrow batches where they
    are, and the wide result is exploded to long form in the JVM.
    """
    ship_package(rows.sparkSession)
    names = list(ensemble.feature_names)
    paths = ensemble.leaf_paths()
    base = paths.base_value()
    inputs = rows.select(F.col(row_id).cast("string").alias("row_id"),
                         *[F.col(c).cast("double").alias(c) for c in names])
    schema = T.StructType(inputs.schema.fields + [
        T.StructField("__shap", T.ArrayType(T.DoubleType(), False))])

    def run(batches):
        for batch in batches:
            phi = paths.shap(_feature_matrix(batch, names))
            width = phi.shape[1]
            offsets = pa.array(np.arange(0, batch.num_rows * width + 1, max(width, 1), dtype=np.int32))
            shap = pa.ListArray.from_arrays(offsets, pa.array(phi.reshape(-1)))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [shap],
                                             names=[f.name for f in schema.fields])

    wide = inputs.mapInArrow(run, schema)
    cells = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("feature_value"),
                 F.element_at("__shap", i + 1).alias("shap_value"))
        for i, name in enumerate(names)])
    return (wide.select(F.lit(model).alias("model"), "row_id", F.explode(cells).alias("c"))
            .select("model", "row_id", "c.feature", "c.feature_value", "c.shap_value",
                    F.lit(base).alias("base_value")))


def holdout_rows(test_rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Distinct non-NULL keys of the holdout with their features.

    Rows of one key carry the same stored features (contradicted keys are never
    stored), so one row per key is kept.
    """
    return test_rows.where(F.col(key).isNotNull()).select(key, *features).dropDuplicates([key])


def stack_models(parts: dict[str, DataFrame]) -> DataFrame:
    """Attributions of several models in one table, ``model`` replaced by each label."""
    out = None
    for label, df in parts.items():
        labelled = df.withColumn("model", F.lit(label)).select(*ATTRIBUTION_COLUMNS)
        out = labelled if out is None else out.unionByName(labelled)
    if out is None:
        raise ValueError("no attribution tables to stack")
    return out

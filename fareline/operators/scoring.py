"""Batch scoring: input preparation, ensemble scores, the fallback rule and stamping."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.casts import checked_int
from fareline.operators.ensemble import TreeEnsemble, predict_compiled
from fareline.operators.features import KEY, LABEL
from fareline.session import ship_package
from fareline.sources.registry import ModelVersion, choose_scoring_version

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def narrow_integers(df: DataFrame) -> DataFrame:
    """Cast every integer column to 32 bits; a value that does not fit fails the job."""
    return df.select([
        checked_int(F.col(f.name), f.name).alias(f.name) if isinstance(f.dataType, INTEGRAL) else F.col(f.name)
        for f in df.schema.fields
    ])


def select_model_features(df: DataFrame, feature_names, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """``keep`` columns, then exactly the model's inputs in the model's order, integers as INT.

    A listed feature that the input lacks fails.
    """
    missing = [c for c in feature_names if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features {missing}")
    return narrow_integers(df.select(*[c for c in keep if c in df.columns], *feature_names))


def _feature_matrix(batch, names: list[str]) -> np.ndarray:
    """Columns of an Arrow batch as a float matrix, NULL as NaN."""
    cols = []
    for name in names:
        arr = pc.fill_null(batch.column(name).cast(pa.float64()), np.nan)
        cols.append(arr.to_numpy(zero_copy_only=False))
    return np.column_stack(cols) if cols else np.empty((batch.num_rows, 0))


def batch_predict(df: DataFrame, ensemble: TreeEnsemble, out: str = "predicted_fare",
                  staged_col: str | None = None) -> DataFrame:
    """``df`` with the ensemble's score appended.

    The compiled trees (flat arrays, a few hundred KB) travel with the task; each
    Arrow batch is scored with one vectorised step per tree level, in the same
    partition, with no shuffle.  ``staged_col`` adds the scores of the first k trees
    for every k as an array.  An ensemble of any size works: it is never turned into
    generated code.
    """
    spark = df.sparkSession
    ship_package(spark)
    names = list(ensemble.feature_names)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features {missing}")
    trees = ensemble.compiled()
    fields = list(df.schema.fields) + [T.StructField(out, T.DoubleType())]
    if staged_col:
        fields.append(T.StructField(staged_col, T.ArrayType(T.DoubleType(), False)))
    schema = T.StructType(fields)
    def run(batches):
        for batch in batches:
            x = _feature_matrix(batch, names)
            arrays = list(batch.columns)
            if staged_col:
                stages = predict_compiled(trees, x, staged=True)
                score = stages[:, -1] if stages.shape[1] else np.zeros(batch.num_rows)
                arrays.append(pa.array(score))
                offsets = pa.array(np.arange(0, stages.size + 1, max(1, stages.shape[1]), dtype=np.int32)
                                   if stages.shape[1] else np.zeros(batch.num_rows + 1, dtype=np.int32))
                arrays.append(pa.ListArray.from_arrays(offsets, pa.array(stages.reshape(-1))))
            else:
                arrays.append(pa.array(predict_compiled(trees, x)))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)


def squared_errors(rows: DataFrame, ensembles: list[TreeEnsemble], actual: str = LABEL) -> DataFrame:
    """run_id, feature_names, rows and mean_squared_error of each ensemble, from one pass over ``rows``.

    Every task adds up the errors of all ensembles over its rows, so one row per task and
    ensemble is shuffled.  Rows without an actual value are left out; without any other there is no result.
    """
    ship_package(rows.sparkSession)
    names = sorted({name for e in ensembles for name in e.feature_names})
    models = [(e.run_id, list(e.feature_names), [names.index(n) for n in e.feature_names], e.compiled()) for e in ensembles]

    def run(batches):
        count, errors = 0, np.zeros(len(models))
        for batch in batches:
            x, y = _feature_matrix(batch, names), batch.column(actual).to_numpy(zero_copy_only=False)
            count += len(y)
            errors += [np.square(y - predict_compiled(trees, x[:, own])).sum() for _, _, own, trees in models]
        yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in models], pa.string()), pa.array([m[1] for m in models], pa.list_(pa.string())),
                                          pa.array([count] * len(models), pa.int64()), pa.array(errors)],
                                         names=["run_id", "feature_names", "rows", "error"])

    parts = (rows.where(F.col(actual).isNotNull()).select(F.col(actual).cast("double").alias(actual), *names)
             .mapInArrow(run, "run_id string, feature_names array<string>, rows long, error double"))
    return (parts.groupBy("run_id", "feature_names").agg(F.sum("rows").alias("rows"), F.sum("error").alias("error")).where("rows > 0")
            .select("run_id", "feature_names", "rows", (F.col("error") / F.col("rows")).alias("mean_squared_error")))


class EnsemblePredictor:
    """A user-style predictor: ``predict`` takes feature rows in model order, returns scores."""

    def __init__(self, ensemble: TreeEnsemble):
        self.trees = ensemble.compiled()

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return predict_compiled(self.trees, rows.to_numpy(dtype=np.float64, na_value=np.nan))


def custom_predict(df: DataFrame, predictor, feature_names, key: str = KEY,
                   out: str = "predicted_fare") -> DataFrame:
    """Score through any object with ``predict(pandas rows) -> numbers``.

    The predictor is broadcast once and called on Arrow batches inside
    ``mapInPandas``; rows never leave their partition.
    """
    spark = df.sparkSession
    ship_package(spark)
    names = list(feature_names)
    shared = spark.sparkContext.broadcast(predictor)
    key_type = df.schema[key].dataType

    def run(batches):
        model = shared.value
        for pdf in batches:
            scores = np.asarray(model.predict(pdf[names]), dtype=np.float64).reshape(-1)
            if len(scores) != len(pdf):
                raise ValueError("predictor returned a different number of scores than rows")
            yield pd.DataFrame({key: pdf[key], out: scores})

    schema = T.StructType([T.StructField(key, key_type), T.StructField(out, T.DoubleType())])
    inputs = df.select(key, *[F.col(c).cast("double").alias(c) for c in names])
    return inputs.mapInPandas(run, schema)


def score_with_version(df: DataFrame, version: ModelVersion, ensemble: TreeEnsemble,
                       keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Model inputs in the version's order (INT integers), score, URI, run id and alias."""
    inputs = select_model_features(df, version.feature_names, keep)
    return (batch_predict(inputs, ensemble)
            .withColumn("model_uri", F.lit(version.uri))
            .withColumn("model_run_id", F.lit(version.run_id))
            .withColumn("model_alias", F.lit(version.alias)))


def score_with_fallback(df: DataFrame, versions: DataFrame, tree_nodes: DataFrame, model_name: str,
                        keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Score with the champion, or warn and score with the challenger when there is none."""
    version = choose_scoring_version(versions, tree_nodes, model_name)
    ensemble = TreeEnsemble.load(tree_nodes, version)
    return score_with_version(df, version, ensemble, keep)


def stamp_predictions(scored: DataFrame, at: dt.datetime) -> DataFrame:
    """Add one scoring time, fixed once per call, to every row of a scored batch."""
    if at.tzinfo is None:
        raise ValueError("the scoring time must carry a time zone")
    return scored.withColumn("prediction_timestamp", F.lit(at).cast("timestamp"))

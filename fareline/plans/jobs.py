"""The scheduled jobs of the fare service.

* training (monthly): features, feature table, training set, seeded split, fit,
  holdout metrics and diagnostics, registration and the alias rule;
* scoring (weekly): score every stored feature row with the champion, or the
  challenger with a warning, stamp the batch and append it to the prediction log;
* mock scoring: the same for a few rows resampled column by column;
* lifecycle: training and scoring by turns, each finding what the earlier runs left;
* promotion: the challenger becomes champion where it does better on the holdout;
* explanation: attributions of champion and challenger on the holdout, stacked,
  and their global importance.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import diagnostics as diag
from fareline.operators import explain, metrics, registry_ops, sampling, training
from fareline.operators.ensemble import TreeEnsemble
from fareline.operators.features import FEATURES, KEY
from fareline.operators.scoring import score_with_version, squared_errors, stamp_predictions
from fareline.plans.workflow import Workflow
from fareline.sources import registry
from fareline.sources.tables import append_by_name, overwrite_table, table_exists

log = logging.getLogger(__name__)


def registry_tables(wf: Workflow) -> tuple[str, str]:
    """Working copies of the registry and the tree store inside the workflow's database."""
    versions, trees = wf.table("model_versions"), wf.table("tree_nodes")
    if not table_exists(wf.spark, versions):
        overwrite_table(wf.versions, versions)
        overwrite_table(wf.tree_nodes, trees)
    return versions, trees


def prediction_log_table(wf: Workflow) -> str:
    """A working copy of the prediction log inside the workflow's database."""
    name = wf.table("fare_batch_predictions")
    if not table_exists(wf.spark, name):
        overwrite_table(wf.prediction_log, name)
    return name


def start_empty(wf: Workflow) -> None:
    """Give a new service's database an empty registry, tree store and prediction log."""
    for name, schema in (("model_versions", registry.VERSIONS_SCHEMA), ("tree_nodes", registry.NODES_SCHEMA),
                         ("fare_batch_predictions", f"{KEY} string")):
        overwrite_table(wf.spark.createDataFrame([], schema), wf.table(name))


def training_job(wf: Workflow, trees: int = training.TREES, artifact: str = "taxi_fare_regressor",
                 at: dt.datetime | None = None) -> DataFrame:
    """Monthly training run; returns (metric, value, n_test) of the new model on the holdout.

    The new version is registered with the time ``at``, now unless given.

    Writes: the feature table and quarantine, the persisted split, the saved model
    with its run id, feature order and five example rows, metric rows, residual
    histogram and quantile rows tagged with the run, the new registry version with the
    alias rule applied, and the run's trees in the tree store.
    """
    spark = wf.spark
    wf.feature_table
    split = wf.split
    run = training.train_regressor(split, FEATURES, models_root=f"{wf.root}/models", trees=trees)
    test = split.where(F.col("split") == sampling.TEST)
    scored = (run.predict(test.select(KEY, F.col("fare_amount").alias("actual"),
                                      *[F.col(c).cast("double").alias(c) for c in FEATURES]))
              .select(KEY, "actual", "predicted"))
    overwrite_table(scored, wf.table("holdout_predictions"))
    scored = spark.table(wf.table("holdout_predictions"))
    append_by_name(spark, metrics.evaluate_run(scored, run.run_id), wf.table("run_metrics"))
    res = diag.residuals(scored)
    append_by_name(spark, diag.residual_histogram(res).withColumn("run_id", F.lit(run.run_id)),
                   wf.table("residual_histograms"))
    append_by_name(spark, diag.residual_qq_approx(res).withColumn("run_id", F.lit(run.run_id)),
                   wf.table("residual_quantiles"))

    versions_table, trees_table = registry_tables(wf)
    append_by_name(spark, training.exported_tree_nodes(run), trees_table)
    registered = registry_ops.register_version(spark.table(versions_table), wf.model_name, run.run_id,
                                               run.feature_names, artifact, at)
    decisions = registry_ops.assign_model_aliases(registered.where(F.col("model_name") == wf.model_name))
    updated = registry_ops.apply_model_aliases(registered, decisions, at).checkpoint()
    overwrite_table(updated, versions_table)

    n_test = spark.table(wf.table("holdout_predictions")).count()
    return (spark.table(wf.table("run_metrics")).where(F.col("run_id") == run.run_id)
            .select("metric", "value", F.lit(n_test).cast("bigint").alias("n_test")))


BATCH_TAIL = ["predicted_fare", "prediction_timestamp", "model_uri", "model_run_id", "model_alias"]


def _scored_batch(wf: Workflow, rows: DataFrame, at: dt.datetime, keep: tuple[str, ...], name_version: bool = False) -> DataFrame:
    version = registry.choose_scoring_version(wf.versions, wf.tree_nodes, wf.model_name)
    ensemble = TreeEnsemble.load(wf.tree_nodes, version)
    stamped = stamp_predictions(score_with_version(rows, version, ensemble, keep), at)
    tail = [*BATCH_TAIL, *([F.lit(version.version).alias("model_version")] if name_version else [])]
    return stamped.select(*[c for c in stamped.columns if c not in BATCH_TAIL], *tail)


def scoring_job(wf: Workflow, at: dt.datetime, name_version: bool = False) -> DataFrame:
    """Weekly scoring run; returns the batch it appended to the prediction log.

    With ``name_version`` the batch has a column ``model_version``, since an alias can move.
    """
    batch = _scored_batch(wf, wf.feature_table, at, (KEY,), name_version)
    overwrite_table(batch, wf.table("scored_batch"))
    batch = wf.spark.table(wf.table("scored_batch"))
    append_by_name(wf.spark, batch, prediction_log_table(wf))
    return batch


def mock_scoring_job(wf: Workflow, at: dt.datetime, n: int = 2) -> DataFrame:
    """Weekly run as first built: score ``n`` column-wise resampled rows and log them."""
    mock = sampling.resample_columns(wf.feature_table, n, wf.seed)
    batch = _scored_batch(wf, mock, at, ("mock_row",))
    overwrite_table(batch, wf.table("mock_batch"))
    batch = wf.spark.table(wf.table("mock_batch"))
    append_by_name(wf.spark, batch.drop("mock_row"), prediction_log_table(wf))
    return batch


def model_lifecycle_job(spark: SparkSession, folder: str, database: str, run_times: list[dt.datetime],
                        model_name: str = registry.DEFAULT_MODEL, trees: int = training.TREES) -> DataFrame:
    """Train and score at each run time on one lasting database that starts empty; returns its prediction log.

    Each run sees the trips picked up before its wall-clock time, the last one all trips.  The first model is
    the only champion, so it scores every time, while each later one is registered as the challenger.
    ``run_times`` carry the time zone of the service.
    """
    for at in run_times:
        until = None if at == run_times[-1] else at.replace(tzinfo=None)
        wf = Workflow(spark, folder, model_name=model_name, database=database, until=until)
        if at == run_times[0]:
            start_empty(wf)
        training_job(wf, trees, at=at)
        scoring_job(wf.following(), at, name_version=True)
    return spark.table(wf.table("fare_batch_predictions"))


def promote_challenger_job(wf: Workflow) -> DataFrame:
    """Make each model's challenger its champion where it does better on the holdout; returns the decisions.

    The decisions are stored as ``promotions`` and the aliases moved in the registry.  A version whose
    run has no usable saved trees has no error; it never stops the other models.
    """
    versions_table, trees_table = registry_tables(wf)
    versions = wf.spark.table(versions_table)
    carried = registry_ops.carried_versions(versions).checkpoint()
    aliased = {(v["run_id"], tuple(v["feature_names"])) for r in carried.collect() for v in (r["champion"], r["challenger"]) if v is not None}
    nodes = registry.collect_nodes(wf.spark.table(trees_table), sorted({run_id for run_id, _ in aliased}))
    ensembles = []
    for run_id, names in sorted(aliased):
        try:
            if run_id in nodes and set(names) <= set(wf.test_rows.columns):
                ensembles.append(TreeEnsemble.from_rows(run_id, names, nodes[run_id]))
                continue
        except ValueError as damage:
            log.warning("%s", damage)
        log.warning("run %s cannot be scored", run_id)
    errors = squared_errors(wf.test_rows, ensembles)
    overwrite_table(registry_ops.decide_promotions(carried, errors), wf.table("promotions"))
    decisions = wf.spark.table(wf.table("promotions"))
    overwrite_table(registry_ops.apply_promotions(versions, decisions).checkpoint(), versions_table)
    return decisions


def explanation_job(wf: Workflow) -> DataFrame:
    """Champion and challenger attributions on the holdout (persisted), then global importance."""
    return explain.global_importance(wf.stacked)

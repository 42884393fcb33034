"""The model registry (``model_versions``) and the saved tree ensembles (``tree_nodes``).

Only metadata of one model ever reaches the Spark driver: the version row chosen by an
alias, and the nodes of one run's ensemble, whose size is checked before it is
collected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CHAMPION = "champion"
CHALLENGER = "challenger"
DEFAULT_MODEL = "ml_dev.fare_models.taxi_fare_regressor"

# Largest ensemble collected by default to compile its trees: 2,000 trees of depth 9.
MAX_ENSEMBLE_NODES = 2_000_000


VERSIONS_SCHEMA = ("model_name string, version string, run_id string, source string, aliases array<string>, "
                   "feature_names array<string>, created_at timestamp, status string, description string")
NODES_SCHEMA = ("run_id string, tree_id int, node_id int, tree_weight double, prediction double, impurity double, "
                "raw_count bigint, left_child int, right_child int, split struct<feature_index: int, threshold: double>")


class ModelNotFound(LookupError):
    """No registered version carries the requested alias, or the run has no saved trees."""


@dataclass(frozen=True)
class ModelVersion:
    model_name: str
    version: str
    run_id: str
    feature_names: tuple[str, ...]
    alias: str | None = None

    @property
    def uri(self) -> str:
        return f"models:/{self.model_name}@{self.alias}"


def read_model_versions(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows; rows repeated for one (model_name, version) are copies and fold into one."""
    return spark.read.parquet(path).dropDuplicates(["model_name", "version"])


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Saved ensemble nodes; rows repeated for one (run_id, tree_id, node_id) fold into one."""
    return spark.read.parquet(path).dropDuplicates(["run_id", "tree_id", "node_id"])


def version_with_alias(versions: DataFrame, model_name: str, alias: str) -> ModelVersion | None:
    """The version of ``model_name`` that carries ``alias``, or None."""
    rows = (versions.where((F.col("model_name") == model_name) & F.array_contains("aliases", alias))
            .select("model_name", "version", "run_id", "feature_names").limit(2).collect())
    if len(rows) > 1:
        raise ValueError(f"alias {alias!r} is on more than one version of {model_name}")
    if not rows:
        return None
    r = rows[0]
    return ModelVersion(r["model_name"], r["version"], r["run_id"], tuple(r["feature_names"]), alias)


def version_of_run(versions: DataFrame, run_id: str, model_name: str | None = None) -> ModelVersion:
    """A registered version of ``run_id`` (its feature order), preferring ``model_name``."""
    cond = F.col("run_id") == run_id
    if model_name:
        cond = cond & (F.col("model_name") == model_name)
    rows = (versions.where(cond).orderBy(F.col("version").cast("int").desc())
            .select("model_name", "version", "run_id", "feature_names").limit(1).collect())
    if not rows:
        raise ModelNotFound(f"run {run_id} is not registered")
    r = rows[0]
    return ModelVersion(r["model_name"], r["version"], r["run_id"], tuple(r["feature_names"]))


def run_has_trees(tree_nodes: DataFrame, run_id: str) -> bool:
    return not tree_nodes.where(F.col("run_id") == run_id).limit(1).isEmpty()


def choose_scoring_version(versions: DataFrame, tree_nodes: DataFrame, model_name: str = DEFAULT_MODEL,
                           order: tuple[str, ...] = (CHAMPION, CHALLENGER)) -> ModelVersion:
    """The champion, or with a warning the challenger when no version is champion.

    Only a missing alias falls back.  A chosen version whose run has no saved trees
    fails, as does a model with neither alias.
    """
    for i, alias in enumerate(order):
        version = version_with_alias(versions, model_name, alias)
        if version is None:
            if i + 1 < len(order):
                log.warning("%s has no %s version; falling back to %s", model_name, alias, order[i + 1])
            continue
        if not run_has_trees(tree_nodes, version.run_id):
            raise ModelNotFound(f"{version.uri} (run {version.run_id}) has no saved trees")
        return version
    raise ModelNotFound(f"{model_name} has none of the aliases {', '.join(order)}")


def collect_run_nodes(tree_nodes: DataFrame, run_id: str, max_nodes: int = MAX_ENSEMBLE_NODES) -> list:
    """The nodes of one run; more than ``max_nodes`` raise before they reach the Spark driver."""
    rows = collect_nodes(tree_nodes, [run_id], max_nodes).get(run_id)
    if not rows:
        raise ModelNotFound(f"run {run_id} has no saved trees")
    return rows


def collect_nodes(tree_nodes: DataFrame, run_ids: list[str], max_nodes: int = MAX_ENSEMBLE_NODES) -> dict[str, list]:
    """The nodes of each of several runs that has any; more than ``max_nodes`` in all raise."""
    imputed = [c for c in tree_nodes.columns if c == "missing_value"]
    rows = (tree_nodes.where(F.col("run_id").isin(run_ids))
            .select("run_id", "tree_id", "node_id", "tree_weight", "prediction", "raw_count",
                    "left_child", "right_child",
                    F.col("split.feature_index").alias("feature_index"),
                    F.col("split.threshold").alias("threshold"), *imputed)
            .limit(max_nodes + 1).collect())
    if len(rows) > max_nodes:
        raise ValueError(f"runs {', '.join(run_ids)} have more than {max_nodes} nodes")
    found: dict[str, list] = {}
    for row in rows:
        found.setdefault(row["run_id"], []).append(row)
    return found

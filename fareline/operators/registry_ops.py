"""Registry views: newest versions, alias resolution, saved-ensemble checks, alias moves."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.registry import CHALLENGER, CHAMPION


def _version_number():
    return F.col("version").cast("bigint")


def latest_model_version(versions: DataFrame) -> DataFrame:
    """Per model: the version with the largest number (not text), its run and status,
    and the largest version as text, which differs once versions reach two digits."""
    return versions.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id", "status"), _version_number()).alias("v"),
        F.max("version").alias("text_max_version"),
    ).select("model_name", F.col("v.version").alias("latest_version"), F.col("v.run_id").alias("run_id"),
             F.col("v.status").alias("status"), "text_max_version")


def resolve_model_alias(versions: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Each (model, alias) carried by a version: version, run, feature order, loadability."""
    saved_runs = tree_nodes.select("run_id").distinct().withColumn("__saved", F.lit(True))
    aliased = versions.select("model_name", F.explode("aliases").alias("alias"), "version", "run_id",
                              "feature_names")
    return (aliased.join(saved_runs, "run_id", "left")
            .select("model_name", "alias", "version", "run_id", "feature_names",
                    F.coalesce("__saved", F.lit(False)).alias("loadable")))


def saved_model_check(versions: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Per registered run: trees, nodes, depth and whether the saved ensemble is well formed.

    Valid means: the run has trees; each tree has node 0; every child id exists in
    its tree; leaves have both children -1 and no split; inner nodes have a split
    whose feature index is inside the run's feature list; children's ``raw_count``
    sums to the parent's; no path returns to a node.  Depth, the most edges from a root to a
    leaf, is found level by level from the roots; each level is a join over the node table.
    """
    runs = versions.groupBy("run_id").agg(F.max(F.size("feature_names")).alias("__n_features"))
    nodes = tree_nodes.join(runs.select("run_id"), "run_id", "left_semi")
    ids = nodes.select("run_id", "tree_id", "node_id", "raw_count")
    left = ids.select("run_id", "tree_id", F.col("node_id").alias("left_child"),
                      F.col("raw_count").alias("__left_count"))
    right = ids.select("run_id", "tree_id", F.col("node_id").alias("right_child"),
                       F.col("raw_count").alias("__right_count"))
    with_kids = (nodes.join(runs, "run_id")
                 .join(left, ["run_id", "tree_id", "left_child"], "left")
                 .join(right, ["run_id", "tree_id", "right_child"], "left"))
    leaf = (F.col("left_child") == -1) & (F.col("right_child") == -1)
    feature_ok = F.col("split.feature_index").between(F.lit(0), F.col("__n_features") - 1)
    inner_ok = ((F.col("left_child") >= 0) & (F.col("right_child") >= 0) & F.col("split").isNotNull()
                & F.coalesce(feature_ok, F.lit(False))
                & F.col("__left_count").isNotNull() & F.col("__right_count").isNotNull()
                & (F.col("__left_count") + F.col("__right_count") == F.col("raw_count")))
    node_ok = F.when(leaf, F.col("split").isNull()).otherwise(F.coalesce(inner_ok, F.lit(False)))
    per_tree = with_kids.groupBy("run_id", "tree_id").agg(
        F.count(F.lit(1)).alias("__nodes"),
        F.bool_and(node_ok).alias("__nodes_ok"),
        F.max((F.col("node_id") == 0).cast("int")).alias("__has_root"))
    per_run = per_tree.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("trees"), F.sum("__nodes").alias("nodes"),
        F.bool_and(F.col("__nodes_ok") & (F.col("__has_root") == 1)).alias("__ok"))
    depth = _max_depth(nodes)
    return (runs.select("run_id").join(per_run, "run_id", "left").join(depth, "run_id", "left")
            .select("run_id", F.coalesce("trees", F.lit(0)).cast("bigint").alias("trees"),
                    F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
                    F.col("max_depth").cast("int").alias("max_depth"),
                    F.coalesce(F.col("__ok") & ~F.coalesce("__cyclic", F.lit(False)), F.lit(False)).alias("valid")))


def _max_depth(nodes: DataFrame) -> DataFrame:
    """Per run: edges from a root to its farthest leaf, and whether some path never ends.

    Trees are expanded level by level until no node is left.  A path with more nodes than
    its tree has been to one of them twice; such a tree is marked and not followed further.
    """
    tree = ["run_id", "tree_id"]
    known = nodes.select(*tree, "node_id", ((F.col("left_child") < 0) & (F.col("right_child") < 0)).alias("leaf"))
    edges = nodes.select(*tree, "node_id", F.explode(F.array("left_child", "right_child")).alias("child")).where("child >= 0")
    sizes = nodes.groupBy(*tree).agg(F.count(F.lit(1)).alias("size"))
    level = known.where("node_id = 0").join(sizes, tree).checkpoint()
    depth, found = 0, []
    while not level.isEmpty():
        over = F.col("size") <= depth
        found.append(level.groupBy("run_id").agg(F.max(F.when(F.col("leaf") & ~over, depth)).alias("depth"), F.bool_or(over).alias("cyclic")))
        level = (level.where(~over).drop("leaf").join(edges, [*tree, "node_id"])
                 .select(*tree, F.col("child").alias("node_id"), "size").distinct()
                 .join(known, [*tree, "node_id"]).checkpoint())
        depth += 1
    if not found:
        return nodes.select("run_id", F.lit(None).cast("int").alias("max_depth"), F.lit(False).alias("__cyclic")).limit(0)
    return (functools.reduce(DataFrame.unionByName, found).groupBy("run_id")
            .agg(F.max("depth").alias("max_depth"), F.bool_or("cyclic").alias("__cyclic")))


def assign_model_aliases(versions: DataFrame) -> DataFrame:
    """The alias rule of a training run, per model.

    The newest version (largest number, any status) becomes challenger.  If it is
    version '1', a copy registered as ``max + 1`` becomes champion; otherwise the
    champion stays where it is (NULL when there is none).
    """
    newest = versions.groupBy("model_name").agg(
        F.max_by("version", _version_number()).alias("challenger_version"),
        F.max(_version_number()).alias("__max"))
    champion = (versions.where(F.array_contains("aliases", CHAMPION))
                .groupBy("model_name").agg(F.max("version").alias("__champion")))
    copy = F.col("challenger_version") == "1"
    return (newest.join(champion, "model_name", "left")
            .select("model_name", "challenger_version",
                    F.when(copy, (F.col("__max") + 1).cast("string")).otherwise(F.col("__champion"))
                    .alias("champion_version"),
                    copy.alias("copy_created")))


def apply_model_aliases(versions: DataFrame, decisions: DataFrame,
                        now: dt.datetime | None = None) -> DataFrame:
    """The registry after the alias rule: the challenger alias moved to the newest
    version, and for a first version a registered copy that carries champion.
    Models without a decision keep their aliases.

    The copy is a new row (source ``models:/<name>/<version>``) added before the
    champion alias is placed on it.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    d = decisions.select("model_name", "challenger_version", "champion_version", "copy_created")
    base = versions.join(d.withColumn("decided", F.lit(True)), "model_name", "left")
    drop_challenger = F.array_remove("aliases", CHALLENGER)
    aliases = F.when(F.col("version") == F.col("challenger_version"),
                     F.array_union(drop_challenger, F.array(F.lit(CHALLENGER)))).otherwise(drop_challenger)
    aliases = F.when(F.col("decided"), aliases).otherwise(F.col("aliases"))
    aliases = F.when(F.col("copy_created"), F.array_remove(aliases, CHAMPION)).otherwise(aliases)
    moved = base.withColumn("aliases", aliases).select(*versions.columns)
    copies = (base.where(F.col("copy_created") & (F.col("version") == F.col("challenger_version")))
              .select("model_name", F.col("champion_version").alias("version"), "run_id",
                      F.concat(F.lit("models:/"), F.col("model_name"), F.lit("/"), F.col("version")).alias("source"),
                      F.array(F.lit(CHAMPION)).alias("aliases"), "feature_names",
                      F.lit(now).cast("timestamp").alias("created_at"), F.lit("READY").alias("status"),
                      F.lit(None).cast("string").alias("description")))
    return moved.unionByName(copies.select(*versions.columns))


def register_version(versions: DataFrame, model_name: str, run_id: str, feature_names, artifact: str,
                     now: dt.datetime | None = None) -> DataFrame:
    """The registry with a new version of ``model_name`` (one more than its newest)."""
    spark = versions.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc)
    top = (versions.where(F.col("model_name") == model_name).agg(F.max(_version_number()).alias("m"))
           .collect()[0]["m"])
    version = str((top or 0) + 1)
    row = spark.createDataFrame(
        [(model_name, version, run_id, f"runs:/{run_id}/{artifact}", [], list(feature_names), now,
          "READY", None)], versions.schema)
    return versions.unionByName(row)


def carried_versions(versions: DataFrame) -> DataFrame:
    """Per model: the versions (version, run_id, feature_names) that carry champion and challenger, NULL if none."""
    carried = F.struct("version", "run_id", "feature_names")
    return versions.groupBy("model_name").agg(*[F.max(F.when(F.array_contains("aliases", alias), carried)).alias(alias)
                                                for alias in (CHAMPION, CHALLENGER)])


def decide_promotions(carried: DataFrame, errors: DataFrame) -> DataFrame:
    """Per model: both versions, their errors, and whether the challenger takes over.

    ``errors`` has run_id, feature_names and mean_squared_error of every version that could be
    scored.  A challenger is promoted if it has an error and the champion has none or a greater
    one; a tie keeps the champion, and so does one run behind both aliases.
    """
    out = carried
    for alias in (CHAMPION, CHALLENGER):
        own = errors.select(F.struct("run_id", "feature_names").alias("_scored"), F.col("mean_squared_error").alias(f"{alias}_mse"))
        out = out.join(own, F.struct(f"{alias}.run_id", f"{alias}.feature_names") == F.col("_scored"), "left").drop("_scored")
    better = F.col("challenger_mse").isNotNull() & (F.col("champion_mse").isNull() | (F.col("champion_mse") > F.col("challenger_mse")))
    return out.select("model_name", F.col("champion.version").alias("champion_version"), F.col("challenger.version").alias("challenger_version"),
                      "champion_mse", "challenger_mse", better.alias("promoted"),
                      F.when(better, F.col("challenger.version")).otherwise(F.col("champion.version")).alias("champion_after"))


def apply_promotions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """The registry with the champion alias of promoted models moved; every other alias stays."""
    moved = decisions.where("promoted").select("model_name", F.col("champion_after").alias("_after"))
    rest = F.array_remove("aliases", CHAMPION)
    aliases = (F.when(F.col("_after").isNull(), F.col("aliases"))
               .when(F.col("version") == F.col("_after"), F.array_append(rest, F.lit(CHAMPION))).otherwise(rest))
    return versions.join(moved, "model_name", "left").withColumn("aliases", aliases).select(*versions.columns)

"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL states exactly.

Each statement reads the input tables as views named after them (``trips``,
``model_versions``, ``tree_nodes``, ``fare_batch_predictions``) and returns the
same columns as the Spark query of the same name.  The tests run both and compare.
Ensemble scores are computed by walking every tree with a recursive CTE.
"""

from __future__ import annotations

DEFAULT_MODEL = "ml_dev.fare_models.taxi_fare_regressor"
V2_MODEL = "ml_dev.fare_models.taxi_fare_regressor_v2"
SCORING_TIME = "TIMESTAMPTZ '2026-04-06 12:37:44+00'"

FEATURES = ["dropoff_zip", "pickup_zip", "trip_month", "trip_day", "trip_dow", "trip_pickup_hour",
            "trip_duration", "trip_distance"]
_F = ", ".join(FEATURES)

TRIP_KEY_SQL = ("sha256(CAST(dropoff_zip AS VARCHAR) || '-' || CAST(pickup_zip AS VARCHAR) || '-' "
                "|| CAST(tpep_pickup_datetime AS VARCHAR))")

TRIP_FEATURES_SQL = f"""
SELECT {TRIP_KEY_SQL} AS trip_sk, dropoff_zip, pickup_zip,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS trip_day,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS trip_dow,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_pickup_hour,
       date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration,
       trip_distance, fare_amount
FROM trips"""

# Feature table: keys whose rows agree on all eight features, NULL keys left out.
_FEATURE_CTES = f"""
f AS ({TRIP_FEATURES_SQL}),
agreeing AS (
  SELECT DISTINCT trip_sk, {_F} FROM f WHERE trip_sk IS NOT NULL),
ft AS (
  SELECT trip_sk, {", ".join(f"first({c}) AS {c}" for c in FEATURES)}
  FROM agreeing GROUP BY trip_sk HAVING count(*) = 1)"""

FEATURE_TABLE_SQL = f"WITH {_FEATURE_CTES}\nSELECT trip_sk, {_F} FROM ft"

_TRAINING_CTES = f"""{_FEATURE_CTES},
ts AS (
  SELECT s.trip_sk, s.fare_amount, {", ".join(f"ft.{c}" for c in FEATURES)}
  FROM f s LEFT JOIN ft ON s.trip_sk = ft.trip_sk)"""

TRAINING_SET_SQL = f"WITH {_TRAINING_CTES}\nSELECT * FROM ts"

_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["trip_sk", "fare_amount", *FEATURES])
_SPLIT_CTES = f"""{_TRAINING_CTES},
ranked AS (
  SELECT *, row_number() OVER (
           ORDER BY ('0x' || substr(sha256('42:' || coalesce(trip_sk, '')), 1, 15))::BIGINT, {_ORDER}) AS rn,
         count(*) OVER () AS n
  FROM ts WHERE fare_amount IS NOT NULL),
split AS (
  SELECT trip_sk, fare_amount, {_F},
         CASE WHEN rn <= (n * 2 + 9) // 10 THEN 'test' ELSE 'train' END AS split
  FROM ranked)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_SPLIT_CTES}\nSELECT * FROM split"


def _feature_list(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    cases = " ".join(f"WHEN '{c}' THEN CAST({p}{c} AS DOUBLE)" for c in FEATURES)
    return f"list_transform(r.feature_names, lambda n: CASE n {cases} END)"


def _scored(rows_cte: str, run_cte: str) -> str:
    """CTEs ending in ``scored(rid, score)`` for rows ``rows_cte`` (with ``rid``) and model ``run_cte``."""
    return f"""
nodes AS (
  SELECT tree_id, node_id, tree_weight, prediction, left_child, right_child,
         split.feature_index AS fi, split.threshold AS thr
  FROM (SELECT DISTINCT * FROM tree_nodes) WHERE run_id = (SELECT run_id FROM {run_cte})),
xs AS (
  SELECT x.rid, {_feature_list("x")} AS v FROM {rows_cte} x, {run_cte} r),
walk AS (
  SELECT x.rid, t.tree_id, 0 AS node_id FROM xs x, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN x.v[n.fi + 1] <= n.thr THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
       JOIN xs x ON x.rid = w.rid
  WHERE n.left_child >= 0),
scored AS (
  SELECT w.rid, sum(n.tree_weight * n.prediction) AS score
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child < 0 GROUP BY w.rid)"""


def _alias_run(model: str, alias: str) -> str:
    return f"""(SELECT DISTINCT run_id, feature_names, version FROM model_versions
   WHERE model_name = '{model}' AND list_contains(aliases, '{alias}'))"""


_CHOSEN = f"""chosen AS (
  SELECT * FROM (
    SELECT DISTINCT model_name, version, run_id, feature_names,
           CASE WHEN list_contains(aliases, 'champion') THEN 'champion' ELSE 'challenger' END AS alias
    FROM model_versions
    WHERE model_name = '{DEFAULT_MODEL}'
      AND (list_contains(aliases, 'champion') OR list_contains(aliases, 'challenger')))
  ORDER BY CASE alias WHEN 'champion' THEN 0 ELSE 1 END LIMIT 1)"""

BATCH_PREDICT_SQL = f"""
WITH RECURSIVE {_FEATURE_CTES},
run AS {_alias_run(DEFAULT_MODEL, 'champion')},
rowsx AS (SELECT row_number() OVER () AS rid, * FROM ft),{_scored("rowsx", "run")}
SELECT x.trip_sk, s.score AS predicted_fare FROM rowsx x JOIN scored s ON s.rid = x.rid"""

_WITH_FALLBACK = f"""
WITH RECURSIVE {_FEATURE_CTES},
{_CHOSEN},
rowsx AS (SELECT row_number() OVER () AS rid, * FROM ft),{_scored("rowsx", "chosen")}"""

SCORE_WITH_FALLBACK_SQL = _WITH_FALLBACK + f"""
SELECT x.trip_sk, {", ".join(f"CAST(x.{c} AS INTEGER) AS {c}" if c != "trip_distance" else "x.trip_distance"
                             for c in FEATURES)},
       s.score AS predicted_fare,
       'models:/' || c.model_name || '@' || c.alias AS model_uri, c.run_id AS model_run_id, c.alias AS model_alias
FROM rowsx x JOIN scored s ON s.rid = x.rid, chosen c"""

STAMP_PREDICTIONS_SQL = _WITH_FALLBACK + f"""
SELECT x.trip_sk, s.score AS predicted_fare, {SCORING_TIME} AS prediction_timestamp,
       'models:/' || c.model_name || '@' || c.alias AS model_uri, c.run_id AS model_run_id
FROM rowsx x JOIN scored s ON s.rid = x.rid, chosen c"""

SCORING_BATCH_SQL = _WITH_FALLBACK + f"""
SELECT x.trip_sk, {", ".join(f"CAST(x.{c} AS INTEGER) AS {c}" if c != "trip_distance" else "x.trip_distance"
                             for c in FEATURES)},
       s.score AS predicted_fare, {SCORING_TIME} AS prediction_timestamp,
       'models:/' || c.model_name || '@' || c.alias AS model_uri, c.run_id AS model_run_id,
       c.alias AS model_alias
FROM rowsx x JOIN scored s ON s.rid = x.rid, chosen c"""

APPENDED_LOG_SQL = f"""
SELECT * FROM fare_batch_predictions
UNION ALL BY NAME
SELECT * FROM ({SCORING_BATCH_SQL})"""

_HOLDOUT = f"""
WITH RECURSIVE {_SPLIT_CTES},
run AS {_alias_run(DEFAULT_MODEL, 'champion')},
rowsx AS (SELECT row_number() OVER () AS rid, * FROM split WHERE split = 'test'),{_scored("rowsx", "run")},
holdout AS (SELECT x.trip_sk, x.fare_amount AS actual, s.score AS predicted
            FROM rowsx x JOIN scored s ON s.rid = x.rid)"""

SCORE_HOLDOUT_SQL = _HOLDOUT + "\nSELECT trip_sk, actual, predicted FROM holdout"

RESIDUALS_SQL = _HOLDOUT + "\nSELECT trip_sk, predicted, actual - predicted AS residual FROM holdout"

_METRICS = """
m AS (
  SELECT count(*) AS n, sum((actual - predicted) ^ 2) AS sse, sum(abs(actual - predicted)) AS sae,
         var_pop(actual) AS va
  FROM holdout WHERE actual IS NOT NULL AND predicted IS NOT NULL),
wide AS (
  SELECT CASE WHEN n < 2 THEN NULL WHEN va * n > 0 THEN 1 - sse / (va * n) WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2,
         CASE WHEN n < 2 THEN NULL ELSE sae / n END AS mae,
         CASE WHEN n < 2 THEN NULL ELSE sse / n END AS mse,
         CASE WHEN n < 2 THEN NULL ELSE sqrt(sse / n) END AS rmse
  FROM m)"""

MAE_SQL = _HOLDOUT + "," + _METRICS + "\nSELECT mae FROM wide"
MSE_RMSE_SQL = (_HOLDOUT + "," + _METRICS +
                "\nSELECT mse AS mean_squared_error, rmse AS root_mean_squared_error FROM wide")
EVALUATE_RUN_SQL = _HOLDOUT + "," + _METRICS + """
SELECT (SELECT run_id FROM run) AS run_id, metric, value FROM (
  SELECT 'r2' AS metric, r2 AS value FROM wide UNION ALL
  SELECT 'mean_absolute_error', mae FROM wide UNION ALL
  SELECT 'mean_squared_error', mse FROM wide UNION ALL
  SELECT 'root_mean_squared_error', rmse FROM wide)"""

RESIDUAL_HISTOGRAM_SQL = _HOLDOUT + """,
r AS (SELECT actual - predicted AS residual FROM holdout WHERE actual - predicted IS NOT NULL),
b AS (SELECT CASE WHEN min(residual) = max(residual) THEN min(residual) - 0.5 ELSE min(residual) END AS lo,
             CASE WHEN min(residual) = max(residual) THEN max(residual) + 0.5 ELSE max(residual) END AS hi
      FROM r),
c AS (SELECT least(CAST(floor(50 * (residual - lo) / (hi - lo)) AS INTEGER), 49) AS bin, count(*) AS rows
      FROM r, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 50 AS bin_lo, lo + (g.bin + 1) * (hi - lo) / 50 AS bin_hi,
       coalesce(c.rows, 0) AS rows
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""

FEATURE_RANGES_SQL = f"""
WITH {_SPLIT_CTES}, t AS (SELECT * FROM split WHERE split = 'test')
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, min(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS min_value, "
    f"max(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS max_value FROM t"
    for c in FEATURES)

STAGED_HOLDOUT_ERROR_SQL = f"""
WITH RECURSIVE {_SPLIT_CTES},
run AS {_alias_run(DEFAULT_MODEL, 'champion')},
rowsx AS (SELECT row_number() OVER () AS rid, * FROM split WHERE split = 'test'),{_scored("rowsx", "run")},
per_tree AS (
  SELECT w.rid, w.tree_id, n.tree_weight * n.prediction AS v
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.left_child < 0),
staged AS (
  SELECT rid, tree_id, sum(v) OVER (PARTITION BY rid ORDER BY tree_id) AS pred FROM per_tree)
SELECT CAST(s.tree_id + 1 AS INTEGER) AS trees, avg((x.fare_amount - s.pred) ^ 2) AS mean_squared_error,
       avg(abs(x.fare_amount - s.pred)) AS mean_absolute_error
FROM staged s JOIN rowsx x ON x.rid = s.rid WHERE x.fare_amount IS NOT NULL GROUP BY s.tree_id"""

INPUT_EXAMPLE_SQL = f"""
WITH {_SPLIT_CTES}
SELECT trip_sk, {_F} FROM split WHERE split = 'train'
ORDER BY trip_sk NULLS LAST, {", ".join(f"{c} NULLS FIRST" for c in FEATURES)} LIMIT 5"""

RESAMPLE_COLUMNS_SQL = f"""
WITH {_FEATURE_CTES},
numbered AS (SELECT row_number() OVER (ORDER BY trip_sk) - 1 AS rn, * FROM ft),
total AS (SELECT count(*) AS n FROM ft),
cells AS (
  SELECT i, c, ('0x' || substr(sha256('42:' || c || ':' || CAST(i AS VARCHAR)), 1, 15))::BIGINT % n AS rn
  FROM range(2) r(i), (SELECT unnest({FEATURES!r}) AS c), total)
SELECT CAST(i AS INTEGER) AS mock_row,
       {", ".join(f"max(CASE WHEN c = '{c}' THEN CAST(x.{c} AS {'DOUBLE' if c == 'trip_distance' else 'INTEGER'}) END) AS {c}" for c in FEATURES)}
FROM cells JOIN numbered x ON x.rn = cells.rn GROUP BY i"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {_TRAINING_CTES}
SELECT trip_sk, [{", ".join(f"coalesce(CAST({c} AS DOUBLE), 'NaN'::DOUBLE)" for c in FEATURES)}] AS features,
       fare_amount AS label
FROM ts WHERE fare_amount IS NOT NULL"""

NARROW_INTEGERS_SQL = f"""
WITH {_FEATURE_CTES}
SELECT trip_sk, {", ".join(f"CAST({c} AS INTEGER) AS {c}" if c != "trip_distance" else c for c in FEATURES)}
FROM ft"""

SELECT_MODEL_FEATURES_SQL = f"""
WITH {_FEATURE_CTES}
SELECT trip_sk, trip_distance, CAST(trip_duration AS INTEGER) AS trip_duration, pickup_zip, dropoff_zip,
       trip_pickup_hour, trip_month, trip_day
FROM ft"""

TRAINING_SET_COVERAGE_SQL = f"""
WITH {_FEATURE_CTES}
SELECT count(*) AS rows, count(*) FILTER (WHERE f.trip_sk IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE f.trip_sk IS NOT NULL AND ft.trip_sk IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE f.fare_amount IS NULL) AS null_label_rows,
       count(*) FILTER (WHERE f.fare_amount IS NOT NULL) AS usable_rows
FROM f LEFT JOIN ft ON f.trip_sk = ft.trip_sk"""

_RAW = "tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip"

TRIP_KEY_COLLISIONS_SQL = f"""
WITH k AS (SELECT {TRIP_KEY_SQL} AS trip_sk, * FROM trips),
d AS (SELECT trip_sk, {_RAW}, count(*) AS n FROM k WHERE trip_sk IS NOT NULL GROUP BY ALL)
SELECT trip_sk, count(*) AS distinct_rows, sum(n) AS total_rows, min(fare_amount) AS min_fare,
       max(fare_amount) AS max_fare
FROM d GROUP BY trip_sk HAVING count(*) > 1"""

VALIDATE_TRIPS_SQL = f"""
WITH {_FEATURE_CTES},
conflicting AS (
  SELECT trip_sk FROM agreeing GROUP BY trip_sk HAVING count(*) > 1),
dup AS (SELECT count(*) - 1 AS extra FROM trips GROUP BY {_RAW} HAVING count(*) > 1)
SELECT 'null_key' AS issue, count(*) FILTER (WHERE trip_sk IS NULL) AS rows FROM f
UNION ALL SELECT 'null_label', count(*) FILTER (WHERE fare_amount IS NULL) FROM f
UNION ALL SELECT 'repeated_row', coalesce((SELECT sum(extra) FROM dup), 0)
UNION ALL SELECT 'conflicting_key', count(*) FROM f WHERE trip_sk IN (SELECT trip_sk FROM conflicting)
UNION ALL SELECT 'all_rows', count(*) FROM f"""

LATEST_MODEL_VERSION_SQL = """
WITH v AS (SELECT DISTINCT model_name, version, run_id, status FROM model_versions)
SELECT model_name, arg_max(version, CAST(version AS BIGINT)) AS latest_version,
       arg_max(run_id, CAST(version AS BIGINT)) AS run_id, arg_max(status, CAST(version AS BIGINT)) AS status,
       max(version) AS text_max_version
FROM v GROUP BY model_name"""

RESOLVE_MODEL_ALIAS_SQL = """
WITH v AS (SELECT DISTINCT model_name, version, run_id, feature_names, aliases FROM model_versions),
a AS (SELECT model_name, unnest(aliases) AS alias, version, run_id, feature_names FROM v)
SELECT model_name, alias, version, run_id, feature_names,
       run_id IN (SELECT DISTINCT run_id FROM tree_nodes) AS loadable
FROM a"""

ASSIGN_MODEL_ALIASES_SQL = """
WITH v AS (SELECT DISTINCT model_name, version, aliases FROM model_versions),
newest AS (SELECT model_name, arg_max(version, CAST(version AS BIGINT)) AS challenger_version,
                  max(CAST(version AS BIGINT)) AS top
           FROM v GROUP BY model_name),
champ AS (SELECT model_name, max(version) AS champion FROM v WHERE list_contains(aliases, 'champion')
          GROUP BY model_name)
SELECT n.model_name, n.challenger_version,
       CASE WHEN n.challenger_version = '1' THEN CAST(n.top + 1 AS VARCHAR) ELSE c.champion END AS champion_version,
       n.challenger_version = '1' AS copy_created
FROM newest n LEFT JOIN champ c USING (model_name)"""

_WEEK = "date_trunc('week', CAST(timezone('UTC', prediction_timestamp) AS DATE))"

PREDICTION_LOG_WEEKLY_STATS_SQL = f"""
SELECT model_run_id, CAST({_WEEK} AS DATE) AS week_start, count(DISTINCT prediction_timestamp) AS batches,
       count(*) AS rows, avg(predicted_fare) AS mean_predicted, min(predicted_fare) AS min_predicted,
       max(predicted_fare) AS max_predicted
FROM fare_batch_predictions GROUP BY ALL"""

PREDICTION_LOG_URI_AUDIT_SQL = """
WITH b AS (
  SELECT prediction_timestamp, model_uri, model_run_id, count(*) AS rows,
         regexp_extract(model_uri, '^models:/(.*?)@', 1) AS uri_model,
         CASE WHEN instr(model_uri, '@') > 0 THEN split_part(model_uri, '@', -1) END AS uri_alias
  FROM fare_batch_predictions GROUP BY ALL),
held AS (
  SELECT model_name, run_id, bool_or(list_contains(aliases, 'champion')) AS champ,
         bool_or(list_contains(aliases, 'challenger')) AS chall
  FROM model_versions GROUP BY ALL),
j AS (
  SELECT b.*, CASE WHEN h.champ THEN 'champion' WHEN h.chall THEN 'challenger' END AS registry_alias
  FROM b LEFT JOIN held h ON h.model_name = b.uri_model AND h.run_id = b.model_run_id)
SELECT *, coalesce(registry_alias <> uri_alias, true) AS mismatch FROM j"""

DEDUP_PREDICTION_LOG_SQL = "SELECT DISTINCT * FROM fare_batch_predictions"

PREDICTION_LOG_FEATURE_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT model_run_id, '{c}' AS feature, min(CAST({c} AS DOUBLE)) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) AS max_value, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM fare_batch_predictions GROUP BY model_run_id" for c in FEATURES)

SAVED_MODEL_CHECK_SQL = """
WITH runs AS (SELECT run_id, max(len(feature_names)) AS nf FROM model_versions GROUP BY run_id),
n AS (SELECT DISTINCT * FROM tree_nodes WHERE run_id IN (SELECT run_id FROM runs)),
kids AS (
  SELECT p.*, l.raw_count AS lc, r.raw_count AS rc, runs.nf
  FROM n p JOIN runs USING (run_id)
  LEFT JOIN n l ON l.run_id = p.run_id AND l.tree_id = p.tree_id AND l.node_id = p.left_child
  LEFT JOIN n r ON r.run_id = p.run_id AND r.tree_id = p.tree_id AND r.node_id = p.right_child),
node_ok AS (
  SELECT run_id, tree_id, node_id,
         CASE WHEN left_child = -1 AND right_child = -1 THEN split IS NULL
              ELSE coalesce(left_child >= 0 AND right_child >= 0 AND split IS NOT NULL
                            AND split.feature_index BETWEEN 0 AND nf - 1
                            AND lc IS NOT NULL AND rc IS NOT NULL AND lc + rc = raw_count, false) END AS ok
  FROM kids),
trees AS (
  SELECT run_id, tree_id, count(*) AS nodes, bool_and(ok) AS ok, bool_or(node_id = 0) AS has_root
  FROM node_ok GROUP BY ALL),
depth AS (
  WITH RECURSIVE d(run_id, tree_id, node_id, depth) AS (
    SELECT run_id, tree_id, node_id, 0 FROM n WHERE node_id = 0
    UNION ALL
    SELECT d.run_id, d.tree_id, c.node_id, d.depth + 1
    FROM d JOIN n p ON p.run_id = d.run_id AND p.tree_id = d.tree_id AND p.node_id = d.node_id
           JOIN n c ON c.run_id = p.run_id AND c.tree_id = p.tree_id
                   AND (c.node_id = p.left_child OR c.node_id = p.right_child)
    WHERE d.depth < 64)
  SELECT run_id, max(depth) AS max_depth FROM d GROUP BY run_id),
per_run AS (
  SELECT run_id, count(*) AS trees, sum(nodes) AS nodes, bool_and(ok AND has_root) AS ok FROM trees GROUP BY run_id)
SELECT r.run_id, coalesce(p.trees, 0) AS trees, coalesce(p.nodes, 0) AS nodes,
       CAST(d.max_depth AS INTEGER) AS max_depth, coalesce(p.ok, false) AS valid
FROM runs r LEFT JOIN per_run p USING (run_id) LEFT JOIN depth d USING (run_id)"""

SETTLE_TRIP_DELIVERIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM trip_deliveries),
current AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivered_at DESC) = 1),
counts AS (SELECT trip_id, count(DISTINCT delivered_at) AS deliveries FROM v GROUP BY 1),
kinds AS (SELECT trip_id, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (delivered_at) FROM v) GROUP BY 1)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, deliveries, versions,
    count(*) OVER (PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip) - 1
        AS look_alikes
FROM current JOIN counts USING (trip_id) JOIN kinds USING (trip_id)
"""

REPAIR_PREDICTION_LOG_SQL = """
WITH held AS (
    SELECT model_name, run_id, CASE WHEN bool_or(list_contains(aliases, 'champion')) THEN 'champion' ELSE 'challenger' END AS alias
    FROM model_versions WHERE list_has_any(aliases, ['champion', 'challenger']) GROUP BY 1, 2)
SELECT p.* REPLACE (
    CASE WHEN h.alias IS NULL THEN model_uri ELSE 'models:/' || h.model_name || '@' || h.alias END AS model_uri,
    coalesce(model_alias, h.alias) AS model_alias)
FROM fare_batch_predictions p LEFT JOIN held h ON p.model_alias IS NULL AND p.model_run_id = h.run_id
    AND starts_with(p.model_uri, 'models:/' || h.model_name || '@')
"""

# Every run's feature table is built anew from all rows delivered by then.
FEATURE_TABLE_HISTORY_SQL = f"""
WITH runs AS (
  SELECT run_id, min(created_at) AS trained_at, row_number() OVER (ORDER BY min(created_at), run_id) AS run
  FROM model_versions WHERE model_name = '{DEFAULT_MODEL}' GROUP BY run_id),
f AS ({TRIP_FEATURES_SQL.replace("trip_distance, fare_amount", "trip_distance, delivered_at").replace("FROM trips", "FROM trip_deliveries")}),
stored AS (
  SELECT run, trip_sk FROM (
    SELECT DISTINCT r.run, trip_sk, {_F} FROM runs r JOIN f ON f.delivered_at <= r.trained_at WHERE trip_sk IS NOT NULL)
  GROUP BY run, trip_sk HAVING count(*) = 1),
changes AS (
  SELECT coalesce(n.run, o.run + 1) AS run, count_if(o.trip_sk IS NULL) AS gained, count_if(n.trip_sk IS NULL) AS lost,
         count_if(o.trip_sk IS NOT NULL AND n.trip_sk IS NOT NULL) AS kept
  FROM stored n FULL JOIN stored o ON n.trip_sk = o.trip_sk AND n.run = o.run + 1 GROUP BY 1)
SELECT run_id, trained_at, coalesce(gained, 0) AS gained, coalesce(lost, 0) AS lost_to_conflicts, coalesce(kept, 0) AS kept
FROM runs LEFT JOIN changes USING (run)"""

PROMOTE_CHALLENGER_SQL = f"""
WITH RECURSIVE {_SPLIT_CTES},
carried AS (
  SELECT DISTINCT model_name, version, run_id, feature_names, unnest(aliases) AS alias FROM model_versions),
nodes AS (
  SELECT DISTINCT run_id, tree_id, node_id, tree_weight, prediction, left_child, right_child,
         split.feature_index AS fi, split.threshold AS thr
  FROM tree_nodes WHERE run_id IN (SELECT run_id FROM carried)),
rowsx AS (SELECT row_number() OVER () AS rid, * FROM split WHERE split = 'test'),
xs AS (
  SELECT r.run_id, x.rid, x.fare_amount, {_feature_list("x")} AS v
  FROM rowsx x, (SELECT DISTINCT run_id, feature_names FROM carried) r),
walk AS (
  SELECT x.run_id, x.rid, t.tree_id, 0 AS node_id FROM xs x JOIN (SELECT DISTINCT run_id, tree_id FROM nodes) t USING (run_id)
  UNION ALL
  SELECT w.run_id, w.rid, w.tree_id, CASE WHEN x.v[n.fi + 1] <= n.thr THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n USING (run_id, tree_id, node_id) JOIN xs x ON x.run_id = w.run_id AND x.rid = w.rid
  WHERE n.left_child >= 0),
scored AS (
  SELECT w.run_id, w.rid, sum(n.tree_weight * n.prediction) AS score
  FROM walk w JOIN nodes n USING (run_id, tree_id, node_id) WHERE n.left_child < 0 GROUP BY ALL),
errors AS (
  SELECT s.run_id, avg((x.fare_amount - s.score) ^ 2) AS mse
  FROM scored s JOIN xs x ON x.run_id = s.run_id AND x.rid = s.rid GROUP BY s.run_id),
per_model AS (
  SELECT m.model_name, max(c.version) FILTER (alias = 'champion') AS champion_version,
         max(c.version) FILTER (alias = 'challenger') AS challenger_version,
         max(e.mse) FILTER (alias = 'champion') AS champion_mse, max(e.mse) FILTER (alias = 'challenger') AS challenger_mse
  FROM (SELECT DISTINCT model_name FROM model_versions) m LEFT JOIN carried c USING (model_name) LEFT JOIN errors e USING (run_id)
  GROUP BY m.model_name),
judged AS (
  SELECT *, challenger_mse IS NOT NULL AND (champion_mse IS NULL OR champion_mse > challenger_mse) AS promoted FROM per_model)
SELECT *, CASE WHEN promoted THEN challenger_version ELSE champion_version END AS champion_after FROM judged"""

_REFERENCE = {
    "scan_trips": "SELECT * FROM trips",
    "settle_trip_deliveries": SETTLE_TRIP_DELIVERIES_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return dict(_REFERENCE)
